"""Largest eigenvalues and their eigenvectors of an integer scatter matrix, by exact arithmetic.

The characteristic polynomial of a symmetric integer matrix has integer coefficients. It is found
modulo many primes, by reduction to Hessenberg form, and put together by the Chinese remainder
theorem. All its roots are real, so Descartes' rule of signs, applied to the polynomial moved by
a, counts the roots above a exactly, repeated ones included; halving intervals isolates them to
any precision. The eigenvectors come from inverse iteration at these roots with long decimals.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

ROOT_BITS = 160      # of the largest root; smaller roots have the same absolute precision
DIGITS = 80
_TOP = 1 << 31


def primes_below_top(count: int) -> list[int]:
    """The largest ``count`` primes below 2**31; products of two residues fit a 64-bit integer."""
    span = 1 << 15
    while True:
        odd = np.arange(_TOP - span, _TOP)
        is_prime = np.ones(span, bool)
        small = np.ones(46342, bool)
        for p in range(2, 46342):
            if small[p]:
                small[p * p::p] = False
                is_prime[-(_TOP - span) % p::p] = False
        found = odd[is_prime][::-1]
        if found.size >= count:
            return found[:count].tolist()
        span *= 2


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p``, constant first, of the characteristic polynomial of ``matrix``."""
    h = matrix % p
    d = len(h)
    for j in range(d - 2):
        rows = np.flatnonzero(h[j + 1:, j]) + j + 1
        if not rows.size:
            continue
        if rows[0] != j + 1:
            h[[rows[0], j + 1]] = h[[j + 1, rows[0]]]
            h[:, [rows[0], j + 1]] = h[:, [j + 1, rows[0]]]
        factors = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2:] = (h[j + 2:] - factors[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factors % p).sum(axis=1)) % p
    polys = np.zeros((d + 1, d + 1), np.int64)
    polys[0, 0] = 1
    for k in range(1, d + 1):
        polys[k, 1:] = polys[k - 1, :-1]
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):       # below: product of the subdiagonal from i to k
            weights[i] = h[i, k - 1] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        polys[k] = (polys[k] - (weights[:, None] * polys[:k] % p).sum(axis=0)) % p
    return polys[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, constant first, of a matrix whose eigenvalues are not negative.

    Every prime is worked on by some Spark task; the matrix has a row per vector component, so it
    does not grow with the data.
    """
    d = len(matrix)
    trace = sum(matrix[i][i] for i in range(d))
    # The absolute coefficients add up to the product of (1 + root), at most (1 + trace/d)**d.
    bits = d * (trace // d + 2).bit_length() + 2
    primes = primes_below_top(bits // 30 + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = [polynomial_modulo((exact % primes[i]).astype(np.int64), primes[i]).tolist() for i in ids]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found, pa.list_(pa.int64()))], ["i", "r"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(residues, "i long, r array<long>").collect()
    whole = math.prod(primes)
    total = [0] * (d + 1)
    for i, residue in rows:
        rest = whole // primes[i]
        unit = rest * pow(rest, -1, primes[i])
        total = [t + unit * r for t, r in zip(total, residue, strict=True)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``a``."""
    c = list(polynomial)
    if a:
        power = 1
        for i in range(1, len(c)):           # first of a * x, which leaves only sums to do
            power *= a
            c[i] *= power
        for i in range(len(c) - 1):          # then of a * (x + 1), by Horner's rule
            for j in range(len(c) - 2, i - 1, -1):
                c[j] += c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> tuple[list[int], int]:
    """Up to ``most`` positive roots, largest first, as integers to be divided by 2**shift, and shift."""
    d = len(polynomial) - 1
    top = -polynomial[d - 1] if d else 0     # the sum of the roots
    shift = max(0, ROOT_BITS - top.bit_length())
    fine = [c << shift * (d - i) for i, c in enumerate(polynomial)]
    roots: list[int] = []
    high = (top << shift) + 1
    for nth in range(1, min(most, d) + 1):
        if roots_above(fine, 0) < nth:
            break
        if roots and roots_above(fine, roots[-1] - 1) >= nth:
            roots.append(roots[-1])          # a repeated root
            continue
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) >= nth else (low, middle)
        roots.append(high)
    return roots, shift


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve ``a x = b`` by elimination; a vanishing pivot is replaced by a tiny one."""
    a, x, d = a.copy(), b.copy(), len(b)
    tiny = max(abs(a.diagonal())) * Decimal(10) ** (10 - DIGITS) or Decimal(1)
    for j in range(d):
        k = j + int(np.argmax(abs(a[j:, j])))
        if k != j:
            a[[j, k]], x[[j, k]] = a[[k, j]], x[[k, j]]
        if abs(a[j, j]) < tiny:
            a[j, j] = tiny
        factors = a[j + 1:, j] / a[j, j]
        a[j + 1:, j:] -= factors[:, None] * a[j, j:]
        x[j + 1:] -= factors * x[j]
    for j in range(d - 1, -1, -1):
        x[j] = (x[j] - (a[j, j + 1:] * x[j + 1:]).sum()) / a[j, j]
    return x


def eigenvectors(matrix: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """A unit eigenvector per root, a row each; those of a repeated root are at right angles.

    The largest entry of each is positive, so results do not depend on the machine.
    """
    with decimal.localcontext(prec=DIGITS):
        a = np.array([[Decimal(v) for v in row] for row in matrix], object)
        start = np.random.default_rng(7)
        found: list[np.ndarray] = []
        for root in roots:
            moved = a.copy()
            moved[np.diag_indices(len(a))] -= Decimal(root) / (1 << shift)
            v = np.array([Decimal(int(x)) for x in start.integers(1, 1 << 20, len(a))], object)
            for _ in range(3):
                v = _solve(moved, v)
                for other in found:
                    v = v - (v * other).sum() * other
                v = v / (v * v).sum().sqrt()
            found.append(v if v[int(np.argmax(abs(v)))] > 0 else -v)
        return np.array([[float(x) for x in v] for v in found]).reshape(len(found), len(a))
