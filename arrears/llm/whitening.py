"""Whitening of embedding vectors: projection on the main components, each with variance one.

Entries are scaled to whole numbers and every distinct vector counts once, so copies do not pull
the components. Sums, products and the covariance are exact, however the rows are spread; see
``spectrum`` for the components.

Rows whose vector is null or has a null or non-finite entry are left out. Missing last entries of
shorter vectors count as zero. Components without variance are left out, so equal vectors have
none. Scaled entries beyond 2**62 count as 2**62.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.llm.spectrum import characteristic_polynomial, eigenvectors, largest_roots
from arrears.llm.storage import stored
from arrears.llm.whole_vectors import from_bytes, scaled, usable, whole_vectors

LIMIT = 1 << 62
LOW_BITS = 60        # sums of products travel as a high part and this many low bits
EXACT = 1 << 53      # doubles hold whole numbers up to this


class Whitening(NamedTuple):
    """Main components of ``n`` distinct vectors, largest variance first."""
    scale: int
    n: int
    sums: list[int]             # of the scaled vectors, per entry
    components: np.ndarray      # a unit vector per row
    variances: np.ndarray
    explained: np.ndarray       # share of the whole variance
    identity_error: float       # of the covariance of the whitened vectors

    def projected(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of scaled vectors, a row each."""
        return (x - np.array([s / self.n for s in self.sums])) @ self.components.T / np.sqrt(self.variances)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding."""
    largest = max(int(x.max()), -int(x.min()), 1)
    if largest ** 2 * len(x) < EXACT:
        f = x.astype(np.float64)
        return (f.T @ f).astype(np.int64).astype(object)
    wide = x.astype(object)
    return wide.T @ wide


def exact_sums(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of the whole vectors ``x``, their sum, and the sum of their outer products."""
    upper = np.triu_indices(width + 1)       # a leading one gives the number and the sums

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = from_bytes(batch.column(0), width)
                total += _products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        cells = total[upper]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(cells)), pa.int32()), pa.array([int(c) >> LOW_BITS for c in cells], pa.decimal128(38)),
             pa.array([int(c) & ((1 << LOW_BITS) - 1) for c in cells], pa.decimal128(38))], ["cell", "high", "low"])

    rows = (vectors.mapInArrow(partial, "cell int, high decimal(38,0), low decimal(38,0)")
                   .groupBy("cell").agg(F.sum("high"), F.sum("low")).collect())
    total = np.zeros((width + 1, width + 1), object)
    for cell, high, low in rows:
        i, j = upper[0][cell], upper[1][cell]
        total[i, j] = total[j, i] = (int(high) << LOW_BITS) + int(low)
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:].tolist()


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, over all ``vectors``."""
    width, k = len(model.sums), len(model.variances)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                z = model.projected(from_bytes(batch.column(0), width))
                z = np.hstack([np.ones((len(z), 1)), z])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "total"])

    rows = vectors.mapInArrow(partial, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    total = np.zeros((k + 1) ** 2)
    total[[r[0] for r in rows]] = [r[1] for r in rows]
    total = total.reshape(k + 1, k + 1) / model.n
    return float(abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def fit_whitening(df: DataFrame, vector: str = "embedding", most: int = 4, scale: int = 256) -> Whitening | None:
    """Learn up to ``most`` components from the vectors of ``df``; None if there are no vectors."""
    kept = df.filter(usable(vector)).select(vector)
    width = kept.agg(F.max(F.size(vector))).first()[0]
    if not width:
        return None
    vectors = stored(whole_vectors(kept, vector, scale, width, LIMIT).distinct(), "distinct_vectors")
    n, sums, products = exact_sums(vectors, width)
    # n * n times the covariance: centred exactly, before anything is rounded.
    scatter = [[n * p - a * b for p, b in zip(row, sums, strict=True)] for row, a in zip(products, sums, strict=True)]
    roots, shift = largest_roots(characteristic_polynomial(df.sparkSession, scatter), most)
    variances = np.array([r / (n * n << shift) for r in roots])
    trace = sum(scatter[i][i] for i in range(width))
    model = Whitening(scale, n, sums, eigenvectors(scatter, roots, shift), variances,
                      np.array([r / (trace << shift) for r in roots]), 0.0)
    return model._replace(identity_error=_identity_error(vectors, model) if roots else 0.0)


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - sum)**2 per row; null where it exceeds a 64-bit integer."""
    centre = np.array([s / n for s in sums])
    size = (((x - centre) * n) ** 2).sum(axis=1)
    wrapped = lambda v: np.uint64(v % (1 << 64))
    moved = x.astype(np.uint64) * wrapped(n) - np.array([wrapped(s) for s in sums])
    exact = (moved * moved).sum(axis=1).astype(np.int64)      # right modulo 2**64
    return [int(e) if s < 9.2e18 else None for e, s in zip(exact, size, strict=True)]


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to the rows of ``df`` that have a usable vector.

    ``deviation`` is n * n times the squared distance of the scaled vector from the mean, exact, or
    null beyond a 64-bit integer. ``whitened`` holds a value per component. Both replace columns of
    these names; ``keep`` names the columns to keep (all by default).
    """
    keep = [c for c in keep or df.columns if c not in ("deviation", "whitened")]
    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    schema = T.StructType([*df.select(*keep).schema, *added])
    if model is None:
        return df.sparkSession.createDataFrame([], schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column(batch.num_columns - 1), model.scale, len(model.sums), LIMIT)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(_deviation(x, model.n, model.sums), pa.int64()),
                 pa.array(list(model.projected(x)), pa.list_(pa.float64()))], schema.names)

    return df.filter(usable(vector)).select(*keep, F.col(vector).alias("__vector")).mapInArrow(add, schema)


def component_rows(whitened: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per row of ``whiten`` and component, numbered from 1 by falling variance.

    ``whitened`` becomes a single value; ``explained`` is the component's share of all variance.
    """
    if model is None:
        model = Whitening(1, 0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    shares: Column = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    others = [c for c in whitened.columns if c not in ("whitened", "component", "n", "explained", "identity_error")]
    return (whitened.select(*others, F.posexplode("whitened").alias("component", "whitened"))
                    .withColumns({"component": F.col("component") + 1, "n": F.lit(model.n).cast("long"),
                                  "explained": F.get(shares, F.col("component")),
                                  "identity_error": F.lit(model.identity_error)}))
