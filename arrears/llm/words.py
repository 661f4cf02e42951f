"""Vectorised word splitting and hashing over whole batches of UTF-8 texts.

Two word rules are used across the corpus operators. Both fold A-Z to a-z and leave every other
character as it is:

* ``SPACED``: runs of anything but space and the control characters tab to carriage return;
* ``PLAIN``: runs of ASCII letters, digits and any non-ASCII characters.

``word_hashes`` works on the joined bytes of a batch with numpy, in pieces that fit the CPU
cache, so no Python object is made per word. A word's hash is a polynomial over random values
of its bytes, taken from prefix sums and then mixed; equal words have equal hashes in every
process.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5
_U64 = (1 << 64) - 1


class WordRule(NamedTuple):
    """Which bytes belong to words, and the random value each byte adds to a hash."""
    inside: np.ndarray
    value: np.ndarray


def _rule(outside: Iterable[int]) -> WordRule:
    inside = np.ones(256, bool)
    inside[list(outside)] = False
    value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    return WordRule(inside, value)


SPACED = _rule([0x20, *range(0x09, 0x0E)])
PLAIN = _rule(b for b in range(0x80) if not chr(b).isalnum())


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, PIECE), "down": _powers(pow(_BASE, -1, 1 << 64), PIECE)}


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; longer ones only for a word over a whole piece."""
    if n <= PIECE:
        return _POWERS["up"][:n], _POWERS["down"]
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash so that its high bits are as good as its low ones."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _cut(data: np.ndarray, inside: np.ndarray, at: int) -> int:
    """End of the piece that starts at ``at``: just after a byte outside any word."""
    stop = min(at + PIECE, data.size)
    back = np.flatnonzero(~inside[data[max(at, stop - 4096):stop]])
    if back.size:
        return max(at, stop - 4096) + int(back[-1]) + 1
    while True:
        gaps = np.flatnonzero(~inside[data[stop:stop + PIECE]])
        if gaps.size:
            return stop + int(gaps[0]) + 1
        stop += PIECE


def word_hashes(texts: Sequence[bytes | None], rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and the number of words of each text."""
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    whole = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(whole) + b"\n", np.uint8)
    hashes, starts, at = [], [], 0
    while at < data.size:
        stop = _cut(data, rule.inside, at)
        piece = data[at:stop]
        inside = np.zeros(piece.size + 1, bool)
        np.take(rule.inside, piece, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _powers_for(piece.size)
        sums = np.zeros(piece.size + 1, np.uint64)
        np.cumsum(rule.value[piece] * up, out=sums[1:])
        hashes.append((sums[last] - sums[first]) * down[first])
        starts.append(first + at)
        at = stop
    ends = np.cumsum([len(t) + 1 for t in whole])
    upto = np.searchsorted(np.concatenate(starts), ends)
    return mix(np.concatenate(hashes)), np.diff(upto, prepend=0)


def word_hash(word: bytes, rule: WordRule) -> int:
    """Hash of one word, as ``word_hashes`` gives it."""
    return int(word_hashes([word], rule)[0][0])
