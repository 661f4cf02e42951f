"""Embedding vectors scaled to whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str):
    """Whether a vector is there and holds only finite numbers."""
    v = F.col(vector)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(v, finite), F.lit(False))


def scaled(lists: pa.Array, scale: int, width: int, most: int) -> np.ndarray:
    """``floor(scale * c)`` of every entry c, a row per vector.

    Missing last entries of shorter vectors are zero. Results beyond ``most`` become ``most``.
    """
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    entries = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(scale * entries), -most, most).astype(np.int64)
    if (lengths == width).all():
        return whole.reshape(-1, width)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = whole
    return out


def whole_vectors(df: DataFrame, vector: str, scale: int, width: int, most: int) -> DataFrame:
    """One column ``x`` with the scaled vectors of ``df`` as bytes of 64-bit integers."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = scaled(batch.column(0), scale, width, most)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["x"])

    return df.select(vector).mapInArrow(convert, "x binary")


def from_bytes(column: pa.Array, width: int) -> np.ndarray:
    """The rows that ``whole_vectors`` wrote."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)
