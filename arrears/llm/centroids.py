"""Centroid clustering of embedding vectors in whole numbers, over dictionaries of subvectors.

Vectors are cut into blocks of a few components, and each block is dictionary-encoded without
loss: a chunk of vectors lists the distinct subvectors of each block once and gives every vector
its codes. A round then computes the exact distance of each distinct subvector to the centroids
once and adds these parts up by code. New centroids come from the same dictionaries, weighted by
how often a cluster uses each code. Chunks are encoded once and stored, so a round reads them
without a shuffle; only sums per cluster, which do not grow with the data, are brought together.

Left out are rows whose vector is null, has a null or non-finite entry, or does not have exactly
``width`` components. Scaled components beyond ``LIMIT`` count as ``LIMIT``, so distances fit a
64-bit integer. Equal vectors always share a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.llm.storage import stored
from arrears.llm.whole_vectors import scaled, usable

BLOCK = 2            # components per subvector
LIMIT = 1 << 26
CHUNK = "ids binary, sizes array<int>, subvectors binary, codes binary"


def _encode(x: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Distinct subvectors of each block of ``x``: their numbers, their components and the codes.

    Codes count on through the blocks, a row of codes per block.
    """
    sizes, parts, codes = [], [], []
    for at in range(0, x.shape[1], BLOCK):
        block = x[:, at:at + BLOCK]
        key = np.zeros(len(x), np.int64)
        for column in block.T:               # components fit 28 bits each
            key = (key << 28) + column + LIMIT
        _, first, code = np.unique(key, return_index=True, return_inverse=True)
        parts.append(block[first].ravel())
        codes.append(code + sum(sizes))
        sizes.append(first.size)
    return sizes, np.concatenate(parts), np.array(codes, np.int32)


class _Chunk:
    """A chunk of encoded vectors of ``width`` components."""

    def __init__(self, sizes: list[int], subvectors: bytes, codes: bytes, width: int):
        self.codes = np.frombuffer(codes, np.int32).reshape(len(sizes), -1)
        flat, self.blocks, at = np.frombuffer(subvectors, np.int64), [], 0
        for i, n in enumerate(sizes):
            block = min(BLOCK, width - i * BLOCK)
            self.blocks.append(flat[at:at + n * block].reshape(n, block))
            at += n * block

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, the first of equally near ones, and the squared distance."""
        parts = []
        for i, subvectors in enumerate(self.blocks):
            own = centroids[:, i * BLOCK:(i + 1) * BLOCK]
            parts.append(((subvectors[:, None] - own) ** 2).sum(axis=2))
        table = np.concatenate(parts)
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for code in self.codes:
            total += table[code]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Sum of the vectors of each cluster."""
        out, at = [], 0
        for code, subvectors in zip(self.codes, self.blocks, strict=True):
            n = len(subvectors)
            uses = np.bincount(cluster * n + code - at, minlength=k * n).reshape(k, n)
            out.append(uses @ subvectors)
            at += n
        return np.hstack(out)


def _encoded(df: DataFrame, vec_id: str, vector: str, scale: int, width: int) -> DataFrame:
    """The vectors of ``df`` in stored chunks, each as large as an Arrow batch."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes, subvectors, codes = _encode(scaled(batch.column(1), scale, width, LIMIT))
                with pa.BufferOutputStream() as ids:
                    with pa.ipc.new_stream(ids, pa.schema([("id", batch.column(0).type)])) as out:
                        out.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], ["id"]))
                    packed = ids.getvalue().to_pybytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([packed], pa.binary()), pa.array([sizes], pa.list_(pa.int32())),
                     pa.array([subvectors.tobytes()], pa.binary()), pa.array([codes.tobytes()], pa.binary())],
                    ["ids", "sizes", "subvectors", "codes"])

    return stored(df.select(vec_id, vector).mapInArrow(encode, CHUNK), "encoded_vectors")


def _first_centroids(df: DataFrame, vec_id: str, vector: str, scale: int, width: int, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded ids have the smallest hashes; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    rows = df.select(order.alias("order"), F.col(vector).alias("v")).orderBy(F.asc_nulls_last("order"), "v").limit(k)
    return scaled(pa.array([r["v"] for r in rows.collect()], pa.list_(pa.float64())), scale, width, LIMIT)


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of each cluster; empty ones stay."""
    k, width = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for row in batch.select(["sizes", "subvectors", "codes"]).to_pylist():
                chunk = _Chunk(**row, width=width)
                cluster, _ = chunk.nearest(centroids)
                sums += chunk.sums(cluster, k)
                counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k)), pa.array(counts), pa.array(list(sums))],
                                         ["cluster", "n", "sums"])

    rows = (chunks.mapInArrow(partial, "cluster long, n long, sums array<long>")
                  .select("cluster", "n", F.posexplode("sums").alias("i", "s"))
                  .groupBy("cluster", "i").agg(F.sum(F.col("n").cast("decimal(38,0)")),
                                               F.sum(F.col("s").cast("decimal(38,0)"))).collect())
    out = centroids.copy()
    for cluster, i, n, total in rows:
        if n:
            out[cluster, i] = int(total) // int(n)
    return out


def cluster_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3,
                    scale: int = 64, width: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the vectors of ``df``, as whole numbers ``floor(scale * c)``.

    Starts from ``k`` vectors drawn by their seeded ids (from all, if there are fewer) and moves the
    centroids ``rounds`` times. Returns, per vector, ``vec_id``, ``cluster``, the squared
    ``distance`` to its centroid, ``cluster_inertia`` and ``inertia`` (distances added up over the
    cluster and over all), and ``centroid_sha256``, the hash of the centroid's components joined by
    commas.
    """
    kept = df.filter((F.size(vector) == width) & usable(vector))
    schema = T.StructType([T.StructField("vec_id", df.schema[vec_id].dataType), T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    centroids = _first_centroids(kept, vec_id, vector, scale, width, k, seed)
    chunks = _encoded(kept, vec_id, vector, scale, width)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = pa.ipc.open_stream(row.pop("ids")).read_all().column(0).combine_chunks()
                cluster, distance = _Chunk(**row, width=width).nearest(centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], schema.names)

    placed = stored(chunks.mapInArrow(assign, schema), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return placed.withColumns({
        "cluster_inertia": per_cluster([inertia.get(i, 0) for i in range(len(centroids))], "long"),
        "inertia": F.lit(sum(inertia.values())).cast("long"),
        "centroid_sha256": per_cluster(hashes, "string")})
