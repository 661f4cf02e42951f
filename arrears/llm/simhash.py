"""SimHash near-duplicates, found on a grid of segment bit counts.

A text's 64-bit fingerprint holds the majority bit of its shingles' XXH64 hashes. Two
fingerprints are linked when at most ``max_bits`` of their bits differ.

To find links without comparing all pairs, a fingerprint is mapped to the bit counts of its 32
two-bit segments. The Manhattan distance of two such vectors never exceeds the number of
differing bits. The segments are dealt into ``max_bits + 4`` bands; vectors within distance
``max_bits`` agree in at least four whole bands, so each choice of four bands is a grid, and
linked fingerprints share a cell of at least one grid. Within a cell, the Manhattan distance
rules out most pairs and the differing bits decide.

Exact copies share a fingerprint and are one point of the grid. A cell gives a tree of links
for each group of near copies, never all pairs of it. Cells of more than ``CELL`` points are cut
into blocks, and every two blocks meet in a task of their own, so no link is lost.

A null text or one without words has fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from arrears.llm.components import connected_components
from arrears.llm.storage import stored

SEED = 42               # the seed of Spark's xxhash64
CELL = 4096
SHINGLES = 1 << 20      # about how many hashes are voted on at once
SEGMENTS = 0x5555555555555555   # the low bit of each two-bit segment
_SHARED_BANDS = 4


def _shingle_hashes(text: bytes | None, words: int) -> list[int]:
    found = (text or b"").lower().split()
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), SEED)] if found else []
    grams = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    return list(map(xxh64_intdigest, grams, repeat(SEED)))


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits set in over half of each text's hashes; ``counts`` are above zero.

    Eight bits are summed at a time, one in each byte of a 64-bit number, in blocks of at most
    255 hashes.
    """
    blocks = -(-counts // 255)
    ends = np.cumsum(counts)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(ends - counts, blocks) + 255 * nth
    first = np.cumsum(blocks) - blocks
    out = np.zeros(counts.size, np.uint64)
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(ones, starts).view(np.uint8).reshape(-1, 8)
        votes = np.add.reduceat(sums.astype(np.int64), first, axis=0)
        for byte in range(8):
            out |= (2 * votes[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(texts: list[bytes | None], words: int) -> np.ndarray:
    """Unsigned 64-bit SimHash fingerprints of the texts' word shingles."""
    out = np.zeros(len(texts), np.uint64)
    rows, hashes, counts = [], [], []

    def vote():
        if rows:
            out[rows] = _majority(np.array(hashes, np.uint64), np.array(counts))

    for row, text in enumerate(texts):
        if found := _shingle_hashes(text, words):
            rows.append(row)
            counts.append(len(found))
            hashes.extend(found)
        if len(hashes) >= SHINGLES:
            vote()
            rows, hashes, counts = [], [], []
    vote()
    return out


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3,
                      name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed long, in place of a column of that name."""
    kept = [f for f in docs.schema if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column(text).cast(pa.binary()).to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(found.view(np.int64))], schema.names)

    return docs.mapInArrow(add, schema)


def _segment_counts(x: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments, each in its segment's place."""
    low, high = x & np.uint64(SEGMENTS), (x >> np.uint64(1)) & np.uint64(SEGMENTS)
    return ((low & high) << np.uint64(1)) | (low ^ high)


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of segment counts: counts 0, 1 and 2 differ by 2 only as 00 and 10."""
    differ = a ^ b
    low, high = differ & np.uint64(SEGMENTS), (differ >> np.uint64(1)) & np.uint64(SEGMENTS)
    return np.bitwise_count(low | high) + np.bitwise_count(high & ~low)


def cell_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the fingerprints of one cell: members, and the first fingerprint of their group.

    Grows one group at a time from the fingerprints that no group has yet, so a dense group
    costs little more than one pass over it.
    """
    left, counts = points, _segment_counts(points)
    members, roots = [], []
    while left.size > 1:
        root, frontier = left[0], [(left[0], counts[0])]
        left, counts = left[1:], counts[1:]
        while frontier and left.size:
            point, count = frontier.pop()
            near = _manhattan(counts, count) <= max_bits
            near[near] = np.bitwise_count(left[near] ^ point) <= max_bits
            if near.any():
                members.append(left[near])
                roots.append(np.full(members[-1].size, root))
                frontier += zip(left[near], counts[near], strict=True)
                left, counts = left[~near], counts[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *members]), np.concatenate([none, *roots])


def _grids(max_bits: int) -> list[int]:
    """Bit masks of every choice of four bands of segments, as signed longs."""
    bands = [0] * (max_bits + _SHARED_BANDS)
    for segment in range(32):
        bands[segment % len(bands)] |= 3 << (2 * segment)
    masks = [sum(chosen) for chosen in combinations(bands, _SHARED_BANDS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``points`` has one column of distinct fingerprints. Not every close pair is listed, but each
    is connected through the listed links.
    """
    point = F.col(points.columns[0])
    low, high = point.bitwiseAND(F.lit(SEGMENTS)), F.shiftrightunsigned(point, 1).bitwiseAND(F.lit(SEGMENTS))
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    cells = points.select(point.alias("point"), F.posexplode(
        F.array(*(counts.bitwiseAND(F.lit(m)) for m in _grids(max_bits)))).alias("grid", "cell"))
    # Every point has a row per grid, which size estimates miss: without the hint, all cells may be broadcast.
    shared = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).filter("n > 1").hint("merge")
    blocks = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("point"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    groups = (cells.join(shared, ["grid", "cell"]).select("grid", "cell", "point", F.explode(meets).alias("blocks"))
                   .groupBy("grid", "cell", "blocks").agg(F.collect_list("point").alias("points"))
                   .select("points"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0):
                a, b = cell_links(cell.values.to_numpy().view(np.uint64), max_bits)
                if a.size:
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                     ["a", "b"])

    return groups.mapInArrow(connect, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                          max_bits: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the columns ``keep`` of ``docs`` (all by default) with ``fingerprint`` (signed long),
    ``component`` (the smallest linked fingerprint, which names the group) and ``component_id``
    (the group's smallest id; null if it has none), which replace columns of these names.
    """
    keep = [c for c in keep or docs.columns if c not in ("fingerprint", "component", "component_id")]
    marked = stored(with_fingerprints(docs, text, words).select(*keep, "fingerprint"), "fingerprints")
    points = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("component_id"))
    roots = connected_components(fingerprint_links(points.select("fingerprint"), max_bits))
    placed = (points.join(roots.toDF("fingerprint", "component").hint("merge"), "fingerprint", "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")))
    least = placed.groupBy("component").agg(F.min("component_id").alias("component_id"))
    groups = placed.select("fingerprint", "component").join(least.hint("merge"), "component")
    return marked.join(groups.hint("merge"), "fingerprint").select(*keep, "fingerprint", "component", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Where several rows share that id, or the whole group has none, one of those rows stays.
    """
    groups = near_duplicate_groups(docs, doc_id, **options)
    return (groups.filter(F.col(doc_id).eqNullSafe(F.col("component_id")))
                  .dropDuplicates(["component"]).select(*docs.columns))
