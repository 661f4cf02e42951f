"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

``LineRuns`` keeps how many documents hold each line. Every batch of documents adds one run: a
table of line hashes and document counts, bucketed and sorted by hash, so that later batches
merge-join it without shuffling it again. A batch leaves out the lines that some run already
shows to be frequent, since more counts cannot change their fate. When a level holds ``fanout``
runs, they are merged into one run of the next level, so the number of runs grows with the
logarithm of the number of batches.

A line's key is the line without ASCII white space at both ends and with A-Z folded, compared
by its 64-bit XXH64 hash. A null or empty text is one empty line. A line that occurs several
times in a document counts once for it; repeated rows count as documents of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from arrears.llm.storage import stored
from arrears.session import run_folder

KEY, LINES = "__text_key", "__line_hashes"


class Run(NamedTuple):
    level: int
    name: str
    path: str


class LineRuns:
    """Document counts by line hash, as levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.runs: list[Run] = []
        self._made: list[str] = []

    def _save(self, counts: DataFrame, level: int) -> Run:
        """Write counts that are grouped by line, in as many buckets as they have partitions."""
        name, path = f"line_run_{uuid.uuid4().hex}", run_folder(self.spark, "line_runs")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (counts.write.bucketBy(buckets, "line").sortBy("line")
               .option("path", path).saveAsTable(name))
        self._made.append(name)
        return Run(level, name, path)

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Read as plain files: Spark may group a union of bucketed scans without shuffling it and
        # then scan the files without their buckets, which splits a line's counts.
        tables = [self.spark.read.schema("line long, n_docs long").parquet(r.path) for r in runs]
        return reduce(DataFrame.unionByName, tables).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``lines`` has a row ``line`` for each distinct line of each document."""
        counts = lines.groupBy("line").agg(F.count("*").alias("n_docs"))
        for run in self.runs:
            frequent = self.spark.table(run.name).filter(F.col("n_docs") >= self.min_docs)
            counts = counts.join(frequent, "line", "left_anti")
        self.runs.append(self._save(counts, 0))
        while len(last := self.runs[-self.fanout:]) == self.fanout and len({r.level for r in last}) == 1:
            self.runs[-self.fanout:] = [self._save(self._merged(last), last[0].level + 1)]

    def frequent(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents."""
        return self._merged(self.runs).filter(F.col("n_docs") >= self.min_docs).select("line")

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay in the shared folder."""
        for name in self._made:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _line_hash(line: bytes, min_chars: int) -> int | None:
    """Signed hash of a line's key; None when the key is too short to be dropped."""
    key = line.strip().lower()
    if len(key) < min_chars or (min_chars > 1 and len(key.decode()) < min_chars):
        return None
    value = xxh64_intdigest(key)
    return value - (1 << 64) if value >> 63 else value


def _hashed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [list({h for x in (text or b"").split(b"\n") if (h := _line_hash(x, min_chars)) is not None})
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.list_(pa.int64()))],
                                             [KEY, LINES])

    return rows.mapInArrow(hashed, f"{KEY} binary, {LINES} array<bigint>")


def _without_lines(docs: DataFrame, text: str, min_chars: int) -> DataFrame:
    """Replace ``text`` by its lines whose hash is not in ``LINES``, and count both kinds."""
    kept = [f for f in docs.schema if f.name not in (KEY, LINES, "n_lines", "n_dropped")]
    schema = T.StructType([*kept, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for raw, drop in zip(batch.column(text).cast(pa.binary()).to_pylist(),
                                 batch.column(LINES).to_pylist(), strict=True):
                lines = (raw or b"").split(b"\n")
                n_lines.append(len(lines))
                if drop:
                    gone = set(drop)
                    lines = [x for x in lines if _line_hash(x, min_chars) not in gone]
                    raw = b"\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append(raw)
            new = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(new if f.name == text else batch.column(f.name) for f in kept),
                 pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], schema.names)

    return docs.mapInArrow(cut, schema)


def drop_frequent_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                        batches: int = 4) -> DataFrame:
    """Take every line found in at least ``min_docs`` documents out of every document.

    Only lines whose key has ``min_chars`` code points or more are dropped. The documents enter
    the runs in ``batches`` batches. Returns the rows and columns of ``docs`` with the remaining
    lines in ``text`` (a null text stays null), and ``n_lines`` (before) and ``n_dropped``, which
    replace columns of these names.

    What a text loses depends on the text alone, so texts and dropped lines meet by the text's
    MD5; ids are not used and may be null or repeated.
    """
    spark = docs.sparkSession
    key = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    hashed = stored(_hashed_lines(docs.select(key.alias(KEY), F.col(text).cast("binary")), min_chars), "lines")
    each = hashed.select(KEY, F.explode(LINES).alias("line"))
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(each.filter(F.pmod(F.xxhash64(KEY), F.lit(batches)) == batch).select("line"))
    frequent = stored(runs.frequent(), "frequent_lines")
    runs.close()
    dropped = (each.join(frequent, "line", "left_semi").groupBy(KEY)
                   .agg(F.collect_set("line").alias(LINES)))
    return _without_lines(docs.withColumn(KEY, key).join(dropped, KEY, "left"), text, min_chars)
