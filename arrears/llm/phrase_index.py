"""Benchmark decontamination with a positional inverted index of the training texts.

``build_index`` stores, for every shard of documents, which words occur and at which places.
``find_phrases`` cuts test texts into phrases and looks them up in every shard: the rarest word
of a phrase gives the candidate places, and the lists of its other words, shifted by their
offset in the phrase, are intersected from the next rarest on. With a slack, each word may lie
a few places off, which gives proximity matches: every start near a candidate is tried, so they
depend on the document and the phrase alone, not on which word is the rarest.

The index is sharded by document, like a search engine's: building it needs no shuffle, and a
new benchmark is looked up without reading the texts again. Tasks hash the test texts and cut
them into pieces; the driver puts pieces together to blocks of about ``BLOCK_WORDS`` words, looks
up one block at a time and keeps none. Equal phrases of a block are looked up once, and candidate
places are tried ``CANDIDATES`` at a time, so texts that repeat themselves need no more memory.

Words are runs of letters, digits and non-ASCII characters with A-Z folded (``words.PLAIN``),
compared by 64-bit hashes. A null or empty text has no words, a test text without words has no
phrase, and repeated rows are each kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.storage import stored
from arrears.session import run_folder
from arrears.llm.words import PLAIN, word_hashes

SHARD_BYTES = 8 << 20
BLOCK_WORDS = 200_000
CANDIDATES = 1 << 18
GAP = 64        # empty places between documents, more than any slack can bridge
MAX_SLACK = 16

_SHARD = ("shard long, n_words array<int>, terms binary, ends binary, places binary, ids array<{id}>")
_HITS = ("shard long, row int, spans array<struct<start:int,stop:int>>, items array<string>, "
         "near_items array<string>")


def _shards(texts: list[bytes | None]) -> Iterator[slice]:
    """Runs of rows with about SHARD_BYTES of text; a longer text is a shard of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= SHARD_BYTES:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def _first_places(counts: np.ndarray) -> np.ndarray:
    """Place of each document's first word."""
    return MAX_SLACK + np.cumsum(counts + GAP) - (counts + GAP)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of ``docs``: one row per shard of documents."""
    id_type = docs.schema[doc_id].dataType

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            part = batch.column(0)[0].as_py() if batch.num_rows else 0
            texts = batch.column(2).to_pylist()
            for rows in _shards(texts):
                hashes, counts = word_hashes(texts[rows], PLAIN)
                places = (np.arange(hashes.size)
                          + np.repeat(_first_places(counts) - np.cumsum(counts) + counts, counts))
                order = np.argsort(hashes, kind="stable")
                terms, first = np.unique(hashes[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([(part << 32) + n]), pa.array([counts.astype(np.int32)]),
                    pa.array([terms.tobytes()]),
                    pa.array([np.append(first[1:], hashes.size).astype(np.uint32).tobytes()]),
                    pa.array([places[order].astype(np.uint32).tobytes()]),
                    pa.ListArray.from_arrays([0, rows.stop - rows.start], batch.column(1)[rows]),
                ], ["shard", "n_words", "terms", "ends", "places", "ids"])
                n += 1

    rows = docs.select(F.spark_partition_id().cast("long"), F.col(doc_id), F.col(text).cast("binary"))
    return stored(rows.mapInArrow(index, _SHARD.format(id=id_type.simpleString())), "phrase_index")


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indexes of the ranges [first, first + size), one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class _Phrases(NamedTuple):
    """Distinct phrases of some test texts.

    ``words`` has a row per phrase with places in ``vocabulary``, padded by -1. The items of a
    phrase are ``item[ends[phrase - 1]:ends[phrase]]``, numbers of ``names``.
    """
    names: list[str | None]
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    ends: np.ndarray

    def items_of(self, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Distinct pairs of a row and an item, for pairs of a row and a phrase."""
        row, phrase = np.unique(np.stack([row, phrase]), axis=1)
        begin = np.append(0, self.ends)[phrase]
        size = self.ends[phrase] - begin
        return np.unique(np.stack([np.repeat(row, size), self.item[_ranges(begin, size)]]), axis=1)


def _phrases(names: list[str | None], texts: list[np.ndarray], length: int) -> _Phrases:
    """Phrases of texts given as word hashes; one of at most ``length`` words is one phrase."""
    counts = np.array([t.size for t in texts])
    vocabulary, word = np.unique(np.concatenate(texts), return_inverse=True)
    n = np.maximum(counts - length + 1, 1)
    item = np.repeat(np.arange(counts.size), n)
    at = _ranges(np.cumsum(counts) - counts, n)[:, None] + np.arange(length)
    inside = np.arange(length) < np.minimum(counts, length)[item][:, None]
    words, phrase = np.unique(np.where(inside, word[np.where(inside, at, 0)], -1), axis=0, return_inverse=True)
    phrase, item = np.unique(np.stack([phrase.ravel(), item]), axis=1)
    return _Phrases(names, vocabulary, words, item, np.searchsorted(phrase, np.arange(len(words)), "right"))


def _phrase_blocks(tests: DataFrame, item_id: str, text: str, length: int) -> Iterator[_Phrases]:
    """Blocks of the phrases of all test texts. Pieces of a long text overlap, so no phrase is lost."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, _ = word_hashes([raw], PLAIN)
                firsts = range(0, max(words.size - length + 1, min(words.size, 1)), BLOCK_WORDS)
                for first in firsts:
                    piece = words[first:first + BLOCK_WORDS + length - 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name], pa.string()), pa.array([piece.tobytes()])], ["item", "words"])

    pieces = (tests.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
                   .mapInArrow(cut, "item string, words binary"))
    names, texts, size = [], [], 0
    for name, words in pieces.toLocalIterator():
        names.append(name)
        texts.append(np.frombuffer(bytes(words), np.uint64))
        size += texts[-1].size
        if size >= BLOCK_WORDS:
            yield _phrases(names, texts, length)
            names, texts, size = [], [], 0
    if names:
        yield _phrases(names, texts, length)


def _search(terms, ends, places, vocabulary, phrases, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases that occur in one shard with the place where each occurrence starts, in portions.

    With a slack, each word lies at most that many places from where this start puts it.
    """
    at = np.minimum(np.searchsorted(terms, vocabulary), terms.size - 1)
    begins = np.append(0, ends[:-1])
    size = np.where(terms[at] == vocabulary, ends[at] - begins[at], 0)
    listed = np.where(phrases < 0, np.iinfo(np.int64).max, size[phrases])
    alive = np.flatnonzero((listed > 0).all(axis=1))
    if not alive.size:
        return
    rarest = np.argsort(listed[alive], axis=1, kind="stable")
    words = np.take_along_axis(phrases[alive], rarest, axis=1)
    used = np.unique(words[words >= 0])
    lists = (np.repeat(used, size[used]) << 32) | places[_ranges(begins[at[used]], size[used])]

    def fitting(phrase, start, slack):
        for k in range(1, phrases.shape[1]):
            word = words[phrase, k]
            term, place = np.maximum(word, 0) << 32, start + rarest[phrase, k]
            low = term | np.maximum(place - slack, 0)
            near = np.minimum(np.searchsorted(lists, low), lists.size - 1)
            keep = (word < 0) | ((lists[near] >= low) & (lists[near] <= (term | np.maximum(place + slack, 0))))
            phrase, start = phrase[keep], start[keep]
        return phrase, start

    lead = words[:, 0]
    upto = np.cumsum(size[lead])
    for first in range(0, int(upto[-1]), CANDIDATES):
        candidate = np.arange(first, min(first + CANDIDATES, int(upto[-1])))
        phrase = np.searchsorted(upto, candidate, "right")
        listed_at = begins[at[lead[phrase]]] + candidate - (upto - size[lead])[phrase]
        start = places[listed_at].astype(np.int64) - rarest[phrase, 0]
        # Two words each within the slack of their places are within twice the slack of each other.
        phrase, start = fitting(phrase, start, 2 * slack)
        if slack:
            shifts = np.arange(-slack, slack + 1)
            phrase, start = fitting(np.repeat(phrase, shifts.size), (start[:, None] + shifts).ravel(), slack)
        if phrase.size:
            yield alive[phrase], start


def _merged(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the ranges [start, stop), as disjoint ranges."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.append(True, start[1:] > stop[:-1])
    return start[new], stop[np.append(np.flatnonzero(new)[1:] - 1, start.size - 1)]


def _hits(shard, phrases: _Phrases, slack: int) -> dict[int, tuple[list, list, list]]:
    """Spans, items and near items of the rows of one shard that have any."""
    n_words, terms, ends, places = shard
    first = _first_places(n_words.values.to_numpy().astype(np.int64))
    lists = (np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(ends.as_py(), np.uint32).astype(np.int64),
             np.frombuffer(places.as_py(), np.uint32))
    found: dict[int, tuple[list, list, list]] = {}
    if not lists[0].size:
        return found
    length = (phrases.words >= 0).sum(axis=1)

    def items(slack: int, kind: int, spans: list) -> None:
        pairs = [np.empty((2, 0), np.int64)]
        for phrase, start in _search(*lists, phrases.vocabulary, phrases.words, slack):
            row = np.maximum(np.searchsorted(first, start + slack, "right") - 1, 0)
            pairs.append(phrases.items_of(row, phrase))
            spans.append(_merged(start, start + length[phrase]))
        for row, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
            found.setdefault(row, ([], [], []))[kind].append(phrases.names[item])

    spans: list[tuple[np.ndarray, np.ndarray]] = []
    items(0, 1, spans)
    if spans:
        begin, stop = _merged(*map(np.concatenate, zip(*spans, strict=True)))
        row = np.searchsorted(first, begin, "right") - 1
        for r, a, b in zip(row.tolist(), (begin - first[row]).tolist(), (stop - first[row]).tolist(), strict=True):
            found[r][0].append({"start": a, "stop": b})
    if slack:
        items(slack, 2, [])
    return found


def _look_up(index: DataFrame, phrases: _Phrases, slack: int) -> DataFrame:
    """Rows of the index with what they share with one block of phrases; the others are left out."""
    types = [pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), *[pa.list_(pa.string())] * 2]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard, *lists = (c[k] for c in batch.columns)
                found = _hits(lists, phrases, slack)
                columns = zip(*found.values(), strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(found), pa.int64()), pa.array(list(found), pa.int32()),
                     *(pa.array(list(c), t) for c, t in zip(columns, types, strict=True))],
                    ["shard", "row", "spans", "items", "near_items"])

    return index.select("shard", "n_words", "terms", "ends", "places").mapInArrow(search, _HITS)


def find_phrases(index: DataFrame, tests: DataFrame, item_id: str = "item_id", text: str = "text",
                 length: int = 13, slack: int = 2, name: str = "doc_id") -> DataFrame:
    """Documents of the index with what they share with the test texts.

    A phrase is ``length`` consecutive words of a test text. Returns a row per document:

    * ``name``: its id, and ``n_words``;
    * ``spans``: the word ranges covered by exact occurrences of phrases, not overlapping within
      a block of test texts; ``n_hit``: the number of words in them;
    * ``items``: ids of the test texts with an exact phrase, distinct and sorted as strings;
    * ``near_items``: those with a phrase whose words all lie within ``slack`` places of where the
      phrase has them, for some place of its start.

    Test texts with a null id count as hits but are not listed.
    """
    if not 0 <= slack <= MAX_SLACK:
        raise ValueError(f"slack must lie between 0 and {MAX_SLACK}")
    spark = index.sparkSession
    folder = run_folder(spark, "phrase_hits")
    spark.createDataFrame([], _HITS).write.parquet(folder)
    for phrases in _phrase_blocks(tests, item_id, text, length):
        _look_up(index, phrases, slack).write.mode("append").parquet(folder)
    listed = lambda c: F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_list(c))))).alias(c)
    hits = (spark.read.schema(_HITS).parquet(folder).groupBy("shard", "row")
            .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), listed("items"), listed("near_items")))
    rows = (index.select("shard", F.posexplode(F.arrays_zip("ids", "n_words")).alias("row", "of"))
                 .select("shard", "row", F.col("of.ids").alias(name), F.col("of.n_words").cast("long").alias("n_words")))
    none = lambda c: F.coalesce(c, F.array().cast(hits.schema[c].dataType)).alias(c)
    found = rows.join(hits, ["shard", "row"], "left").select(
        "shard", "row", name, "n_words", none("spans"), none("items"), none("near_items"))
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("spans", zero, lambda a, s: F.struct(
        F.greatest(a["upto"], s["stop"]).alias("upto"),
        (a["n"] + F.greatest(s["stop"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n")))
    return found.withColumn("n_hit", covered["n"]).drop("shard", "row")


def contamination(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", share: float = 0.05,
                  **options) -> DataFrame:
    """``find_phrases`` over ``docs``, with ``contaminated`` true where at least ``share`` of a
    document's words lie in phrases of the test texts."""
    found = find_phrases(build_index(docs, doc_id), tests, name=doc_id, **options)
    parts = round(1 / share)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (parts * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """Rows of ``docs`` without the contaminated ones.

    A text's fate depends on the text alone, so rows are told apart by the text's MD5 and ids may
    be null or repeated.
    """
    key = F.md5(F.coalesce(F.col(text), F.lit("")))
    found = contamination(docs.select(key.alias("__key"), F.col(text).alias("text")), tests, "__key", **options)
    gone = found.filter("contaminated").select("__key")
    return docs.withColumn("__key", key).join(gone, "__key", "left_anti").select(*docs.columns)
