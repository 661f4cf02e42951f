"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word is a mixture of three estimates: how often it followed the word
before, how often it occurs at all, and one over the number of known words. The weights depend
on how often the word before was seen, in buckets of a factor of two. They are learned by
expectation-maximisation on the training texts of a held-out slice, whose own counts are deleted
from the estimates meanwhile; the final estimates use the counts of all training texts.

Counting works in blocks, since the texts have far more word pairs than any task can hold:

1. Texts are cut into blocks, which are stored as word numbers.
2. Each block sends its distinct words and word pairs, as sorted hashes with counts, to the
   parts that they belong to. A frequent pair is one entry of a block, however often it occurs.
3. Each part adds up the counts of all blocks and answers every block in the order of its
   request, so answers hold no keys.
4. Each block meets its answers and scores its texts.

Tokens are runs without ASCII white space, with A-Z folded, and one end of text; words are told
apart by 64-bit hashes. A null or empty text has only its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.storage import stored
from arrears.llm.words import SPACED, mix, word_hashes

BLOCK_BYTES = 4 << 20
BLOCKS_PER_PART = 4     # a part holds the words and pairs of about so many blocks
START, END = np.uint64(1), np.uint64(2)     # stand for no word, before and after a text
BUCKETS = 48
STEPS = 4       # ratios of estimates are told apart in steps of a quarter of a factor of two
FIT, TUNE = 1, 2    # training texts; those of the slice on which weights are learned


def pack(numbers: np.ndarray) -> bytes:
    """Bytes of equal rank next to each other, which compresses sorted and small numbers well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the number of tokens of each."""
    hashes, counts = word_hashes(texts, SPACED)
    out = np.full(hashes.size + counts.size, END)
    out[np.arange(hashes.size) + np.repeat(np.arange(counts.size), counts)] = hashes
    return out, counts + 1


def _blocks(docs: DataFrame, doc_id: str, text: str, role: Column) -> DataFrame:
    """Stored blocks of texts; the slice for tuning has blocks of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            tuning = batch.column(2).to_numpy() == TUNE
            for group in (tuning, ~tuning):
                rows = batch.filter(pa.array(group))
                texts = rows.column(3).to_pylist()
                size = np.cumsum([len(t or b"") for t in texts]) // BLOCK_BYTES
                edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)] if texts else [0]
                for a, b in zip(edges, edges[1:], strict=False):
                    hashes, counts = _tokens(texts[a:b])
                    words, number = np.unique(np.append(hashes, START), return_inverse=True)
                    lists = lambda values: pa.ListArray.from_arrays([0, b - a], values)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([(rows.column(0)[0].as_py() << 32) + n]), lists(rows.column(1)[a:b]),
                        lists(rows.column(2)[a:b]), pa.array([counts.astype(np.int32)]), pa.array([pack(words)]),
                        pa.array([pack(number[:-1].astype(np.int32))])],
                        ["block", "ids", "roles", "counts", "words", "numbers"])
                    n += 1

    rows = docs.select(F.spark_partition_id().cast("long"), doc_id, role.cast("int"), F.col(text).cast("binary"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    return stored(rows.mapInArrow(cut, f"block long, ids array<{id_type}>, roles array<int>, counts array<int>, "
                                       "words binary, numbers binary"), "token_blocks")


class _Block:
    """The tokens of one stored block, with the hash of each token's pair with the one before."""

    def __init__(self, counts, words, numbers):
        self.counts = counts.values.to_numpy().astype(np.int64)
        self.words, self.word = unpack(words.as_py(), np.uint64), unpack(numbers.as_py(), np.int32)
        first = np.cumsum(self.counts) - self.counts
        self.before = np.append(0, self.word[:-1])
        self.before[first] = np.searchsorted(self.words, START)
        self.pairs = mix(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word])


def _requests(blocks: DataFrame, parts: int) -> DataFrame:
    """What each block asks of each part: sorted hashes of words and pairs with their counts."""
    borders = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, _, roles, counts, words, numbers in zip(*batch.columns, strict=True):
                block = _Block(counts, words, numbers)
                role = np.repeat(roles.values.to_numpy(), block.counts)
                pairs, pair = np.unique(block.pairs, return_inverse=True)
                for order, keys, at in ((1, block.words, block.word), (2, pairs, pair)):
                    fit, tune = (np.bincount(at[role == r], minlength=keys.size).astype(np.int32) for r in (FIT, TUNE))
                    edges = [0, *np.searchsorted(keys, borders).tolist(), keys.size]
                    # Parts that a block has nothing for are not asked, so a block's rows never
                    # outnumber its words and pairs, however many parts there are.
                    cuts = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name.as_py()] * len(cuts)), pa.array([order] * len(cuts), pa.int32()),
                        pa.array([k for k, _, _ in cuts], pa.int32()),
                        *(pa.array([pack(x[a:b]) for _, a, b in cuts]) for x in (keys, fit, tune))],
                        ["block", "n", "part", "keys", "fit", "tune"])

    return blocks.mapInArrow(ask, "block long, n int, part int, keys binary, fit binary, tune binary")


def _add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Totals of one part over all blocks, for each block in the order it asked."""
    keys = [unpack(k, np.uint64) for k in asked["keys"]]
    edges = np.cumsum([k.size for k in keys])[:-1]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    out = {"block": asked["block"], "n": asked["n"], "part": asked["part"]}
    total = np.zeros(distinct.size, np.int64)
    for name, kind in (("fit", "fit"), ("tune", "full")):
        own = np.concatenate([unpack(x, np.int32) for x in asked[name]])
        total += np.bincount(at, own, distinct.size).astype(np.int64)
        out[kind] = [pack(x) for x in np.split(total[at], edges)]
    return pd.DataFrame(out | {"known": [int((total > 0).sum()), *[0] * (len(asked) - 1)]})


def _answered(blocks: DataFrame, answers: DataFrame, kind: str, tasks: int) -> DataFrame:
    """Blocks with their answers: counts of the texts to fit on, or of all training texts."""
    parts = F.struct("n", "part", F.col(kind).alias("totals"))
    answers = answers.repartition(tasks, "block")
    return blocks.join(answers.groupBy("block").agg(F.array_sort(F.collect_list(parts)).alias("answers")), "block")


def _estimates(block: _Block, answers):
    """Counts for each token: of the pair, of the word before and of the word."""
    def total(order: int) -> np.ndarray:
        return np.concatenate([unpack(a["totals"].as_py(), np.int64) for a in answers if a["n"].as_py() == order])

    words, pairs = total(1), total(2)
    # Every text starts once, as it ends once.
    words[np.searchsorted(block.words, START)] = words[np.searchsorted(block.words, END)]
    _, pair = np.unique(block.pairs, return_inverse=True)
    return pairs[pair], words[block.before], words[block.word]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def _tuning_events(answered: DataFrame, n_fit: int, n_known: int) -> pd.DataFrame:
    """Held-out tokens by context bucket and by the ratios of their three estimates.

    The ratios are all that the weights depend on. Stepped, they have a bounded number of
    values, whatever the size of the corpus.
    """
    def steps(ratio: np.ndarray) -> np.ndarray:
        return np.where(ratio > 0, np.rint(STEPS * np.log2(np.maximum(ratio, 1e-300))), -9999).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, counts, words, numbers, answers in zip(*batch.columns, strict=True):
                pair, context, word = _estimates(_Block(counts, words, numbers), answers)
                events = np.stack([_bucket(context), steps(pair / np.maximum(context, 1) * (n_known + 1)),
                                   steps(word / max(n_fit, 1) * (n_known + 1))])
                found, n = np.unique(events, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(n)], ["bucket", "pair", "word", "n"])

    events = answered.mapInArrow(count, "bucket long, pair long, word long, n long")
    rows = events.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=["bucket", "pair", "word", "n"]).astype(np.int64)


def learn_weights(events: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Mixture weights by context bucket, by expectation-maximisation.

    First one mixture is learned for all buckets; each bucket starts from it and counts it as
    ten tokens, which decides where a bucket has no tokens. In a context never seen, the pair's
    estimate is zero, so its weight goes to the others.
    """
    ratio = lambda x: np.where(x > -9999, 2.0 ** (x / STEPS), 0.0)
    seen = np.stack([ratio(events["pair"].to_numpy()), ratio(events["word"].to_numpy()), np.ones(len(events))])
    n, bucket = events["n"].to_numpy(float), events["bucket"].to_numpy()

    def learn(group: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
        for _ in range(rounds):
            share = seen * weights[group].T
            share *= n / share.sum(axis=0)
            weights = np.stack([np.bincount(group, s, len(weights)) for s in share], axis=1) + prior
            weights /= weights.sum(axis=1, keepdims=True)
        return weights

    even = np.full((1, 3), 1 / 3)
    overall = learn(np.zeros(len(events), np.int64), even, even * 1e-3)
    weights = learn(bucket, np.repeat(overall, BUCKETS, axis=0), 10 * overall)
    weights[0] = [0, *weights[0, 1:] / weights[0, 1:].sum()]
    return weights


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text",
                tune_share: float = 0.1) -> DataFrame:
    """Score every text of ``docs`` by a model of the texts where ``train`` is true.

    About ``tune_share`` of the training texts, picked by a hash of the id, are the slice on
    which the weights are learned. Returns per row the id and:

    * ``trained``; ``n_tokens``; ``n_known``, the tokens that occur in the training texts;
      ``train_tokens``, the number of training tokens;
    * ``base_score``: log10 probability when words are drawn on their own, with 0.5 added to
      every count;
    * ``score``: log10 probability by the mixture.
    """
    tuned = F.pmod(F.xxhash64(doc_id, F.lit("tune")), F.lit(1 << 20)) < round(tune_share * (1 << 20))
    role = F.when(F.coalesce(train, F.lit(False)), F.when(tuned, TUNE).otherwise(FIT)).otherwise(0)
    blocks = _blocks(docs, doc_id, text, role)
    parts = blocks.count() // BLOCKS_PER_PART + 1
    # As many tasks as there are parts of words and of pairs, so no task grows with the corpus.
    asked = _requests(blocks, parts).repartition(2 * parts, "n", "part")
    answers = stored(asked.groupBy("n", "part").applyInPandas(
        _add_up, "block long, n int, part int, fit binary, full binary, known long"), "token_counts")
    size = lambda r: F.coalesce(F.sum(F.when(F.col("x.roles") == r, F.col("x.counts").cast("long"))), F.lit(0))
    n_fit, n_tune = blocks.select(F.explode(F.arrays_zip("roles", "counts")).alias("x")).agg(size(FIT), size(TUNE)).first()
    n_known = answers.filter("n = 1").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    tuning = blocks.filter(F.element_at("roles", 1) == TUNE)
    weights = learn_weights(_tuning_events(_answered(tuning, answers, "fit", 2 * parts), n_fit, n_known))
    total = n_fit + n_tune

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, roles, counts, words, numbers, found in zip(*batch.columns, strict=True):
                block = _Block(counts, words, numbers)
                pair, context, word = _estimates(block, found)
                weight = weights[_bucket(context)]
                mixed = (weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(total, 1)
                         + weight[:, 2] / (n_known + 1))
                base = (word + 0.5) / (total + 0.5 * (n_known + 1))
                first = np.cumsum(block.counts) - block.counts
                by_text = lambda x: pa.array(np.add.reduceat(x, first))
                yield pa.RecordBatch.from_arrays([
                    ids.values, pa.array(roles.values.to_numpy() > 0), pa.array(block.counts),
                    by_text((word > 0).astype(np.int64)), pa.array(np.full(first.size, total)),
                    by_text(np.log10(base)), by_text(np.log10(mixed))],
                    [doc_id, "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return _answered(blocks, answers, "full", 2 * parts).mapInArrow(score, f"`{doc_id}` {id_type}, trained boolean, n_tokens long, n_known long, "
                                      "train_tokens long, base_score double, score double")
