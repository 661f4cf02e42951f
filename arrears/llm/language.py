"""Language identification with a string kernel.

The kernel of two texts is the share of byte n-grams that both contain (2 to 4 bytes long, in
one blended spectrum; presence only, not counts), normalised to one for equal texts. N-grams
are told apart by a hash into ``FEATURES`` columns. A Nyström map over landmark texts turns the
kernel into a short vector, on which kernel ridge regression learns one scorer per language
against all others. Documents are scored by products of whole batches of presence rows with the
landmarks and the learned weights.

Texts are lower-cased, everything but letters becomes a space, and a text is cut into pieces of
about ``PIECE`` bytes that are scored apart and averaged by length, so a long text is read whole
and looks like the texts learned from.

A null text or one without a letter gets ``und`` with score 0. When no labelled text can be
learned from, every text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
PIECE = 2048
FEATURES = 1 << 13
ORDERS = (2, 3, 4)
ROWS = 512          # pieces scored in one matrix product


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray   # features x landmarks, columns of length one
    weights: np.ndarray     # landmarks x languages


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def cleaned(text: Column) -> Column:
    """Lower case, with every run of characters that are not letters or combining marks as one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ").cast("binary")


def _pieces(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Pieces of all texts, with the row and the length of each."""
    pieces, rows = [], []
    for row, text in enumerate(texts):
        n = max(1, round(len(text) / PIECE))
        cuts = [len(text) * i // n for i in range(n + 1)]
        pieces += [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        rows += [row] * n
    return pieces, np.array(rows), np.array([max(1, len(p)) for p in pieces])


def presence(pieces: list[bytes]) -> np.ndarray:
    """One row per piece with equal values in the columns of its n-grams, of length one."""
    data = np.frombuffer(b" ".join(pieces) + b" " * max(ORDERS), np.uint8).astype(np.uint32)
    sizes = np.array([len(p) + 1 for p in pieces])
    row = np.repeat(np.arange(len(pieces), dtype=np.int64) * FEATURES, sizes)
    out = np.zeros(len(pieces) * FEATURES, np.float32)
    code = data[:row.size].copy()
    for n in range(1, max(ORDERS)):
        code = code * np.uint32(257) + data[n:n + row.size]
        if n + 1 in ORDERS:
            mixed = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            out[row + mixed] = 1
    out = out.reshape(len(pieces), FEATURES)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit(texts: list[bytes], labels: list[str], n_landmarks: int = 160, ridge: float = 0.1) -> Model:
    """Learn from labelled cleaned texts; landmarks are taken in turn from each language.

    The regression's sums are added up over ``ROWS`` pieces at a time, so memory does not grow
    with the texts.
    """
    languages = sorted(set(labels))
    pieces, row, _ = _pieces(texts)
    number = {language: k for k, language in enumerate(languages)}
    truth = np.array([number[x] for x in labels])[row]
    turn = np.empty(truth.size, np.int64)
    for k in range(len(languages)):
        turn[truth == k] = np.arange((truth == k).sum())
    landmarks = presence([pieces[i] for i in np.argsort(turn, kind="stable")[:n_landmarks]]).T.copy()
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    good = values > 1e-6
    nystrom = vectors[:, good] / np.sqrt(values[good])
    # Each language weighs the same, however many of its texts were given.
    weight = 1 / np.bincount(truth)[truth]
    inner = ridge * np.eye(nystrom.shape[1]) / truth.size
    outcome = np.zeros((nystrom.shape[1], len(languages)))
    for i in range(0, truth.size, ROWS):
        some = slice(i, i + ROWS)
        mapped = (presence(pieces[some]) @ landmarks) @ nystrom
        weighed = (mapped * weight[some, None]).T
        inner += weighed @ mapped
        outcome += weighed @ (truth[some, None] == np.arange(len(languages)))
    learned = np.linalg.solve(inner, outcome)
    return Model(languages, landmarks, (nystrom @ learned).astype(np.float32))


def predict(model: Model, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """Best language of each cleaned text and its score from 0 to 1."""
    pieces, row, size = _pieces(texts)
    scores = np.concatenate([(presence(pieces[i:i + ROWS]) @ model.landmarks) @ model.weights
                             for i in range(0, len(pieces), ROWS)])
    first = np.flatnonzero(np.diff(row, prepend=-1))
    mean = np.add.reduceat(scores * size[:, None], first) / np.add.reduceat(size, first)[:, None]
    best = mean.argmax(axis=1)
    return [model.languages[k] for k in best], np.clip(mean[np.arange(len(texts)), best], 0, 1)


def sample_labelled(docs: DataFrame, text: str, label: str, per_language: int, max_chars: int,
                    most: int) -> DataFrame:
    """About ``per_language`` distinct labelled texts of each language, picked by a hash of the text.

    With so many languages that this would exceed ``most``, each gets an equal part of ``most``.
    Of a text longer than ``max_chars`` a passage of that length is taken, at a place set by its hash.
    """
    usable = (docs.filter(F.col(label).isNotNull() & has_letter(F.col(text)))
                  .select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"),
                          F.xxhash64(text, F.lit("sample")).alias("hash")))
    # One number per language; the texts themselves are filtered where they are.
    counts = usable.groupBy("label").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not counts:
        return usable.select(cleaned(F.col("text")).alias("text"), "label")
    each = min(per_language, max(1, most // len(counts)))
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["label"], min(1.0, each / max(1, r["n"])))))
    place = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    passage = F.substring(F.col("text"), (F.pmod("hash", room) + 1).cast("int"), F.lit(max_chars))
    return (usable.filter(place < F.element_at(share, F.col("label"))).withColumn("text", passage)
                  .filter(has_letter(F.col("text"))).select(cleaned(F.col("text")).alias("text"), "label").distinct())


def train(docs: DataFrame, text: str = "text", label: str = "lang",
          per_language: int = 400, max_chars: int = 20_000, most: int = 20_000) -> Model | None:
    """Learn from a sample of the labelled rows of ``docs``.

    The sample has about ``per_language`` texts of each language, each cut to at most
    ``max_chars`` characters, and about ``most`` in all, shared evenly by all languages; this
    bounds what the driver holds.
    """
    rows = sample_labelled(docs, text, label, per_language, max_chars, most).collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["text"])))
    return fit([bytes(r["text"]) for r in rows], [r["label"] for r in rows]) if rows else None


def with_language(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, in place of columns of these names."""
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "lang_score", "__cleaned")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("__cleaned").to_pylist()
            known = [i for i, t in enumerate(texts) if t is not None] if model else []
            languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                found, scores[known] = predict(model, [texts[i] for i in known])
                for i, language in zip(known, found, strict=True):
                    languages[i] = language
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(languages), pa.array(scores)], schema.names)

    # Cleaning keeps combining marks, which emoji have too, so letters are looked for in the text itself.
    lettered = F.when(has_letter(F.col(text)), cleaned(F.col(text)))
    return docs.withColumn("__cleaned", lettered).mapInArrow(add, schema)
