"""Token counts of a byte-level BPE tokenizer without encoding most words.

Whether a vocabulary string encodes alone as one token is proven once, by merging each string
of the vocabulary on its own. Texts are cut into pre-tokens with the tokenizer's own pattern;
a pre-token in that proven list counts one, and only the rest go through the merges. Counts of
merged pre-tokens are remembered per task, up to ``REMEMBERED`` of them.

The tokenizer's added tokens (such as an end-of-text mark) are found in texts first and count
one each, as its library does by default. Nothing is added at the ends, truncated or padded.
A null text has no bytes and no tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this family.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED = 400_000


class Vocabulary(NamedTuple):
    """What tasks need: the tokenizer's JSON, its whole-token strings and its added tokens."""
    tokenizer: str
    whole: list[str]
    added: list[str]


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file, by Spark's readers, and prove which strings are whole tokens."""
    text = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).decode()
    spec = json.loads(text)
    before = spec.get("pre_tokenizer") or {}
    if (spec["model"]["type"] != "BPE" or spec.get("normalizer") or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space") or not before.get("use_regex", True)):
        raise ValueError("only byte-level BPE tokenizers without normaliser or prefix space are counted")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that take in white space or need word borders are not supported")
    model = Tokenizer.from_str(text).model
    letter_bytes = {letter: b for b, letter in byte_letters().items()}
    whole = []
    for entry in spec["model"]["vocab"]:
        if len(model.tokenize(entry)) == 1 and all(c in letter_bytes for c in entry):
            try:
                whole.append(bytes(letter_bytes[c] for c in entry).decode())
            except UnicodeDecodeError:
                pass    # part of a character: no pre-token equals it
    return Vocabulary(text, whole, [t["content"] for t in spec["added_tokens"]])


class _Counts(dict):
    """Tokens by pre-token; the missing ones are merged when asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.model = Tokenizer.from_str(vocabulary.tokenizer).model
        self.letters = {b: letter for b, letter in byte_letters().items()}
        self.whole = dict.fromkeys(vocabulary.whole, 1)
        self.update(self.whole)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)
        n = self[piece] = len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
        return n


def counter(vocabulary: Vocabulary):
    """A function that counts the tokens of one text."""
    counts, pieces = _Counts(vocabulary), regex.compile(PATTERN).findall
    added = re.compile("|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")

    def count(text: str) -> int:
        parts = added.split(text)
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces(part))) for part in parts)

    return count


def with_token_counts(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                      limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), in
    place of columns of these names.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(load_vocabulary(docs.sparkSession, path)))
    kept = [f for f in docs.schema if f.name not in ("n_bytes", "n_tokens", "over_limit")]
    schema = T.StructType([*kept, T.StructField("n_tokens", T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(Vocabulary(*shared.value))
        for batch in batches:
            found = [count(value.as_py() or "") for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, pa.int64())],
                                             schema.names)

    return (docs.mapInArrow(add, schema)
                .withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                              "over_limit": F.col("n_tokens") > limit}))
