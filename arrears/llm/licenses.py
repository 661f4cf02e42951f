"""License scan by diagonal voting, in DataFrame operations only.

Every short run of consecutive words of every text is hashed and joined to the places where the
license templates have that run. A match votes for a diagonal: its place in the text less its
place in the template, which is where the template would start. Votes of one diagonal are the
set bits of numbers, one for each chunk of ``CHUNK`` template places, so repeated rows and
repeated votes change nothing and a template may have any length.

* A diagonal with all votes of a template is an exact occurrence of it.
* Diagonals at most ``slack`` apart are merged, which bridges words that were added or left
  out. The merged span of a sentence is verified: it must hold ``min_share`` of the sentence's
  runs and be at most half as long again as the sentence. Where sentences begin alike, the one
  that explains most of the text counts, so a notice gets the label of its own license only.
* Of a whole license text, any passage of ``min_words`` words counts. Licenses share passages, so
  one that lies inside a longer passage of another license text is left out.

Phrases and sentences vote by runs of two words. Whole texts vote by runs of four, because most
pairs of words in them are common in any text.

Words are runs of ASCII letters, digits and non-ASCII characters with A-Z folded. A null or
empty text has no words. Texts are matched by two 64-bit hashes of the text, so ids may be null
or repeated.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license. Every occurrence counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Characteristic sentences of common licenses, recognised also when a few words differ.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license": "gpl",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work is licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives": "cc-by-nd",
    "this work is licensed under a creative commons attribution noderivs": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "this work is licensed under a creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Whole license texts, of which any longer passage is recognised. The Creative Commons licenses have
# most of their text in common, so a passage of one names the family only.
TEXTS = {
    "Apache-2.0": "apache",
    "BSD-3-Clause": "bsd",
    "CC-BY-SA-4.0": "creative-commons",
    "GPL-1.0": "gpl",
    "GPL-2.0": "gpl",
    "GPL-3.0": "gpl",
    "MIT": "mit",
    "MPL-1.1": "mpl",
    "MPL-2.0": "mpl",
    "Unlicense": "unlicense",
}

CHUNK = 62              # votes of a chunk are bits of a long
PAIR, RUN = 2, 4        # words of a vote for phrases and sentences, and for whole texts


def words_of(text: Column) -> Column:
    """Words of a text in order; none for a null text."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(folded, NOT_WORD), "")


def license_texts() -> dict[str, str]:
    """The whole license texts with their labels."""
    folder = Path(__file__).with_name("license_texts")
    return {(folder / f"{name}.txt").read_text("utf-8"): label for name, label in TEXTS.items()}


def _runs(words: Column) -> Column:
    """Each word with the next ones; null where the words end."""
    return F.arrays_zip(*(F.slice(words, i + 1, (1 << 31) - 1).alias(f"w{i}") for i in range(RUN)))


def _hash(size: int) -> Column:
    return F.xxhash64(*(f"run.w{i}" for i in range(size)))


def _templates(docs: DataFrame, phrases: dict[str, str], sentences: dict[str, str],
               texts: dict[str, str]) -> DataFrame:
    """Places of all word runs of the templates: a table whose size is set by the code."""
    groups = ((phrases, True, PAIR), (sentences, False, PAIR), (texts, False, RUN))
    rows = [(text, label, exact, size) for group, exact, size in groups for text, label in group.items()]
    listed = pa.table({
        "template": pa.array(range(len(rows)), pa.int32()), "text": pa.array([r[0] for r in rows], pa.string()),
        "label": pa.array([r[1] for r in rows], pa.string()), "exact": pa.array([r[2] for r in rows], pa.bool_()),
        "size": pa.array([r[3] for r in rows], pa.int32())})
    return (docs.sparkSession.createDataFrame(listed).withColumn("words", words_of(F.col("text")))
                .withColumn("runs", F.size("words") - F.col("size") + 1)
                .select("template", "label", "exact", "size", "runs", F.posexplode(_runs(F.col("words"))).alias("place", "run"))
                .filter("place < runs")
                .select("template", "label", "exact", "size", "runs", "place",
                        F.when(F.col("size") == PAIR, _hash(PAIR)).otherwise(_hash(RUN)).alias("hash")))


def license_spans(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  sentences: dict[str, str] = SENTENCES, texts: dict[str, str] | None = None, slack: int = 2,
                  min_share: float = 0.7, min_words: int = 18) -> DataFrame:
    """License spans per distinct text of ``docs``; ``texts`` are ``license_texts()`` by default.

    Returns the text's hashes ``text_a`` and ``text_b``, ``label``, ``exact`` (a phrase),
    ``n_places`` (exact occurrences), ``first_start`` and ``last_start`` (of those; words from 0),
    ``start`` and ``stop`` (the span's words) and ``share`` (of the template's runs).
    """
    templates = _templates(docs, phrases, sentences, license_texts() if texts is None else texts)
    runs = (docs.select(*_text_hashes(text), words_of(F.col(text)).alias("words"))
                .select("text_a", "text_b", F.posexplode(_runs(F.col("words"))).alias("at", "run"))
                .select("text_a", "text_b", "at", F.explode(F.array(_hash(PAIR), _hash(RUN))).alias("hash")))
    template = ["text_a", "text_b", "template", "label", "exact", "size", "runs"]
    chunks = (runs.join(F.broadcast(templates), "hash")
                  .groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal"),
                           F.floor(F.col("place") / CHUNK).alias("chunk"))
                  .agg(F.bit_or(F.expr(f"shiftleft(1L, place % {CHUNK})")).alias("votes"),
                       F.min("at").alias("start"), F.max(F.col("at") + F.col("size")).alias("stop")))
    by_template = Window.partitionBy("text_a", "text_b", "template")
    along = by_template.orderBy("diagonal", "chunk")
    # Exact phrases stand alone: two of them side by side are two places.
    far = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(slack)
    on_diagonal = Window.partitionBy("text_a", "text_b", "template", "diagonal")
    whole = (F.sum(F.bit_count("votes")).over(on_diagonal) == F.col("runs")) & (F.col("chunk") == 0)
    # Passages of a whole text end where the next votes are more than a run away.
    onwards = Window.partitionBy("text_a", "text_b", "template", "merged").orderBy("start", "stop", "diagonal", "chunk")
    before = F.max("stop").over(onwards.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("size") == RUN) & (F.col("start") > before + RUN)
    number = lambda flag: F.coalesce(flag, F.lit(False)).cast("int")
    spans = (chunks.withColumns({"far": number(far), "whole": whole})
                   .withColumn("merged", F.sum("far").over(along))
                   .withColumn("apart", number(apart)).withColumn("passage", F.sum("apart").over(onwards))
                   .groupBy(*template, "merged", "passage", "chunk")
                   .agg(F.bit_count(F.bit_or("votes")).alias("seen"), F.count_if("whole").alias("n_places"),
                        F.min(F.when(F.col("whole"), F.col("diagonal"))).alias("first_start"),
                        F.max(F.when(F.col("whole"), F.col("diagonal"))).alias("last_start"),
                        F.min("start").alias("start"), F.max("stop").alias("stop"))
                   .groupBy(*template, "merged", "passage")
                   .agg(F.sum("seen").alias("seen"), F.sum("n_places").alias("n_places"),
                        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
                        F.min("start").alias("start"), F.max("stop").alias("stop"))
                   .withColumn("share", F.col("seen") / F.col("runs"))
                   .filter(F.when(F.col("exact"), F.col("n_places") > 0)
                            .when(F.col("size") == RUN, F.col("seen") + RUN - 1 >= min_words)
                            .otherwise((F.col("share") >= min_share)
                                       & (F.col("stop") - F.col("start") <= 1.5 * (F.col("runs") + 1)))))
    # The longest passage that reaches as far; of equal ones, that with the most votes, and of
    # sentences with equal votes that which is more complete.
    spans = spans.withColumn("complete", F.when(F.col("size") == PAIR, F.col("share")).otherwise(0.0))
    extent = F.struct("stop", -F.col("start"), "seen", "complete")
    outer = F.max(extent).over(Window.partitionBy("text_a", "text_b", "size", "exact").orderBy(
        "start", F.desc("stop"), F.desc("seen"), F.desc("complete")))
    return (spans.withColumn("inside", ~F.col("exact") & (outer != extent)).filter("NOT inside")
                 .drop("template", "size", "runs", "merged", "passage", "seen", "complete", "inside"))


def _text_hashes(text: str) -> list[Column]:
    return [F.xxhash64(F.col(text)).alias("text_a"), F.xxhash64(F.lit("b"), F.col(text)).alias("text_b")]


def scan_licenses(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Licenses named or quoted in each text.

    Returns the rows of ``docs`` with these columns, which replace columns of the same names:
    ``n_words``; ``n_phrases``, the number of places of license phrases; ``first_word`` and
    ``last_word``, their smallest and largest start (null without one); ``phrase_labels`` and
    ``license_labels``, the distinct labels of phrases and of all spans in order, joined by
    commas; ``license_score``, the largest share of a template that was found.
    """
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.collect_set(labels)))
    found = (license_spans(docs, text, **options).groupBy("text_a", "text_b")
             .agg(F.sum(F.when(F.col("exact"), F.col("n_places"))).alias("n_phrases"),
                  F.min(F.when(F.col("exact"), F.col("first_start"))).cast("long").alias("first_word"),
                  F.max(F.when(F.col("exact"), F.col("last_start"))).cast("long").alias("last_word"),
                  listed(F.when(F.col("exact"), F.col("label"))).alias("phrase_labels"),
                  listed("label").alias("license_labels"), F.max("share").alias("license_score")))
    a, b = _text_hashes(text)
    new = ["n_phrases", "first_word", "last_word", "phrase_labels", "license_labels", "license_score"]
    rows = docs.drop("n_words", "text_a", "text_b", *new)
    return (rows.withColumns({"n_words": F.size(words_of(F.col(text))).cast("long"), "text_a": a, "text_b": b})
                .join(found, ["text_a", "text_b"], "left").drop("text_a", "text_b")
                .fillna({"n_phrases": 0, "phrase_labels": "", "license_labels": "", "license_score": 0.0}, new))
