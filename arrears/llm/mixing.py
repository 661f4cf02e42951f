"""Mixing sources to target weights by fitting each source's budget exactly.

Every source gets a share of all words by its weight, up to ``MOST`` times what it has. A source
is taken whole as often as its target allows; the budget that remains is less than one pass and
is filled by a subset of its documents. Since documents of one length are interchangeable for a
budget, the subset is fitted on counts by exact length: a proportional draw from every length,
then single documents in seeded order, then a bounded-knapsack dynamic programme for the last
words. At last the planned number of documents of each length is picked by a seeded order of
ids, so reruns agree.

Lengths are non-negative word counts; null counts as 0. Sources are ordered by code point with
the null source last and weigh 1, 2, 3 in turn. Rows with the same id, length and source are
interchangeable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.storage import stored

MOST = 3        # no document is taken more often than this
SLOTS = 256     # parts of the seeded order in which documents of one length are counted


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``, one row per source.

    A source whose share exceeds ``MOST`` times its size is held there and the excess is shared
    again by weight. Held sources are those with the least size per weight, so running sums over
    the sources in that order give the share per weight that is left for each.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = lambda column, factor=1: (F.sum(column).over(everything)
                                     - factor * F.coalesce(F.sum(column).over(before), F.lit(0)))
    shares = (weighed.withColumn("share", left("source_size", MOST) / left("weight"))
                     .withColumn("held", MOST * F.col("source_size") < F.col("weight") * F.col("share")))
    # Past the first source that is not held, the running share only falls.
    share = F.max(F.when(~F.col("held"), F.col("share"))).over(everything)
    target = F.least(F.lit(float(MOST)) * F.col("source_size"), F.col("weight") * share)
    return shares.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _last_words(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Documents of each length whose words come nearest to ``budget`` (bounded knapsack).

    Counts are cut into powers of two, each taken or not. ``first[s]`` is the first of these
    parts with which the sum ``s`` can be reached; before it, the rest of the sum could be.
    """
    taken = np.zeros(lengths.size, np.int64)
    usable = np.flatnonzero((counts > 0) & (lengths > 0))
    if budget <= 0 or not usable.size:
        return taken
    room = int(budget + lengths[usable].min())
    first = np.full(room + 1, -1, np.int32)
    first[0] = 0
    parts = [(-1, 0)]
    for i in usable.tolist():
        left, many = int(min(counts[i], room // lengths[i])), 1
        while left and first[budget] < 0:
            many = min(many, left)
            step = many * int(lengths[i])
            reached = first[:-step] >= 0 if step <= room else np.empty(0, bool)
            new = np.flatnonzero(reached & (first[step:] < 0)) + step if reached.size else reached
            first[new] = len(parts)
            parts.append((i, many))
            left, many = left - many, 2 * many
    sums = np.flatnonzero(first >= 0)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, many = parts[first[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def fit_budget(budget: int, lengths: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    ``budget`` is at most the words of all documents. Above half of them, the documents to leave
    out are fitted instead, as there is more choice among those.
    """
    words = int((lengths * counts).sum())
    if budget <= 0 or words == 0:
        return np.zeros(lengths.size, np.int64)
    if 2 * budget > words:
        return counts - fit_budget(words - budget, lengths, counts, seed)
    taken = np.floor(counts * (budget / words)).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    # Single documents while more is left than any few documents hold, in random order.
    order = np.random.default_rng(seed).permutation(np.flatnonzero(taken < counts))
    ahead = np.cumsum(lengths[order])
    more = order[ahead <= rest - 2 * int(lengths.max())]
    taken[more] += 1
    rest -= int(lengths[more].sum())
    shuffled = np.random.default_rng(seed + 1).permutation(lengths.size)
    last = np.zeros(lengths.size, np.int64)
    last[shuffled] = _last_words(rest, lengths[shuffled], (counts - taken)[shuffled])
    return taken + last


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                seed: int = 7) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns the rows of ``docs`` with ``source_size``, ``target`` (its source's) and ``taken``
    (whole repeats of ``size``), which replace columns of these names.
    """
    # Null sources get a key of their own, so that they can be joined like any other.
    key = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    slot = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(SLOTS)).cast("int")
    keyed = (docs.drop("source_size", "target", "taken")
                 .withColumns({"__source": key, "__size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
                               "__slot": slot}))
    counts = stored(keyed.groupBy("__source", "__size", "__slot").agg(F.count("*").alias("n")), "lengths")
    sizes = counts.groupBy("__source").agg(F.sum(F.col("__size") * F.col("n")).alias("source_size"))
    named = F.when(F.col("__source") != "", F.substring("__source", 2, 1 << 30))
    targets = stored(source_targets(sizes.select(named.alias("source"), "source_size"))
                     .select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("__source"),
                             "source_size", "target"), "targets")

    def plan(of_source: pd.DataFrame) -> pd.DataFrame:
        lengths, n = of_source["__size"].to_numpy(), of_source["n"].to_numpy()
        words, target = int(of_source["source_size"].iloc[0]), float(of_source["target"].iloc[0])
        whole = min(int(target // words), MOST) if words else 0
        budget = round(target - whole * words) if whole < MOST else 0
        return pd.DataFrame({"__source": of_source["__source"], "__size": lengths, "__whole": whole,
                             "picked": fit_budget(budget, lengths, n, seed)})

    lengths = counts.groupBy("__source", "__size").agg(F.sum("n").alias("n")).join(targets, "__source")
    plans = lengths.groupBy("__source").applyInPandas(
        plan, "__source string, __size long, __whole int, picked long")
    # Of each length, take whole slots of the seeded order and part of one slot.
    before = (Window.partitionBy("__source", "__size").orderBy("__slot")
                    .rowsBetween(Window.unboundedPreceding, -1))
    quotas = (counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
                    .join(plans, ["__source", "__size"]).join(targets, "__source")
                    .select("__source", "__size", "__slot", "source_size", "target", "__whole",
                            (F.col("picked") - F.col("before")).alias("__quota")))
    in_slot = Window.partitionBy("__source", "__size", "__slot").orderBy(F.xxhash64(doc_id, F.lit(seed)), doc_id)
    picked = (F.row_number().over(in_slot) <= F.col("__quota")).cast("int")
    return (keyed.join(quotas, ["__source", "__size", "__slot"])
                 .withColumn("taken", F.col("__size") * (F.col("__whole") + picked))
                 .drop("__source", "__size", "__slot", "__whole", "__quota"))
