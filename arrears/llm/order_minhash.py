"""Order MinHash fingerprints: sketches of a text that also notice changed order.

The items of a text are its runs of ``RUN`` words, each numbered by how often the run came before,
so repetitions count. A hash of run and number deals the items into bins. Of each bin the
``KEPT`` items with the smallest hashes are selected and put back into text order, and the hash of
that sequence is the bin's part of the fingerprint. Two texts share a part only where they share
the runs and their order, so the parts in common fall with the share of the text that was edited.

Everything is done by DataFrame functions, text by text, without a shuffle. Texts shorter than a
run are one item as a whole; null, empty and blank texts have none and an empty fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 5
BIN_BITS = 6         # 64 bins
KEPT = 2
PART_BITS = 32       # of a bin's part: its number, then bits of the hash


def _bin(hash_: Column) -> Column:
    return F.shiftrightunsigned(hash_, 64 - BIN_BITS)


def _words(text: str) -> Column:
    """Hashes of the words between white space. One space as separator splits without a regular expression."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))
    return F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w))


def with_order_minhash(df: DataFrame, text: str = "text", name: str = "parts") -> DataFrame:
    """Add the fingerprint of ``text`` as an array of longs, one per bin that has items.

    Each step below uses an array of the step before more than once, so Spark computes it once.
    """
    word = lambda i: F.get("__words", i)
    runs = F.transform(F.slice("__words", 1, F.greatest(F.size("__words") - RUN + 1, F.lit(1))), lambda first, i: F.struct(
        F.xxhash64(first, *(word(i + j) for j in range(1, RUN))).alias("hash"), i.alias("place")))
    run, size = lambda i: F.get("__runs", i), F.size("__runs")
    # Equal runs are next to each other, in text order. The first keeps its hash; later ones get new
    # hashes from their numbers.
    firsts = F.filter(F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>")),
                      lambda i: (i == 0) | (run(i)["hash"] != run(i - 1)["hash"]))
    ends = F.filter(F.transform("__firsts", lambda first, i: F.struct(
        first.alias("first"), F.coalesce(F.get("__firsts", i + 1), size).alias("end"))), lambda r: r["end"] > r["first"] + 1)
    later = F.flatten(F.transform(ends, lambda r: F.transform(F.sequence(r["first"] + 1, r["end"] - 1), lambda i: F.struct(
        F.xxhash64(run(i)["hash"], i - r["first"]).alias("hash"), run(i)["place"].alias("place")))))
    items = F.sort_array(F.concat(F.transform("__firsts", lambda i: run(i)), later))
    selected = F.filter("__items", lambda item, i: (i < KEPT) | (
        _bin(F.get("__items", i - KEPT)["hash"]) != _bin(item["hash"])))
    in_order = F.sort_array(F.transform(selected, lambda item: F.struct(
        _bin(item["hash"]).alias("bin"), item["place"].alias("place"), item["hash"].alias("hash"))))
    item = lambda i: F.get("__selected", i)
    held = F.size("__selected")
    lasts = F.filter(F.when(held > 0, F.sequence(F.lit(0), held - 1)).otherwise(F.array().cast("array<int>")),
                     lambda i: (i == held - 1) | (item(i + 1)["bin"] != item(i)["bin"]))
    same_bin = lambda i, j: F.when(item(i - j)["bin"] == item(i)["bin"], item(i - j)["hash"])
    parts = F.transform(lasts, lambda i: F.shiftleft(item(i)["bin"], PART_BITS - BIN_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(*(same_bin(i, j) for j in reversed(range(KEPT)))), 64 - PART_BITS + BIN_BITS)))
    return (df.withColumn("__words", _words(text)).withColumn("__runs", F.sort_array(F.when(
                  F.size("__words") > 0, runs).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>"))))
              .withColumn("__firsts", firsts).withColumn("__items", items).withColumn("__selected", in_order)
              .withColumn(name, parts)
              .drop("__words", "__runs", "__firsts", "__items", "__selected"))


def as_text(parts: str) -> Column:
    """The fingerprint as hexadecimal digits, eight per part."""
    return F.array_join(F.transform(parts, lambda p: F.lower(F.lpad(F.hex(p), PART_BITS // 4, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of text that two fingerprinted texts have in common, from 0 to 1.

    A part holds ``KEPT`` items, so the share of equal parts is about that power of the share of
    common items among all items of both. Two texts without items are alike.
    """
    bins = lambda parts: F.transform(parts, lambda p: F.shiftright(p, PART_BITS - BIN_BITS))
    equal = F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))
    common = F.pow(F.when((F.size(a) > 0) | (F.size(b) > 0), equal).otherwise(1.0), F.lit(1 / KEPT))
    return 2 * common / (1 + common)
