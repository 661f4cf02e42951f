"""Order MinHash fingerprints and neighbouring rows, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from arrears.llm import neighbours, order_minhash

r = random.Random(4)
WORDS = [r.choice("bdfgk") + r.choice("aeiou") + r.choice(["", "n", "ñ", "漢"]) + str(i % 7) for i in range(400)]
LONG = " ".join(r.choice(WORDS) for _ in range(2000))
PARTS = LONG.split()


def fingerprint(spark, *texts):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "i int, text string, parts string")
    return [row["f"] for row in order_minhash.with_order_minhash(df).select("i", order_minhash.as_text("parts").alias("f"))
            .orderBy("i").collect()]


def alike(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    both = order_minhash.with_order_minhash(order_minhash.with_order_minhash(df, "a", "pa"), "b", "pb")
    return [row["n"] for row in both.select("i", order_minhash.likeness("pa", "pb").alias("n")).orderBy("i").collect()]


def test_fingerprints_of_odd_texts(spark):
    null, empty, blank, short, same, spaced, long = fingerprint(spark, None, "", " \n\t", "a b", "a b", "a\x0b b\n", LONG)
    assert null == empty == blank == ""
    assert len(short) == 8 and short == same == spaced
    assert len(long) == 8 * 64


def test_likeness_follows_the_share_of_edited_text(spark):
    half = " ".join(PARTS[:1000] + [w + "x" for w in PARTS[1000:]])
    tail = " ".join(PARTS[:1800] + [w + "x" for w in PARTS[1800:]])
    same, most, part, none, empty, one_empty = alike(
        spark, [(LONG, LONG), (LONG, tail), (LONG, half), (LONG, LONG.upper()), (None, ""), (LONG, "")])
    assert same == empty == 1 and none == one_empty == 0
    assert abs(most - 0.9) < 0.1 and abs(part - 0.5) < 0.15


def test_likeness_notices_order_and_repetition(spark):
    """Texts with the same word runs, in another order or number, are not alike."""
    blocks = [" ".join(PARTS[i:i + 8]) for i in range(0, 1600, 8)]
    turned, repeated = alike(spark, [(" ".join(blocks), " ".join(reversed(blocks))), ("a b c d e " * 300, "a b c d e " * 30)])
    assert turned < 0.75 and repeated < 0.5


@pytest.mark.parametrize("ids", [
    [5], [], list(range(3000)), [0, 1, 2, 10 ** 15, 10 ** 15 + 1], [i * i * i for i in range(-500, 500)]])
def test_next_row_in_order(spark, ids):
    shuffled = r.sample(ids, len(ids))
    df = spark.createDataFrame([(i, str(i)) for i in shuffled], "id long, name string").repartition(3)
    got = (neighbours.with_head_copies(df, "id").withColumn("next", neighbours.next_row("id", "name"))
           .filter("NOT follows").select("id", F.col("next.name")).collect())
    assert dict(map(tuple, got)) == {i: str(j) for i, j in zip(ids, ids[1:] + ids[:1])}
    assert len(got) == len(ids)
