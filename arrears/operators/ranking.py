"""Places of rows within large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.sources.sinks import write_and_read

_PART_BITS = 8


def shuffled_places(df: DataFrame, by: list[str], key: str, seed: int, out: str = "place") -> DataFrame:
    """Number the rows of each group ``by`` from 1 in an order drawn from ``seed`` and ``key``.

    The order is that of a hash, so it depends on the keys alone, not on how rows are stored. A group
    is cut into ranges of the hash; each is sorted by itself and starts after the rows of the ranges
    before it. Nulls in ``by`` are values of their own.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    drawn = df.withColumns({"__group": F.struct(*by) if by else F.struct(F.lit(0)), "__draw": draw,
                            "__range": F.shiftright(draw, 64 - _PART_BITS)})
    within = Window.partitionBy("__group", "__range").orderBy("__draw", key)
    sizes = drawn.groupBy("__group", "__range").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__group", "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    return (drawn.withColumn("__place", F.row_number().over(within)).join(starts, ["__group", "__range"])
                 .withColumn(out, F.col("__start") + F.col("__place"))
                 .drop("__group", "__draw", "__range", "__n", "__start", "__place"))


def quantile_groups(df: DataFrame, score: str, key: str, groups: int, out: str) -> DataFrame:
    """Deal rows into ``groups`` equal groups by falling ``score``: 1 holds the highest.

    Sizes differ by at most one; equal scores are split by a hash of ``key``. The running count goes
    over one row per distinct score, so scores should be few compared with the rows.
    """
    placed = shuffled_places(df, [score], key, 0, "__nth")
    sizes = df.groupBy(score).agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(score, F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__start"),
                          F.sum("__n").over(Window.partitionBy()).alias("__all"))
    nth: Column = F.floor((F.col("__start") + F.col("__nth") - 1) * groups / F.col("__all")) + 1
    return placed.join(starts, score).withColumn(out, nth.cast("int")).drop("__nth", "__start", "__all")


def numbered(df: DataFrame, order: list[Column], out: str, path: str) -> DataFrame:
    """Number all rows from 1 along ``order``, which must tell any two rows apart.

    Rows are dealt into ranges of the order and stored with their range at ``path``, a new folder.
    Each range is then sorted by itself and starts after the rows of those before it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = write_and_read(df.repartitionByRange(parts, *order).withColumn("__range", F.spark_partition_id()), path)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
                   .select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (dealt.withColumn("__place", place).join(starts, "__range")
                 .withColumn(out, F.col("__start") + F.col("__place")).drop("__range", "__place", "__start"))
