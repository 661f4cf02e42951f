"""Deduplication, survivorship and conflict detection.

Scale notes. Exact deduplication is a ``groupBy`` over every column with a ``min`` of the
source position, so repeated copies collapse map-side before the shuffle: a value repeated
on a third of all rows costs one row per map task. Survivorship is a ranking window with a
``row_number() == 1`` filter, which Catalyst turns into a partial group limit before the
exchange, so a hot key is trimmed to one row per map task before it is shuffled. Conflict
flags use ``min != max`` (combinable, no ``Expand``); exact distinct counts are used only
where a count is the output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.sources.tables import SOURCE_ROW


def _row_key(cols: list[str]) -> Column:
    # A struct of all columns: equality treats null fields as equal, and one hashable key
    # replaces a many-column null-safe join.
    return F.struct(*[F.col(c) for c in cols])


def exact_duplicate_survivors(df: DataFrame, cols: list[str], order: str = SOURCE_ROW,
                              copies: str | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal), keeping the first source position.

    ``copies`` names an optional column with the number of raw rows the survivor stands for.
    """
    aggs = [F.min(order).alias(order)]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    return df.groupBy(*cols).agg(*aggs)


def flag_exact_duplicates(df: DataFrame, cols: list[str], order: str = SOURCE_ROW,
                          flag: str = "exact_duplicate_flag", first: str | None = None) -> DataFrame:
    """Flag (1) every row equal in ``cols`` to an earlier row in source order; first copies get 0.

    ``first`` names an optional column for the position of the first copy.

    The first position per distinct row is aggregated and joined back on a struct key; adaptive
    execution splits a skewed join partition when one row value is very common.
    """
    firsts = (df.groupBy(_row_key(cols).alias("__rowkey"))
                .agg(F.min(order).alias("__first")))
    flagged = (df.withColumn("__rowkey", _row_key(cols))
                 .join(firsts, "__rowkey", "left")
                 .withColumn(flag, (F.col(order) != F.col("__first")).cast("int")))
    return flagged.drop("__rowkey").withColumnRenamed("__first", first) if first else flagged.drop("__rowkey", "__first")


def later_exact_copies(df: DataFrame, cols: list[str], order: str = SOURCE_ROW,
                       survivors: DataFrame | None = None) -> DataFrame:
    """Rows equal in ``cols`` to an earlier row in source order.

    These are the rows whose position, which no two rows share, is not that of a first copy.
    ``survivors`` holds the first copies with their positions, if they are known already.
    """
    firsts = exact_duplicate_survivors(df, cols, order) if survivors is None else survivors
    return df.join(firsts.select(order), order, "left_anti")


def latest_snapshot(df: DataFrame, key: str, ts: str, order: str = SOURCE_ROW,
                    nulls_win: bool = False) -> DataFrame:
    """One whole row per non-null ``key``: the latest ``ts``, ties to the later source row.

    ``nulls_win`` makes a null ``ts`` count as later than any date (the scripted rule);
    otherwise a null loses to any date (the SQL rule).
    """
    ts_order = F.col(ts).desc_nulls_first() if nulls_win else F.col(ts).desc_nulls_last()
    w = Window.partitionBy(key).orderBy(ts_order, F.col(order).desc())
    return (df.filter(F.col(key).isNotNull())
              .withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))


def most_complete_record(df: DataFrame, key: str, score: str | Column, ts: str,
                         order: str = SOURCE_ROW) -> DataFrame:
    """One row per non-null ``key``: highest ``score``, then latest ``ts`` (nulls last),
    then the earlier source row."""
    score_col = F.col(score) if isinstance(score, str) else score
    w = Window.partitionBy(key).orderBy(score_col.desc(), F.col(ts).desc_nulls_last(),
                                        F.col(order).asc())
    return (df.filter(F.col(key).isNotNull())
              .withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))


def conflict_flags(df: DataFrame, key: str, cols: list[str], flag: str) -> DataFrame:
    """Per non-null key: ``flag`` = 1 if any of ``cols`` has more than one distinct non-null value.

    Exact comparison; a null against a value is no conflict. ``min != max`` over non-null
    values is equivalent to a distinct count above one and aggregates map-side.
    """
    differs = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in cols]
    any_diff = differs[0]
    for d in differs[1:]:
        any_diff = any_diff | d
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(any_diff.cast("int").alias(flag)))


def distinct_value_counts(df: DataFrame, key: str, cols: dict[str, str],
                          rows: str | None = None, row_col: str | None = None) -> DataFrame:
    """Per non-null key: exact count of distinct non-null values of each column.

    ``cols`` maps output name to input column; ``rows`` optionally adds the key's row count,
    counted over ``row_col`` when given (a never-null column such as the source position).

    Where the smallest and largest value agree, there is one value or none. Only the keys where they
    differ, normally few, are counted exactly, because several distinct counts multiply their rows.
    All steps ask for ``row_col``, so that they need the same columns and share one shuffle of ``df``.
    """
    keyed = df.filter(F.col(key).isNotNull())
    counted = [F.count(F.col(row_col) if row_col else F.lit(1)).alias(rows)] if rows else []
    ends = [f(src).alias(f"__{side}_{out}") for out, src in cols.items() for side, f in (("min", F.min), ("max", F.max))]
    base = keyed.groupBy(key).agg(*counted, *ends)
    differ = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"__min_{out}") != F.col(f"__max_{out}"), F.lit(False)) for out in cols])
    several = base.filter((F.col(rows) > 1) & differ if rows else differ).select(key)
    whole = keyed.filter(F.col(row_col).isNotNull()) if row_col else keyed
    exact = (whole.join(several, key, "left_semi").groupBy(key)
                  .agg(*[F.count_distinct(src).alias(f"__{out}") for out, src in cols.items()]))
    return base.join(exact, key, "left").select(key, *([rows] if rows else []), *[
        F.coalesce(f"__{out}", F.col(f"__min_{out}").isNotNull().cast("long")).alias(out) for out in cols])


def repeated_key_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Per non-null key: true when the key has more than one row (exact copies included)."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg((F.count(F.lit(1)) > 1).alias(flag)))


def non_unique_value_flag(df: DataFrame, raw: DataFrame, col: str, flag: str) -> DataFrame:
    """Flag rows of ``df`` whose ``col`` value occurs on more than one row of ``raw``.

    Nulls match each other, so a null value is flagged when ``raw`` holds several nulls.
    """
    counts = (raw.groupBy(F.col(col).alias("__value"))
                 .agg(F.count(F.lit(1)).alias("__n")))
    joined = df.join(counts, F.col(col).eqNullSafe(F.col("__value")), "left")
    return (joined.withColumn(flag, F.coalesce((F.col("__n") > 1).cast("int"), F.lit(0)))
                  .drop("__value", "__n"))


def reference_collisions(df: DataFrame, ref: str, owner: str, rows: str, owners: str,
                         flag: str, target: DataFrame | None = None,
                         row_col: str | None = None) -> DataFrame:
    """Attach per-reference row and distinct-owner counts and a collision flag.

    Counts are taken over ``df`` and attached to ``target`` (``df`` itself by default). A
    reference collides when it is on more than one row and more than one distinct non-null
    owner. Null references get null counts and flag 0: no null filter is applied, because an
    equi-join never matches a null reference, and leaving the input unfiltered lets Spark
    reuse an upstream shuffle of ``df``. ``row_col`` counts a never-null column for the same
    reason.
    """
    stats = (df.groupBy(ref)
               .agg(F.count(F.col(row_col) if row_col else F.lit(1)).alias(rows),
                    F.count_distinct(owner).alias(owners)))
    base = df if target is None else target
    return (base.join(stats, ref, "left")
                .withColumn(flag, F.when((F.col(rows) > 1) & (F.col(owners) > 1), 1).otherwise(0)))
