"""Rows next to each other in a large table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUTS = 256           # ranges of about equally many rows
PARTS = 4            # least parts that a range is cut into
ROWS = 10_000        # rows that a part may hold on average
FEW_PARTS = 1_000_000


def with_head_copies(df: DataFrame, order: str) -> DataFrame:
    """Deal rows into consecutive ``part`` numbers by ``order``, a number, with the row that follows each part.

    That row, the first of the next part, is repeated with ``follows`` true; after the last part
    comes the first one. The row after any other is then found within its part: see ``next_row``.
    Rows without a number come first.
    """
    at = F.col(order)
    steps = F.array(*(F.lit(i / CUTS) for i in range(CUTS + 1)))
    rows, cuts = df.agg(F.count("*"), F.percentile_approx(order, steps)).first()
    cuts = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    parts = max(PARTS, -(-rows // (CUTS * ROWS)))
    nth = F.size(F.filter(cuts, lambda c: c <= at))
    low, high = F.get(cuts, nth - 1).cast("double"), F.get(cuts, nth).cast("double")
    within = F.least(F.floor(parts * (at - low) / (high - low)), F.lit(parts - 1))
    dealt = df.withColumns({"part": F.coalesce(nth * parts + F.coalesce(within, F.lit(0)), F.lit(-1)).cast("long"),
                            "follows": F.lit(False)})
    # One row per part, far fewer than the rows of the table.
    every = Window.orderBy("part")
    heads = dealt.groupBy("part").agg(F.min(order).alias("__first")).select(
        F.col("part").alias("__part"), "__first",
        F.coalesce(F.lag("part").over(every), F.max("part").over(Window.partitionBy())).alias("__before"))
    if parts * CUTS <= FEW_PARTS:
        heads = F.broadcast(heads)           # three numbers per part; spares a shuffle of all rows
    first = (dealt.join(heads, (F.col("part") == F.col("__part")) & at.eqNullSafe(F.col("__first")))
                  .withColumns({"part": F.col("__before"), "follows": F.lit(True)}).select(*dealt.columns))
    return dealt.unionByName(first)


def next_row(order: str, *columns: str):
    """The ``columns`` of the row after each row of ``with_head_copies``; then drop rows that ``follows`` marks."""
    return F.lead(F.struct(*columns)).over(Window.partitionBy("part").orderBy("follows", order))
