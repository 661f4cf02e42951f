"""Groups of records that shared values link, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.session import run_folder
from arrears.sources.sinks import write_and_read


def linked_groups(shared: DataFrame, record: str, value: str) -> DataFrame:
    """The smallest record that each record reaches through shared values.

    ``shared`` has a row per record and value it carries. Returns ``record`` and ``group``, one row
    per record with at least one value.

    Each round gives every value the smallest group among its records, every record the smallest
    among its values, and then lets each record take over the group that its own group's record has
    reached, which shortens long chains. Both steps are partial minima, so a value on a third of all
    records costs one row per task, and records of a value are never paired or gathered. A round is
    stored before the next; the last one changes nothing.
    """
    spark = shared.sparkSession
    folder = run_folder(spark, "linked_groups")
    edges = write_and_read(shared.select(F.col(record).alias("record"), F.col(value).alias("value"))
                           .filter("record IS NOT NULL AND value IS NOT NULL").distinct(), f"{folder}/edges")
    groups = edges.select("record").distinct().withColumn("group", F.col("record"))
    step, open_ = 0, True
    while open_:
        least = edges.join(groups, "record").groupBy("value").agg(F.min("group").alias("group"))
        near = edges.join(least, "value").groupBy("record").agg(F.min("group").alias("near"))
        far = near.select(F.col("record").alias("near"), F.col("near").alias("far"))
        now = (groups.join(near, "record").join(far, "near", "left")
                     .select("record", F.least("far", "near", "group").alias("group"),
                             (F.least("far", "near", "group") != F.col("group")).alias("moved")))
        now = write_and_read(now, f"{folder}/round-{step}")
        groups, open_, step = now.select("record", "group"), not now.filter("moved").isEmpty(), step + 1
    return groups
