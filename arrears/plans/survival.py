"""How long accounts take to pay, counting fairly those that have not paid yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000     # microseconds


def time_to_payment_curves(eligibility: DataFrame, spine: DataFrame, valid_payments: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier estimate of the share still unpaid, per risk segment and day since placement.

    An account starts at its first month with collections and is watched over the full days up to
    ``as_of`` or its first payment. Accounts are counted by segment and last day watched; all else
    works on these counts, one row per segment and day.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    days = lambda until: F.floor(F.timestamp_diff("MICROSECOND", F.col("start"), until) / DAY)
    placed = eligibility.groupBy("account_id").agg(F.min("eligible_month").cast("timestamp_ntz").alias("start"))
    first = (valid_payments.select("account_id", "event_at").join(placed, "account_id").filter("event_at >= start")
                           .groupBy("account_id").agg(F.min("event_at").alias("paid_at")))
    watched = (placed.join(first, "account_id", "left").join(spine.select("account_id", "risk_segment"), "account_id", "left")
                     .select("risk_segment", days(F.col("paid_at")).alias("pays"), (days(now) - 1).alias("last"))
                     .filter("last >= 0"))
    pays = F.coalesce(F.col("pays") <= F.col("last"), F.lit(False))
    per_day = (watched.groupBy("risk_segment", F.when(pays, F.col("pays")).otherwise(F.col("last")).cast("int").alias("day"))
                      .agg(F.count(F.lit(1)).alias("__n"), F.count_if(pays).alias("paid")))
    later = Window.partitionBy("risk_segment").orderBy(F.col("day").desc())
    upto = Window.partitionBy("risk_segment").orderBy("day")
    at_risk = per_day.withColumn("at_risk", F.sum("__n").over(later)).filter("paid > 0")
    left = F.product(1 - F.col("paid") / F.col("at_risk")).over(upto)
    spread = F.sum(F.try_divide(F.col("paid").cast("double"), F.col("at_risk") * (F.col("at_risk") - F.col("paid")))).over(upto)
    return (at_risk.withColumns({"unpaid_share": left, "__spread": spread})
                   .select("risk_segment", "day", "at_risk", "paid", "unpaid_share",
                           F.when(F.col("unpaid_share") > 0, F.col("unpaid_share") * F.sqrt("__spread")).alias("std_error")))
