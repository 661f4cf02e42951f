"""Where reported figures come from, and how they changed after they were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import SUCCESS_STATUS, month_start
from arrears.operators.dedup import flag_exact_duplicates
from arrears.plans.golden import CALL_COLS, PAYMENT_COLS
from arrears.plans.metrics import MONEY
from arrears.plans.promises import known_recovery_changes
from arrears.sources.tables import SOURCE_ROW


def metric_lineage(payments: DataFrame, calls: DataFrame, golden_payments: DataFrame) -> DataFrame:
    """What became of every raw payment and call: counted in a month, or why not and which row stands for it.

    Counted payments of a month add up to its recovery, and counted calls to the calls of the funnel.
    """
    kept = golden_payments.select("payment_id", F.col(SOURCE_ROW).alias("kept_row_number"))
    repeated = F.col("exact_duplicate_flag") == 1
    pays = flag_exact_duplicates(payments, PAYMENT_COLS).join(kept, "payment_id", "left").withColumn("event_id", F.col("payment_id"))
    pay_fate = (F.when(repeated, "EXACT_DUPLICATE")
                 .when(~F.col("kept_row_number").eqNullSafe(F.col(SOURCE_ROW)), "SUPERSEDED")
                 .when(~F.col("payment_status").eqNullSafe(F.lit(SUCCESS_STATUS)), "NOT_SUCCESSFUL")
                 .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), "NO_POSITIVE_AMOUNT").otherwise("COUNTED"))
    made = flag_exact_duplicates(calls, CALL_COLS, first="kept_row_number").withColumns(
        {"event_id": F.col("call_id"), "amount": F.lit(None).cast("decimal(18,2)")})
    counted = lambda c: F.when(F.col("fate") == "COUNTED", c)
    rows = lambda name, df, fate: df.withColumn("fate", fate).select(
        F.lit(name).alias("dataset"), SOURCE_ROW, "event_id", "fate", "kept_row_number",
        counted(month_start("event_at")).alias("month"), counted(F.col("amount")).alias("amount"))
    return rows("payments", pays, pay_fate).unionByName(
        rows("calls", made, F.when(repeated, "EXACT_DUPLICATE").otherwise("COUNTED")))


def recovery_restatements(payments: DataFrame, accounts: DataFrame, first_month: str, last_month: str,
                          last_close: str) -> DataFrame:
    """Recovery of each month as reported at every month-end close from its own on.

    A later close differs by payments first heard of since the close before (``late_change``) and by
    new versions of payments known then (``corrected_change``). Every arrival belongs to the first
    close after it, so one pass over the payments serves all closes.
    """
    spark = payments.sparkSession
    first = F.lit(first_month).cast("date")
    following = lambda ts: F.add_months(month_start(ts), 1)
    close = F.greatest(following("ingested_at"), F.add_months(first, 1))
    changes = known_recovery_changes(payments, accounts).select(
        close.alias("close"), month_start("event_at").alias("month"), "amount",
        (following("first_received_at") >= following("ingested_at")).alias("late"))
    moved = changes.groupBy("close", "month").agg(
        F.sum("amount").alias("change"), F.coalesce(F.sum(F.when(F.col("late"), F.col("amount"))), F.lit(0)).alias("late"))
    every = lambda start, end: F.explode(F.sequence(start, F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH")))
    # A row per close and month: all closes first, so that the sums also hold what came before a month's own.
    grid = spark.range(1).select(every(first, last_month).alias("month")).select("month", every(F.add_months(first, 1), last_close).alias("close"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    upto = Window.partitionBy("month").orderBy("close")
    filled = grid.join(moved, ["close", "month"], "left").withColumn("recovery", money(F.sum("change").over(upto)))
    again = F.col("close") > F.add_months("month", 1)
    return filled.filter(F.col("close") >= F.add_months("month", 1)).select(
        F.col("close").cast("timestamp_ntz").alias("close_at"), "month", "recovery",
        F.when(again, money(F.col("change"))).alias("recovery_change"), F.when(again, money(F.col("late"))).alias("late_change"),
        F.when(again, money(F.col("change")) - money(F.col("late"))).cast(MONEY).alias("corrected_change"))
