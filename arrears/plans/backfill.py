"""Rebuild of whole past months in the stored golden, feature and metric tables.

All four tables are kept by month, so a backfill replaces the months of its range as a whole and
leaves the others as stored. What it changed is compared per table and month and kept as a run
record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import month_start
from arrears.plans import features as f
from arrears.plans import golden as g
from arrears.plans.metrics import MONEY, monthly_recovery
from arrears.sources.sinks import write_and_read
from arrears.sources.versions import put_rows, read_rows, table_exists

# Stored tables, and the recovery that a row of each stands for.
RECOVERY: dict[str, str | None] = {
    "golden_calls": None,
    "golden_payments": "CASE WHEN is_valid_recovery = 1 THEN amount END",
    "account_feature_table": "successful_amount",
    "monthly_recovery": "recovery",
}


def month_tables(tables: dict[str, DataFrame], months: list[str], folder: str) -> dict[str, DataFrame]:
    """The four tables with their ``month``, built by the usual rules.

    Features are built for ``months`` only, each as of the first of the next month. Golden calls and
    payments are written to ``folder``, a new one, because the other tables read them again.
    """
    accounts = tables["accounts"]
    calls = write_and_read(g.golden_calls(tables["calls"], accounts), f"{folder}/calls")
    payments = write_and_read(g.golden_payments(tables["payments"], accounts), f"{folder}/payments")
    payments = payments.withColumn("month", month_start("event_at"))
    features = [f.feature_table(tables, f"{after} 00:00:00", golden_calls=calls).withColumn("month", F.lit(month).cast("date"))
                for month, after in zip(months, months[1:])]
    return {
        "golden_calls": calls.withColumn("month", month_start("event_at")),
        "golden_payments": payments,
        "account_feature_table": reduce(DataFrame.unionByName, features),
        "monthly_recovery": monthly_recovery(payments.filter("is_valid_recovery = 1")).drop("recovery_change_pct"),
    }


def stored_figures(spark: SparkSession, state: str, inside: Column, when: str) -> DataFrame:
    """Rows and recovery per stored table and month where ``inside`` holds."""
    parts = []
    for name, recovery in RECOVERY.items():
        amount = F.sum(F.expr(recovery)) if recovery else F.lit(None)
        parts.append(read_rows(spark, f"{state}/{name}").filter(inside).groupBy("month").agg(
            F.count(F.lit(1)).alias(f"rows_{when}"), amount.cast(MONEY).alias(f"recovery_{when}"))
            .withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, parts)


def replace_months(spark: SparkSession, state: str, built: dict[str, DataFrame], months: DataFrame) -> None:
    """Replace ``months`` in all four stored tables by the rows of ``built``; a first build stores all months."""
    for name, rows in built.items():
        path = f"{state}/{name}"
        if table_exists(spark, path):
            rows = rows.join(months, "month", "left_semi")
        put_rows(spark, path, "month", rows, months)


def compared(before: DataFrame, after: DataFrame, months: DataFrame) -> DataFrame:
    """One row per table and month with the figures before and after; months without rows count as 0."""
    tables = F.explode(F.array(*map(F.lit, RECOVERY))).alias("table_name")
    figure = lambda when: [F.coalesce(f"rows_{when}", F.lit(0)).cast("long").alias(f"rows_{when}"), F.when(
        F.col("table_name") != "golden_calls", F.coalesce(f"recovery_{when}", F.lit(0))).cast(MONEY).alias(f"recovery_{when}")]
    (rows_before, money_before), (rows_after, money_after) = figure("before"), figure("after")
    return (months.select("month", tables).join(before, ["table_name", "month"], "left").join(after, ["table_name", "month"], "left")
                  .select("table_name", "month", rows_before, rows_after, money_before, money_after))
