"""Approximate jobs stay within their stated error."""

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from arrears.jobs import profile
from arrears.plans.metrics import approx_monthly_reach


def test_lag_quantiles_rank_error_within_one_percent(spark, medium):
    got = profile.ingestion_lag_quantiles(spark, medium).collect()
    calls = spark.read.parquet(f"{medium}/calls.parquet")
    from arrears.functions.columns import hours_between, month_start, to_utc_strict
    lags = (calls.withColumn("u", to_utc_strict("event_at", "timezone"))
                 .select(month_start("event_at").alias("m"), hours_between("u", "ingested_at").alias("lag"))
                 .filter("lag IS NOT NULL").collect())
    by_month = {}
    for r in lags:
        by_month.setdefault(r["m"], []).append(r["lag"])
    for row in (r for r in got if r["table_name"] == "calls"):
        values = sorted(by_month[row["event_month"]])
        n = len(values)
        assert row["rows"] == n
        for q, col in ((0.5, "p50_lag_hours"), (0.9, "p90_lag_hours"), (0.99, "p99_lag_hours")):
            lo = bisect.bisect_left(values, row[col])
            hi = bisect.bisect_right(values, row[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        assert abs(row["share_late_30d"] - sum(v > 720 for v in values) / n) < 1e-12


def test_reach_is_exact_when_small_and_close_when_large(spark):
    rng = random.Random(5)
    rows = []
    for i in range(30000):
        rows.append(("CALL", dt.datetime(2026, 1, 1 + i % 28), f"A{rng.randrange(0, 20000)}"))
    for i in range(500):
        rows.append(("SMS", dt.datetime(2026, 2, 1 + i % 28), f"A{rng.randrange(0, 400)}"))
    df = spark.createDataFrame(rows, "channel string, touch_at timestamp_ntz, account_id string")
    got = {r["channel"]: r for r in approx_monthly_reach(df).collect()}
    exact = {r["channel"]: r["n"] for r in df.groupBy("channel")
             .agg(F.count_distinct("account_id").alias("n")).collect()}
    assert got["SMS"]["accounts_reached"] == exact["SMS"]
    assert abs(got["CALL"]["accounts_reached"] - exact["CALL"]) <= 0.05 * exact["CALL"]
    assert got["CALL"]["touches"] == 30000
