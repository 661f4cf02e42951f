"""Worked business examples: known aggregates in, the expected rates and shares out."""

from pyspark.sql import functions as F

from arrears.plans import attribution as a
from arrears.plans import checks as k
from arrears.plans import metrics as m


def test_uplift_scenarios_give_expected_roi(spark):
    # A recovery base of 217.45275 crore and a 10 crore programme cost.
    pays = spark.createDataFrame([("2026-03-01 10:00:00", "2174527500.00")], "event_at string, amount string") \
        .select(F.col("event_at").cast("timestamp_ntz").alias("event_at"),
                F.col("amount").cast("decimal(18,2)").alias("amount"))
    rows = {r["uplift_pct"]: r for r in m.uplift_scenarios(pays, 1e8, (0.02, 0.05, 0.10)).collect()}
    assert [round(rows[u]["roi_pct"], 2) for u in (2.0, 5.0, 10.0)] == [-56.51, 8.73, 117.45]
    assert round(rows[2.0]["break_even_pct"], 1) == 4.6


def test_kept_rate_from_outcome_counts(spark):
    counts = {"KEPT": 4489, "BROKEN": 4553, "OPEN": 4415, "CANCELLED": 4543}
    ids = spark.range(sum(counts.values()))
    edges, status = 0, None
    for s, n in counts.items():
        cond = (F.col("id") >= edges) & (F.col("id") < edges + n)
        status = F.when(cond, F.lit(s)) if status is None else status.when(cond, F.lit(s))
        edges += n
    promises = ids.select(F.col("id").cast("string").alias("ptp_id"), status.alias("status"),
                          F.lit("2026-03-05 10:00:00").cast("timestamp_ntz").alias("created_at"))
    row = k.ptp_kept_rate(promises).first()
    assert (row["kept"], row["broken"], row["kept_rate_pct"]) == (4489, 4553, 49.65)


def test_channel_value_shares(spark):
    amounts = [("NO_PRIOR_INTERACTION", "526347700"), ("CALL", "322162900"), ("WHATSAPP", "211839000"),
               ("SMS", "163524200"), ("FIELD_VISIT", "91710090")]
    df = spark.createDataFrame(amounts, "channel string, amount string") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    shares = {r["channel"]: r["share_pct"] for r in a.attribution_summary(df).collect()}
    assert [shares[c] for c, _ in amounts] == [40.01, 24.49, 16.10, 12.43, 6.97]


def test_audit_reduction_percentage(spark):
    row = spark.range(1).select(F.try_divide(F.lit(30600 - 11015) * 100.0, F.lit(30600.0)).alias("r")).first()
    assert round(row["r"], 6) == 64.003268


def test_monthly_recovery_by_group_fills_gaps(spark):
    rows = [("A", "2026-01-10 00:00:00", "10.00"), ("A", "2026-03-10 00:00:00", "5.00"),
            ("B", "2026-02-10 00:00:00", "7.00")]
    df = spark.createDataFrame(rows, "seg string, event_at string, amount string").select(
        "seg", F.col("event_at").cast("timestamp_ntz").alias("event_at"),
        F.col("amount").cast("decimal(18,2)").alias("amount"), F.lit("X").alias("account_id"))
    out = {(r["seg"], str(r["month"])): r for r in m.monthly_recovery(df, ["seg"]).collect()}
    assert set(out) == {("A", "2026-01-01"), ("A", "2026-02-01"), ("A", "2026-03-01"), ("B", "2026-02-01")}
    assert out[("A", "2026-02-01")]["payments"] == 0
    assert out[("A", "2026-02-01")]["recovery_change_pct"] == -100.0
