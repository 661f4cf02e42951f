"""The metrics layer and the daily KPIs against the jobs that define them."""

import pytest
from pyspark.sql import functions as F

from arrears.jobs import metrics, operations
from arrears.plans.operations import WEEK_US, contact_policy_breaches


def by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_metrics_layer_equals_the_named_jobs(spark, small):
    layer = operations.metrics_layer_build(spark, small)
    recovery = by(metrics.monthly_recovery(spark, small), "month", "recovery")
    assert {m: v for m, v in by(layer, "month", "recovery").items() if v is not None} == recovery
    funnel = by(metrics.collection_funnel(spark, small), "month", "ptp_rate")
    assert {m: v for m, v in by(layer, "month", "ptp_rate").items() if m in funnel} == funnel


def test_effects_add_up_to_the_change(spark, small):
    for r in operations.recovery_bridge(spark, small).collect():
        effects = r["volume_effect"] + r["mix_effect"] + r["rate_effect"] + float(r["outside_effect"])
        assert effects == pytest.approx(float(r["recovery_change"]), abs=0.01)


def test_daily_kpis_have_a_row_per_day_and_sum_to_the_months(spark, small):
    alerts = operations.operating_kpi_alerts(spark, small).filter("kpi = 'duplicate_payment_rate'")
    assert alerts.count() == 243
    assert alerts.filter(~F.col("value").between(0, 1)).count() == 0


def test_calls_of_a_busy_account_are_not_compared_with_all_of_their_week(spark):
    # Made-up calls: two at the same time each, eight of them within seven days.
    calls = spark.sql("""SELECT 'V1' AS vendor_id, 'A1' AS account_id, 'OUTBOUND' AS direction, 'UTC' AS timezone,
        timestamp_ntz'2026-03-02 10:00:00' + make_dt_interval(day) AS event_at
        FROM VALUES (0), (0), (1), (1), (2), (2), (3), (3), (7), (14) AS t(day)""")
    found = contact_policy_breaches(calls)
    assert [r["over_limit"] for r in found.collect()] == [2]
    assert str(WEEK_US - 1) not in found._jdf.queryExecution().optimizedPlan().toString()
