"""Calls stream, late-data correction, layer publishing and partitioning invariance."""

import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears.jobs import incremental as ij
from arrears.plans import golden as g
from arrears.plans.attribution import interaction_timeline, latest_touch
from arrears.plans.metrics import monthly_recovery
from arrears.sources.tables import read_ordered, read_table
from tests.conftest import rows_of


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    for name in ("payments", "accounts", "account_status_history"):
        read_table(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job, keys in ((ij.payments_stream_golden, ["payment_id", "is_valid_recovery"]),
                      (ij.status_stream_current, ["account_id", "event_at"])):
        folder, file = (job(spark, root).select(keys[0]) for root in (str(tmp_path), small))
        assert rows_of(folder) == rows_of(file)


def test_publish_twice_switches_versions(spark, small, tmp_path):
    first = {r["table"]: r for r in ij.publish_golden_layer(spark, small, "layer_test",
                                                            str(tmp_path / "v1")).collect()}
    second = {r["table"]: r for r in ij.publish_golden_layer(spark, small, "layer_test",
                                                             str(tmp_path / "v2")).collect()}
    assert set(first) == set(second)
    for name in first:
        assert first[name]["rows"] == second[name]["rows"]
        assert "v2" in second[name]["location"]
    assert spark.table("layer_test.golden_payments").count() == first["layer_test.golden_payments"]["rows"]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=13), st.integers(min_value=0, max_value=10_000))
def test_golden_payments_independent_of_partitioning(spark, small, parts, seed):
    payments = read_ordered(spark, small, "payments")
    shuffled = payments.repartition(parts, F.xxhash64("payment_id", F.lit(seed)))
    accounts = read_table(spark, small, "accounts").repartition(parts)
    base = g.golden_payments(payments, read_table(spark, small, "accounts"))
    assert rows_of(g.golden_payments(shuffled, accounts)) == rows_of(base)


def test_dedup_is_idempotent(spark, small):
    from arrears.plans.clean import clean_calls
    once = clean_calls(read_table(spark, small, "calls"))
    assert rows_of(clean_calls(once)) == rows_of(once)
