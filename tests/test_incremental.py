"""Incremental refresh, backfill and streams equal a full rebuild and are idempotent."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from arrears.jobs import incremental as ij
from arrears.jobs import metrics as mj
from arrears.plans import golden as g
from arrears.sources.tables import read_ordered, read_table
from tests.conftest import rows_of


def test_payments_refresh_equals_full_rebuild(spark, odd, tmp_path):
    full = g.golden_payments(read_ordered(spark, odd, "payments"), read_table(spark, odd, "accounts"))
    for mark in ("2026-03-15 00:00:00", "2026-07-20 00:00:00"):
        got = ij.incremental_refresh_payments(spark, odd, mark, state=str(tmp_path / mark[:10]))
        assert rows_of(got) == rows_of(full, got.columns)


def test_borrowers_refresh_equals_full_rebuild(spark, odd, tmp_path):
    got = ij.incremental_refresh_borrowers(spark, odd, "2025-06-30 00:00:00", state=str(tmp_path / "b"))
    full = g.golden_borrowers(read_ordered(spark, odd, "borrowers"))
    assert rows_of(got) == rows_of(full, got.columns)


def test_backfill_replaces_only_the_range(spark, small, tmp_path):
    state = str(tmp_path / "bf")
    first = {r["month"]: r for r in ij.backfill_monthly_recovery(spark, small, "2026-03-01",
                                                                 "2026-04-01", state=state).collect()}
    full = {r["month"]: r for r in mj.monthly_recovery(spark, small).collect()}
    for m, r in first.items():
        assert r["recovery"] == full[m]["recovery"] and r["payments"] == full[m]["payments"]
    # A range past the data writes zero months and leaves the others untouched.
    again = {r["month"]: r for r in ij.backfill_monthly_recovery(spark, small, "2026-10-01",
                                                                 "2026-11-01", state=state).collect()}
    assert again[max(again)]["payments"] == 0
    assert all(again[m] == first[m] for m in first)


def _land(spark, root, table, folder, pieces):
    """Split a table into files ordered like arrivals (ingestion order), for a file stream."""
    src = read_ordered(spark, root, table)
    ts = "ingested_at" if "ingested_at" in src.columns else "recorded_at"
    ranked = src.withColumn("__piece", F.ntile(pieces).over(Window.orderBy(ts, "source_row_number")))
    for i in range(1, pieces + 1):
        (ranked.filter(F.col("__piece") == i).orderBy(ts, "source_row_number")
               .drop("__piece", "source_row_number").coalesce(1)
               .write.mode("overwrite").parquet(f"{folder}/part-{i:03d}"))
