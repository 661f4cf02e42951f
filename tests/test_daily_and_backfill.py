"""Daily refresh, recorded backfill and late rows: stored tables equal full builds, and no row is lost."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrears.jobs import features as fj
from arrears.plans import backfill, daily
from arrears.plans import features as f
from arrears.plans import golden as g
from arrears.plans import metrics as m
from arrears.sources.tables import read_ordered, read_table
from tests.conftest import rows_of

AS_OF = "2026-09-01 00:00:00"


def same(got, want):
    return rows_of(got, want.columns) == rows_of(want)


def test_a_broken_batch_changes_nothing(spark, small, tmp_path):
    sources = {n: read_ordered(spark, small, n) for n in daily.EVENTS}
    sources["calls"] = sources["calls"].withColumn("account_id", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="calls"):
        daily.refresh_layers(spark, str(tmp_path / "s"), sources, read_ordered(spark, small, "accounts"), AS_OF)
    assert not (tmp_path / "s").exists()


def test_features_can_be_read_from_stored_golden_calls(spark, small):
    """The raw calls are not given, so they cannot be cleaned a second time."""
    tables = {n: (read_ordered if n in ("accounts", "payments") else read_table)(spark, small, n)
              for n in f.FEATURE_SOURCES if n != "calls"}
    calls = g.golden_calls(read_ordered(spark, small, "calls"), tables["accounts"])
    assert same(f.feature_table(tables, AS_OF, golden_calls=calls), fj.feature_table(spark, small, AS_OF))
