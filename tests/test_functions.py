"""Column functions: strict UTC conversion, lenient parsing, validity, completeness."""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from arrears.functions.columns import (
    completeness_score,
    is_valid_recovery,
    lenient_timestamp,
    to_utc_strict,
)


def strict_utc(local, tz):
    """Brute force with zoneinfo: null for unknown zones, gaps and overlaps."""
    if local is None or tz is None:
        return None
    try:
        zone = ZoneInfo(tz)
    except Exception:
        return None
    if tz in ("IST",):
        return None
    a = local.replace(tzinfo=zone, fold=0)
    b = local.replace(tzinfo=zone, fold=1)
    if a.utcoffset() != b.utcoffset():
        return None
    back = a.astimezone(dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
    if back != local:
        return None
    return a.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_strict_utc_hand_cases(spark):
    rows = [
        (dt.datetime(2026, 3, 1, 2, 0), "Asia/Kolkata"),
        (dt.datetime(2026, 3, 8, 2, 30), "America/New_York"),    # spring-forward gap
        (dt.datetime(2026, 11, 1, 1, 30), "America/New_York"),   # fall-back overlap
        (dt.datetime(2026, 3, 29, 1, 30), "Europe/London"),      # gap
        (dt.datetime(2026, 10, 25, 1, 30), "Europe/London"),     # overlap
        (dt.datetime(2026, 10, 4, 2, 15), "Australia/Lord_Howe"),  # half-hour gap
        (dt.datetime(2026, 4, 5, 1, 45), "Australia/Lord_Howe"),   # half-hour overlap
        (dt.datetime(2026, 3, 1, 2, 0), "Bad/Zone"),
        (dt.datetime(2026, 3, 1, 2, 0), "IST"),
        (dt.datetime(2026, 3, 1, 2, 0), "Asia/Kolkatta"),
        (dt.datetime(2026, 3, 1, 2, 0), None),
        (None, "UTC"),
        (dt.datetime(2026, 6, 1, 12, 0), "Europe/London"),
        (dt.datetime(2026, 10, 31, 1, 30), "America/New_York"),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, tz string")
    got = [r["u"] for r in df.select(to_utc_strict("ts", "tz").alias("u")).collect()]
    assert got == [strict_utc(ts, tz) for ts, tz in rows]
    assert got[0] == dt.datetime(2026, 2, 28, 20, 30)


def test_strict_utc_matches_zoneinfo_over_a_year(spark):
    zones = ["Europe/London", "America/New_York", "Asia/Kolkata", "Asia/Dubai", "UTC",
             "Australia/Lord_Howe"]
    start = dt.datetime(2026, 1, 1)
    rows = [(start + dt.timedelta(minutes=37 * i), zones[i % len(zones)]) for i in range(0, 14000)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, tz string")
    got = [r["u"] for r in df.select(to_utc_strict("ts", "tz").alias("u")).collect()]
    expected = [strict_utc(ts, tz) for ts, tz in rows]
    assert got == expected


def test_lenient_timestamp(spark):
    texts = ["2026-01-01 10:00:00", "2026-01-01T10:00:00", "N/A", "", None, "2026-02-30 10:00:00",
             "2026-01-01 25:00:00", "2026-01-01 10:00", " 2026-01-01 10:00:00", "2026-13-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r["p"] for r in df.select(lenient_timestamp("x").alias("p")).collect()]
    assert got == [dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10)] + [None] * 8


def test_valid_recovery_and_completeness(spark):
    rows = [("SUCCESS", "5.00"), ("SUCCESS", "0.00"), ("SUCCESS", "-5.00"), ("SUCCESS", None),
            ("success", "5.00"), ("SUCCESS ", "5.00"), (None, "5.00")]
    df = spark.createDataFrame(rows, "s string, a string").withColumn("a", F.col("a").cast("decimal(18,2)"))
    got = [r["v"] for r in df.select(is_valid_recovery("s", "a").alias("v")).collect()]
    assert got == [1, 0, 0, 0, 0, 0, 0]
    got = [r["c"] for r in df.select(completeness_score(["s", "a"]).alias("c")).collect()]
    assert got == [2, 2, 2, 1, 2, 2, 1]
