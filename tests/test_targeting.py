"""The daily targeting plan against plain Python versions of its rules."""

import collections
import datetime as dt
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F

from arrears.jobs import features as fj
from arrears.jobs.common import valid_payments
from arrears.operators.ranking import numbered
from arrears.plans.targeting import CLOSED
from arrears.sources.tables import read_table

DAY = dt.timedelta(days=1)


def utc(at, zone):
    """Strict conversion: none for unknown zones and for times that a clock change skips or repeats."""
    if at is None or zone not in available_timezones():
        return None
    found = {at - at.replace(tzinfo=ZoneInfo(zone), fold=f).utcoffset() for f in (0, 1)}
    return found.pop() if len(found) == 1 else None


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_plan_holds_the_accounts_that_may_be_called(spark, request, tables):
    root, date = request.getfixturevalue(tables), dt.date(2026, 7, 15)
    day = dt.datetime.combine(date, dt.time())
    rows = lambda name: read_table(spark, root, name).collect()
    free = collections.defaultdict(set)
    for r in rows("accounts_eligibility"):
        if r["eligible_month"] == date.replace(day=1):
            free[r["account_id"]].add(r["is_eligible"])
    status = {}
    for r in rows("account_status_history"):
        if r["recorded_at"] and r["recorded_at"] <= day and r["event_at"] and r["status"]:
            key = (-r["event_at"].timestamp(), -r["recorded_at"].timestamp(), r["status"])
            status[r["account_id"]] = min(key, status.get(r["account_id"], key))
    made = collections.Counter()
    for r in set(rows("calls")):
        at = utc(r["event_at"], r["timezone"])
        made[r["account_id"]] += bool(r["direction"] == "OUTBOUND" and r["ingested_at"] and r["ingested_at"] < day
                                      and at and day - 7 * DAY <= at < day)
    want = {a: 7 - made[a] for a in {r["account_id"] for r in rows("accounts")} - {None}
            if True in free[a] and False not in free[a] and made[a] < 7 and status.get(a, (0, 0, ""))[2] not in CLOSED}
    got = fj.daily_targeting_plan(spark, root, str(date)).collect()
    assert want and len(got) == len(want) and {r["account_id"]: r["calls_left"] for r in got} == want
    order = sorted(got, key=lambda r: (-r["expected_recovery"], r["account_id"]))
    assert [r["priority"] for r in order] == list(range(1, len(got) + 1)) and order[-1]["expected_recovery"] >= 0


def test_first_tenth_pays_more_than_its_share(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.1", str(tmp_path)
    rows = fj.daily_targeting_plan(spark, root, folder=folder).collect()
    start = dt.datetime(2026, 8, 1)
    paid = collections.Counter()
    for r in valid_payments(spark, root).filter("event_at >= '2026-08-01'").collect():
        if r["event_at"] < start + 30 * DAY:
            paid[r["account_id"]] += float(r["amount"])
    total = sum(paid[r["account_id"]] for r in rows)
    first = sum(paid[r["account_id"]] for r in rows if r["priority"] <= len(rows) // 10)
    assert len(rows) >= 5_000 and first >= 0.15 * total
    assert sum(r["expected_recovery"] for r in rows) == pytest.approx(total, rel=0.3)
    tested = spark.read.parquet(f"{folder}/tested").collect()
    assert len(tested) == 10 and sum(r["accounts"] for r in tested) > 5_000


def test_rows_are_numbered_along_the_whole_order(spark, tmp_path):
    table = spark.range(5_000).selectExpr("id", "id % 3 AS score")
    order = [F.desc("score"), F.asc("id")]
    got = numbered(table, order, "place", str(tmp_path / "ranges")).collect()
    assert [r["place"] for r in sorted(got, key=lambda r: (-r["score"], r["id"]))] == list(range(1, 5_001))
