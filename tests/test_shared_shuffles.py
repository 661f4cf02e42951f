"""Large tables are dealt to tasks once, however many steps read them, and in tasks of bounded size."""

import datetime as dt
from collections import Counter

import pytest

from arrears.plans import golden as g
from arrears.plans.attribution import latest_prior_touch
from arrears.plans.journeys import journey_steps
from arrears.sources.tables import read_ordered, read_table


@pytest.fixture
def plan(spark, capsys):
    """Text of a plan as it stands before the run, in which shared shuffles show."""
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for key, value in zip(before, ("false", "-1")):
        spark.conf.set(key, value)
    yield text
    for key, value in before.items():
        spark.conf.set(key, value)


def test_golden_calls_deal_raw_calls_once(spark, data_dir, plan):
    root = f"{data_dir}/sf0.001"
    text = plan(g.golden_calls(read_ordered(spark, root, "calls"), read_table(spark, root, "accounts")))
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in text.splitlines()) == 1


def test_golden_borrowers_read_snapshots_once(spark, data_dir, plan):
    text = plan(g.golden_borrowers(read_ordered(spark, f"{data_dir}/sf0.001", "borrowers")))
    assert sum("FileScan" in line and "email" in line for line in text.splitlines()) == 1


def test_counts_of_ids_with_several_rows(spark):
    from arrears.operators.dedup import distinct_value_counts
    rows = [("a", "x", 1), ("a", "y", 2), ("a", "y", 3), ("b", None, 4), ("c", "x", 5), ("c", "x", 6), ("d", "x", 7), ("d", None, 8)]
    df = spark.createDataFrame(rows, "id string, value string, nth int")
    got = distinct_value_counts(df, "id", {"values": "value"}, rows="n", row_col="nth").collect()
    assert {r["id"]: (r["n"], r["values"]) for r in got} == {"a": (3, 2), "b": (1, 0), "c": (2, 1), "d": (2, 1)}


def test_journeys_sort_events_once(spark, plan):
    pays = spark.createDataFrame([], "account_id string, payment_id string, event_at_utc timestamp_ntz")
    touches = spark.createDataFrame([], "account_id string, channel string, touch_id string, touch_at timestamp_ntz")
    text = plan(journey_steps(pays, touches, "2026-09-01", 30))
    assert sum("Exchange hashpartitioning" in line and "Reused" not in line for line in text.splitlines()) <= 4


def test_journeys_across_days_and_open_ones(spark):
    at = lambda month, day, hour=12: dt.datetime(2026, month, day, hour)
    # Invented events: A pays after midnight, starts again and stays open; B is lost, then open.
    touches = spark.createDataFrame([("A", "SMS", "1", at(3, 1, 23)), ("A", "CALL", "2", at(3, 1, 23)), ("A", "CALL", "3", at(8, 20)),
                                     ("A", "SMS", "4", at(8, 30)), ("B", "CALL", "5", at(1, 1)), ("B", "CALL", "6", at(1, 1)),
                                     ("B", "SMS", "7", at(8, 25))], "account_id string, channel string, touch_id string, touch_at timestamp_ntz")
    pays = spark.createDataFrame([("A", "p", at(3, 2, 0)), ("A", "q", at(3, 2, 1))], "account_id string, payment_id string, event_at_utc timestamp_ntz")
    got = Counter((r["account_id"], r["came_from"], r["state"]) for r in journey_steps(pays, touches, "2026-09-01", 30).collect())
    assert got == Counter([("A", "START", "CALL"), ("A", "CALL", "SMS"), ("A", "SMS", "PAID"),
                           ("B", "START", "CALL"), ("B", "CALL", "CALL"), ("B", "CALL", "LOST")])


def test_tasks_grow_in_number_not_in_size(spark, data_dir, plan, monkeypatch):
    from arrears.operators import dealing
    root = f"{data_dir}/sf0.001"
    text = plan(g.golden_calls(read_ordered(spark, root, "calls"), read_table(spark, root, "accounts"), rows=10_000_000))
    assert "REPARTITION_BY_NUM" in text
    touches = read_table(spark, root, "message_events").selectExpr(
        "account_id", "channel", "event_at AS touch_at", "string(message_id) AS touch_id", "'' AS agent_id", "'' AS campaign_id", "'' AS vendor_id")
    pays = read_table(spark, root, "payments").withColumnRenamed("event_at", "event_at_utc")
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    text = plan(latest_prior_touch(pays, touches))
    assert f", {-(-touches.count() // 10)}), REPARTITION_BY_NUM" in text
