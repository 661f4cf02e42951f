"""As-of attribution against a brute-force scan, plus the window edge cases."""

import datetime as dt
import random

from pyspark.sql import functions as F

from arrears.operators.asof import asof_latest
from arrears.plans import attribution as a

PAY_SCHEMA = "payment_id string, account_id string, event_at_utc timestamp_ntz, amount decimal(18,2)"
TOUCH_SCHEMA = ("account_id string, channel string, touch_at timestamp_ntz, touch_id string, "
                "agent_id string, campaign_id string, vendor_id string")


def brute_latest(pays, touches):
    out = {}
    for pid, acc, pay_at, _ in pays:
        best = None
        for t in touches:
            if t[0] == acc and pay_at is not None and t[2] <= pay_at:
                key = (t[2], [-ord(ch) for ch in t[1]], [-ord(ch) for ch in t[3]])
                if best is None or key > best[0]:
                    best = (key, t)
        out[pid] = best[1] if best else None
    return out


def test_window_edges(spark):
    pay_at = dt.datetime(2026, 5, 10, 12, 0)
    pays = [("P1", "A1", pay_at, "10.00"), ("P2", "A2", pay_at, "10.00"),
            ("P3", "A3", pay_at, "10.00"), ("P4", "A4", pay_at, "10.00"), ("P5", "A5", None, "1.00")]
    touches = [
        ("A1", "CALL", pay_at, "t1", None, None, None),                                   # same time
        ("A2", "SMS", pay_at - dt.timedelta(days=30), "t2", None, None, None),            # exactly N days
        ("A3", "SMS", pay_at - dt.timedelta(days=30, seconds=1), "t3", None, None, None),  # one second older
        ("A4", "CALL", pay_at + dt.timedelta(seconds=1), "t4", None, None, None),         # after
        ("A5", "CALL", pay_at, "t5", None, None, None),
    ]
    p = spark.createDataFrame(pays, "payment_id string, account_id string, event_at_utc timestamp_ntz, "
                                    "amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    t = spark.createDataFrame(touches, TOUCH_SCHEMA)
    got = {r["payment_id"]: r["channel"] for r in a.latest_touch(p, t, 30).collect()}
    assert got == {"P1": "CALL", "P2": "SMS", "P3": a.NO_TOUCH, "P4": a.NO_TOUCH, "P5": a.NO_TOUCH}


def test_days_since_touch_are_those_of_the_latest_touch(spark):
    pay_at = dt.datetime(2026, 5, 10, 12, 0)
    ago = {"A1": 0, "A2": 2.5, "A3": 30, "A4": 30.5, "A5": -1}
    p = spark.createDataFrame([(f"P{i}", i, pay_at, None) for i in (*ago, "A6")], PAY_SCHEMA)
    t = spark.createDataFrame([(i, channel, pay_at - dt.timedelta(days=d), f"t{i}", None, None, None)
                               for i, d in ago.items() for channel in ("CALL", "SMS")], TOUCH_SCHEMA)
    got = {r["account_id"]: r["days_since_touch"] for r in a.days_since_touch(p, t, 30).collect()}
    assert got == {"A1": 0, "A2": 2, "A3": 30, "A4": None, "A5": None, "A6": None}
    assert got == {r["account_id"]: r["days_since_touch"] for r in a.latest_touch(p, t, 30).collect()}


def test_asof_matches_brute_force_with_a_hot_account(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    accounts = ["HOT"] * 6 + [f"A{i}" for i in range(20)]
    channels = ["CALL", "SMS", "WHATSAPP", "FIELD_VISIT"]
    touches = []
    for i in range(1500):
        # Coarse times create ties on the same instant across channels and ids.
        at = base + dt.timedelta(minutes=30 * rng.randrange(0, 3000))
        touches.append((rng.choice(accounts), rng.choice(channels), at, f"T{rng.randrange(0, 300)}",
                        None, None, None))
    pays = []
    for i in range(600):
        at = base + dt.timedelta(minutes=30 * rng.randrange(0, 3000)) if i % 50 else None
        pays.append((f"P{i}", rng.choice(accounts + ["NONE"]), at, None))
    p = spark.createDataFrame(pays, PAY_SCHEMA)
    t = spark.createDataFrame(touches, TOUCH_SCHEMA)
    got = {r["payment_id"]: r for r in a.latest_prior_touch(p, t).collect()}
    expected = brute_latest(pays, touches)
    assert set(got) == set(expected)
    for pid, exp in expected.items():
        row = got[pid]
        if exp is None:
            assert row["touch_at"] is None
        else:
            assert (row["channel"], row["touch_at"], row["touch_id"]) == (exp[1], exp[2], exp[3])


def test_asof_is_independent_of_bucket_size(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    left = [(f"L{i}", "K", base + dt.timedelta(minutes=rng.randrange(0, 20000))) for i in range(300)]
    right = [("K", base + dt.timedelta(minutes=rng.randrange(0, 20000)), f"R{i}") for i in range(300)]
    ldf = spark.createDataFrame(left, "lid string, k string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, rid string")
    results = []
    for unit in ("MINUTE", "HOUR", "DAY", "YEAR"):
        out = asof_latest(ldf, rdf, ["k"], "t", "rt", ["rid"], prefer=["rid"], bucket_unit=unit)
        results.append(sorted((r["lid"], r["m"]["rid"] if r["m"] else None)
                              for r in out.withColumnRenamed("match", "m").collect()))
    assert all(r == results[0] for r in results)


def test_asof_sorts_no_input_split(spark):
    day = dt.datetime(2026, 3, 1)
    left = spark.createDataFrame([("K", day)], "k string, t timestamp_ntz")
    right = spark.createDataFrame([("K", day, "R")], "k string, rt timestamp_ntz, rid string")
    plan = asof_latest(left, right, ["k"], "t", "rt", ["rid"])._jdf.queryExecution().executedPlan().toString().splitlines()
    above = [plan[i - 1] for i, line in enumerate(plan) if "partial_min_by" in line]
    assert above and not any("Exchange" in line for line in above)


def test_any_touch_never_below_latest(spark, small):
    from arrears.jobs import metrics
    latest = {r["channel"]: r["payments"] for r in metrics.attribution_summary(spark, small).collect()}
    anyt = {r["channel"]: r["payments"] for r in metrics.any_touch_attribution(spark, small).collect()}
    for ch, n in latest.items():
        if ch != a.NO_TOUCH:
            assert anyt[ch] >= n
    sens = metrics.attribution_sensitivity(spark, small).filter(F.col("channel") == a.NO_TOUCH)
    none = {r["window_days"]: r["payments"] for r in sens.collect()}
    assert none.get(7, 0) >= none.get(14, 0) >= none.get(30, 0)


def test_attribution_sums_to_recovery(spark, small):
    from arrears.jobs import common, metrics
    total = common.valid_payments(spark, small).agg(F.sum("amount")).first()[0]
    summed = metrics.attribution_summary(spark, small).agg(F.sum("recovery")).first()[0]
    assert total == summed


def test_running_total_matches_brute_force_across_buckets(spark):
    from arrears.operators.asof import running_total
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = [(rng.choice(["HOT", "HOT", "HOT", "A", "B"]), base + dt.timedelta(hours=rng.randrange(0, 2000)),
             f"P{i:04d}", rng.randrange(1, 100)) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v long")
    got = {r["id"]: r["cum"] for r in running_total(df, ["k"], "t", "v", "id", "cum").collect()}
    for k, t, i, _ in rows:
        expected = sum(v for k2, t2, i2, v in rows if k2 == k and (t2, i2) <= (t, i))
        assert got[i] == expected
