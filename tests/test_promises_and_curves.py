"""Promise alerts, payment curves, scores and pilot arms against plain Python versions of their rules."""

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.jobs import features as fj
from arrears.jobs import incremental as ij
from arrears.jobs import metrics as mj
from arrears.jobs.common import valid_payments
from arrears.plans import golden as g
from arrears.plans import intervals, survival
from arrears.sources.tables import read_ordered, read_table
from arrears.streaming import promise_alerts as pa

AS_OF = dt.datetime(2026, 9, 1)
DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_alerts_equal_the_golden_payments_of_each_due_date(spark, request, tables):
    root = request.getfixturevalue(tables)
    as_of = dt.datetime(2026, 3, 20)
    accounts, payments = read_table(spark, root, "accounts"), read_ordered(spark, root, "payments")
    promises = [r for r in read_table(spark, root, "promises_to_pay").distinct().collect()
                if r["promised_at"] and r["status"] != "CANCELLED"]
    due = collections.defaultdict(list)
    for r in promises:
        at = dt.datetime.combine(r["promised_at"].date(), dt.time()) + DAY
        if at <= as_of:
            due[at].append(r)
    # One golden build per week bounds the test's time; other days are left out on both sides.
    days = sorted(due)[::9]
    want = collections.Counter()
    for at in days:
        paid = collections.defaultdict(list)
        for p in g.golden_payments(payments.filter(F.col("ingested_at") < at), accounts).filter("is_valid_recovery = 1").collect():
            paid[p["account_id"]].append(p)
        for r in due[at]:
            total = sum(p["amount"] for p in paid[r["account_id"]] if r["created_at"] <= p["event_at"] < at)
            if total == 0 if r["promised_amount"] is None else total < r["promised_amount"]:
                short = None if r["promised_amount"] is None else r["promised_amount"] - total
                want[r["ptp_id"], r["account_id"], r["agent_id"], at, r["promised_amount"], total, short] += 1
    got = collections.Counter(tuple(r) for r in ij.promise_due_alerts(spark, root, str(as_of)).collect() if r["due_at"] in days)
    assert got == want and want


def test_alerts_are_raised_once_in_steps(spark, small, tmp_path):
    """Files land in two parts; each date is judged when it has passed, also after a restart."""
    accounts, state = read_table(spark, small, "accounts"), str(tmp_path / "state")
    early = {"promises_to_pay": "created_at", "payments": "ingested_at"}
    for i, as_of in enumerate(("2026-05-01 00:00:00", str(AS_OF))):
        for name, ts in early.items():
            first = F.col(ts) < F.lit("2026-05-01").cast("timestamp_ntz")
            read_table(spark, small, name).filter(first if i == 0 else ~first).coalesce(1).write.parquet(str(tmp_path / name / f"part{i}"))
            pa.receive(spark, str(tmp_path / name / "*"), name, state)
        for _ in range(2):
            pa.raise_alerts(spark, state, accounts, as_of)
    steps, whole = pa.alerts(spark, state), ij.promise_due_alerts(spark, small, str(AS_OF))
    assert steps.exceptAll(whole).count() == 0 and whole.exceptAll(steps).count() == 0


def test_curves_of_a_hand_worked_table(spark):
    """Six invented accounts: paid on day 1, 1 and 3, left on day 2 (start close to the end), two never paid."""
    at = dt.datetime
    placed = spark.createDataFrame([(a, m) for a, m in [("A", dt.date(2026, 1, 1)), ("A", dt.date(2026, 2, 1)), ("B", dt.date(2026, 1, 1)),
                                    ("C", dt.date(2026, 1, 1)), ("D", dt.date(2026, 2, 1)), ("E", dt.date(2026, 1, 1)), ("F", dt.date(2026, 1, 1))]],
                                   "account_id string, eligible_month date")
    pays = spark.createDataFrame([("A", at(2026, 1, 2, 5)), ("A", at(2026, 1, 9)), ("B", at(2026, 1, 2)), ("C", at(2026, 1, 4, 23)),
                                  ("E", at(2025, 12, 31)), ("D", at(2026, 2, 4))], "account_id string, event_at timestamp_ntz")
    spine = spark.createDataFrame([(a, "LOW") for a in "ABCDEF"], "account_id string, risk_segment string")
    got = survival.time_to_payment_curves(placed, spine, pays, "2026-02-04 12:00:00").orderBy("day").collect()
    assert [(r["day"], r["at_risk"], r["paid"]) for r in got] == [(1, 6, 2), (3, 3, 1)]
    assert [r["unpaid_share"] for r in got] == pytest.approx([2 / 3, 4 / 9])
    assert [r["std_error"] for r in got] == pytest.approx([2 / 3 * math.sqrt(2 / 24), 4 / 9 * math.sqrt(2 / 24 + 1 / 6)])


def test_curves_equal_a_count_of_every_day(spark, odd):
    start, segment = {}, {r["account_id"]: r["risk_segment"] for r in fj.portfolio_features(spark, odd).collect()}
    for r in read_table(spark, odd, "accounts_eligibility").collect():
        at = dt.datetime.combine(r["eligible_month"], dt.time())
        start[r["account_id"]] = min(at, start.get(r["account_id"], at))
    paid = {}
    for r in valid_payments(spark, odd).collect():
        if r["account_id"] in start and r["event_at"] >= start[r["account_id"]]:
            paid[r["account_id"]] = min(r["event_at"], paid.get(r["account_id"], r["event_at"]))
    risk, pays = collections.Counter(), collections.Counter()
    for a, at in start.items():
        day = 0
        while at + (day + 1) * DAY <= AS_OF:
            risk[segment.get(a), day] += 1
            if a in paid and paid[a] < at + (day + 1) * DAY:
                pays[segment.get(a), day] += 1
                break
            day += 1
    got = {(r["risk_segment"], r["day"]): (r["at_risk"], r["paid"]) for r in fj.time_to_payment_curves(spark, odd).collect()}
    assert got == {k: (risk[k], n) for k, n in pays.items()}


def test_pilot_arms_are_balanced_and_repeatable(spark, odd):
    rows = fj.pilot_assignment(spark, odd, seed=5).collect()
    units, strata = {}, collections.defaultdict(collections.Counter)
    for r in rows:
        place = (r["risk_segment"], r["loan_type"], r["dpd_band"], r["paid_before"], r["arm"])
        assert units.setdefault(r["unit_id"], place) == place
    for *stratum, arm in units.values():
        strata[tuple(stratum)][arm] += 1
    assert all(abs(n["TREATMENT"] - n["CONTROL"]) <= 1 for n in strata.values())
    odd_ones = [n["TREATMENT"] > n["CONTROL"] for n in strata.values() if n["TREATMENT"] != n["CONTROL"]]
    assert 0 < sum(odd_ones) < len(odd_ones)
    again, other = ({tuple(r) for r in fj.pilot_assignment(spark, odd, seed=s).collect()} for s in (5, 6))
    assert again == set(map(tuple, rows)) != other


def test_scores_find_payers_and_ignore_the_future(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.1", str(tmp_path / "scores")
    rows = fj.payment_propensity(spark, root, folder=folder).collect()
    payers = sum(r["paid_next_30d"] for r in rows)
    assert len(rows) > 20_000
    assert sum(r["paid_next_30d"] for r in rows if r["decile"] == 1) >= 0.15 * payers
    assert abs(sum(r["score"] for r in rows) - payers) <= 0.25 * payers
    sizes = collections.Counter(r["decile"] for r in rows)
    assert set(sizes) == set(range(1, 11)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert min(r["score"] for r in rows if r["decile"] == 1) >= max(r["score"] for r in rows if r["decile"] == 10)
    tested = spark.read.parquet(f"{folder}/tested").collect()
    assert sum(r["accounts"] for r in tested) > 20_000


def test_poisson_weights_draw_accounts_with_replacement():
    weights = intervals.poisson_weights(np.arange(2000, dtype=np.int64), 500)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.01
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.1


def test_intervals_have_the_width_that_theory_gives(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = fj.kpi_intervals(spark, root, seed=3).collect()
    got = {(r["kpi"], r["month"]): r for r in rows}
    assert len(got) == len(rows) and {k for k, _ in got} == {"recovery_per_eligible", "contact_rate", "ptp_rate", "ptp_kept_rate", "pilot_effect"}
    for r in mj.recovery_per_eligible(spark, root).collect():
        assert got["recovery_per_eligible", r["month"]]["value"] == r["recovery_per_eligible"]
    promises = collections.defaultdict(lambda: [0, 0])
    for r in read_table(spark, root, "promises_to_pay").distinct().filter("status IN ('KEPT', 'BROKEN')").collect():
        cell = promises[r["created_at"].date().replace(day=1), r["account_id"]]
        cell[0] += r["status"] == "KEPT"
        cell[1] += 1
    checked = 0
    for month in {m for m, _ in promises}:
        y, x = np.array([v for (m, _), v in promises.items() if m == month], float).T
        ratio, r = y.sum() / x.sum(), got["ptp_kept_rate", month]
        error = (y - ratio * x) ** 2
        assert r["value"] == pytest.approx(ratio) and r["low"] <= ratio <= r["high"]
        if len(x) >= 500 and error.max() < error.sum() / 10:
            checked += 1
            assert r["high"] - r["low"] == pytest.approx(3.92 * np.sqrt(error.sum()) / x.sum(), rel=0.2)
    arms = fj._outcomes(spark, root).toPandas()
    change = (arms["post_outcome"] - arms["pre_outcome"]).groupby(arms["arm"])
    width = 3.92 * math.sqrt((change.var() / change.size()).sum())
    effect = got["pilot_effect", None]
    assert checked and effect["high"] - effect["low"] == pytest.approx(width, rel=0.2)
    assert {tuple(r) for r in fj.kpi_intervals(spark, root, seed=3).collect()} == set(map(tuple, rows))


def test_accounts_are_dealt_evenly_before_their_weights_are_drawn(spark):
    parts = spark.sql("SELECT 'k' AS kpi, date'2026-01-01' AS month, string(id) AS account_id, id AS y, 1L AS x FROM range(0, 400, 1, 1)")
    sums = intervals.replicate_sums(parts, 1, 20)
    assert "RepartitionByExpression [draw" in sums._jdf.queryExecution().optimizedPlan().toString()
    draws = np.array([r[0] for r in parts.selectExpr("xxhash64(1, account_id)").collect()], np.int64)
    weights = intervals.poisson_weights(draws, 20).astype(int)
    ids = np.array([r["y"] for r in parts.collect()])
    assert {r["replicate"]: (r["y"], r["x"]) for r in sums.collect()} == {
        i: (int(ids @ weights[:, i]), int(weights[:, i].sum())) for i in range(20)}
