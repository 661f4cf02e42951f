"""Contact paths, journeys and linked borrowers against plain Python versions of the same rules."""

import collections
import datetime as dt

import numpy as np
import pytest

from arrears.jobs import metrics as mj
from arrears.jobs import operations as oj
from arrears.jobs.common import valid_payments
from arrears.plans import journeys
from arrears.sources.tables import read_table

MONTH = dt.timedelta(days=30)


@pytest.fixture(scope="module", params=["small", "odd"])
def events(spark, request):
    """Valid payments and touches of one table set, per account, and its folder."""
    root = request.getfixturevalue(request.param)
    pays = collections.defaultdict(list)
    for r in valid_payments(spark, root).collect():
        pays[r["account_id"]].append((r["event_at_utc"], r["payment_id"], r["amount"]))
    touches = collections.defaultdict(list)
    for r in mj.touches(spark, root).collect():
        touches[r["account_id"]].append((r["touch_at"], r["channel"], r["touch_id"]))
    return root, pays, touches


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_paths_equal_a_scan_of_each_window(spark, events):
    root, pays, touches = events
    want = collections.defaultdict(list)
    for account, rows in pays.items():
        for at, _, amount in rows:
            near = sorted(t for t in touches[account] if at - MONTH <= t[0] <= at)
            path = " > ".join(dict.fromkeys(channel for _, channel, _ in near)) or "NO_PRIOR_INTERACTION"
            want[path].append((amount, len(near), (at - near[0][0]) / dt.timedelta(days=1) if near else None))
    got = {r["path"]: r for r in mj.payment_contact_paths(spark, root).collect()}
    total = sum(a for rows in want.values() for a, _, _ in rows)
    assert set(got) == set(want)
    for path, rows in want.items():
        r = got[path]
        assert (r["payments"], r["recovery"]) == (len(rows), sum(a for a, _, _ in rows))
        assert r["avg_touches"] == pytest.approx(np.mean([n for _, n, _ in rows]))
        assert r["share_pct"] == pytest.approx(float(100 * r["recovery"] / total))
        days = [d for _, _, d in rows if d is not None]
        assert r["avg_days_to_payment"] == (pytest.approx(np.mean(days)) if days else None)


def test_removal_effects_equal_journeys_walked_one_by_one(spark, events):
    root, pays, touches = events
    as_of = dt.datetime(2026, 7, 15)
    steps, having = collections.Counter(), collections.Counter()
    for account in touches:
        line = sorted([(at, 0, c, i) for at, c, i in touches[account]] + [(at, 1, "PAID", i) for at, i, _ in pays.get(account, [])])
        line, journey = [e for e in line if e[0] < as_of], []
        for here, after in zip(line, [*line[1:], None]):
            if here[1]:
                continue
            journey.append(here[2])
            if after and after[0] <= here[0] + MONTH:
                end = "PAID" if after[1] else None
            else:
                end = "OPEN" if here[0] >= as_of - MONTH else "LOST"
            if end in ("PAID", "LOST"):
                steps.update(zip(["START", *journey], [*journey, end]))
                having.update((c, end) for c in set(journey))
            if end:
                journey = []

    def chance(removed=None):
        reach = collections.defaultdict(float, PAID=1.0)
        for _ in range(3000):
            for a in {a for a, _ in steps}:
                out = {b: n for (x, b), n in steps.items() if x == a}
                reach[a] = sum(n * (0.0 if b == removed else reach[b]) for b, n in out.items()) / sum(out.values())
        return reach["START"]

    got = {r["channel"]: r for r in mj.channel_removal_effect(spark, root, str(as_of)).collect()}
    effects = {c: 1 - chance(c) / chance() for c in {c for c, _ in having}}
    assert set(got) == set(effects)
    for c, effect in effects.items():
        assert (got[c]["journeys"], got[c]["paid_journeys"]) == (having[c, "PAID"] + having[c, "LOST"], having[c, "PAID"])
        assert got[c]["removal_effect"] == pytest.approx(effect, abs=1e-9)
        assert got[c]["share_pct"] == pytest.approx(100 * effect / sum(effects.values()), abs=1e-6)


def test_chance_of_a_small_chain():
    steps = {("START", "CALL"): 3, ("START", "SMS"): 1, ("CALL", "PAID"): 1, ("CALL", "SMS"): 1, ("CALL", "LOST"): 1,
             ("SMS", "PAID"): 1, ("SMS", "LOST"): 1}
    assert journeys.paid_chance(steps) == pytest.approx(0.75 * (1 / 3 + 1 / 6) + 0.25 * 0.5)
    assert journeys.paid_chance(steps, "SMS") == pytest.approx(0.25)


@pytest.mark.parametrize("tables", ["small", "odd", "made"])
def test_linked_borrowers_equal_union_find(spark, request, tmp_path, tables):
    if tables == "made":        # invented people: a chain of shared phones, and one email that hundreds share
        root = str(tmp_path)
        people = [(f"B{i:03}", f"+91 98{(i + 1) // 2:08}", f" Ring{i // 2}@x.in ") for i in range(60)]
        people += [(f"C{i:03}", "12345", "Office@x.in" if i else "office@X.IN") for i in range(300)] + [("D", None, "")]
        spark.createDataFrame(people, "borrower_id string, phone string, email string").write.parquet(f"{root}/borrowers.parquet")
        spark.createDataFrame([("A1", "B003", 5), ("A1", "B050", None), ("A2", "B059", 7), ("A3", None, 9), ("A4", "D", None)],
                              "account_id string, borrower_id string, outstanding_amount int").write.parquet(f"{root}/accounts.parquet")
    else:
        root = request.getfixturevalue(tables)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in read_table(spark, root, "borrowers").select("borrower_id", "phone", "email").collect():
        digits = "".join(c for c in r["phone"] or "" if c in "0123456789")[-10:]
        email = (r["email"] or "").strip().lower()
        find(r["borrower_id"])
        for contact in [(digits,)] * (len(digits) == 10) + [(email, "")] * bool(email):
            a, b = find(r["borrower_id"]), find(contact)
            parent[a] = b
    groups = collections.defaultdict(set)
    for x in list(parent):
        if isinstance(x, str):
            groups[find(x)].add(x)
    owners, owed = collections.defaultdict(set), collections.defaultdict(int)
    for r in read_table(spark, root, "accounts").collect():
        owners[r["account_id"]].add(r["borrower_id"])
        owed[r["account_id"]] = max(owed[r["account_id"]], r["outstanding_amount"] or 0)
    want = {}
    for ids in groups.values():
        own = [a for a, who in owners.items() if who & ids]
        for i in ids:
            want[i] = (min(ids), len(ids), len(own), sum(owed[a] for a in own))
    got = oj.linked_borrowers(spark, root).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("job", [mj.payment_contact_paths, mj.latest_touch_attribution])
def test_events_are_cleaned_once(spark, small, job):
    assert not [f for f in job(spark, small).inputFiles() if "/calls.parquet" in f]
