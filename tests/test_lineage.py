"""Lineage of counted rows and restatements of closed months against full golden builds."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from arrears.jobs import metrics as mj
from arrears.jobs import operations as oj
from arrears.plans import golden as g
from arrears.sources.tables import read_ordered, read_table


def test_counted_rows_add_up_to_the_monthly_figures(spark, odd):
    rows = oj.metric_lineage(spark, odd).collect()
    assert len(rows) == sum(read_table(spark, odd, n).count() for n in ("payments", "calls"))
    money, calls = collections.Counter(), collections.Counter()
    for r in rows:
        assert (r["month"] is not None) == (r["fate"] == "COUNTED")
        assert r["fate"] in ("EXACT_DUPLICATE", "SUPERSEDED") or r["kept_row_number"] == r["source_row_number"]
        if r["fate"] == "COUNTED":
            (money if r["dataset"] == "payments" else calls)[r["month"]] += r["amount"] or 1
    assert money == {r["month"]: r["recovery"] for r in mj.monthly_recovery(spark, odd).collect() if r["recovery"]}
    assert calls == {r["month"]: r["calls"] for r in mj.collection_funnel(spark, odd).collect() if r["calls"]}
    assert {r["fate"] for r in rows} == {"EXACT_DUPLICATE", "SUPERSEDED", "NOT_SUCCESSFUL", "NO_POSITIVE_AMOUNT", "COUNTED"}


def test_restatements_equal_the_golden_payments_of_each_close(spark, odd):
    payments, accounts = read_ordered(spark, odd, "payments"), read_table(spark, odd, "accounts")
    got = {(r["close_at"], r["month"]): r for r in oj.recovery_restatements(spark, odd).collect()}
    assert len(got) == sum(10 - m for m in range(8))
    closes = [dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1), dt.datetime(2026, 8, 1)]
    states, known = {}, {}
    for close in closes:
        seen = payments.filter(F.col("ingested_at") < close)
        known[close] = {r[0] for r in seen.select("payment_id").distinct().collect()}
        states[close] = {r["payment_id"]: (r["event_at"].date().replace(day=1), r["amount"]) for r in
                         g.golden_payments(seen, accounts).filter("is_valid_recovery = 1").collect()}
    for before, close in zip(closes, closes[1:]):
        for month in (dt.date(2026, m, 1) for m in range(1, close.month)):
            total = lambda s, ids=None: sum(a for i, (m, a) in states[s].items() if m == month and (ids is None or i in ids))
            r = got[close, month]
            assert r["recovery"] == total(close)
            if month.month == close.month - 1:
                assert r["recovery_change"] is r["late_change"] is r["corrected_change"] is None
            else:
                late = total(close, states[close].keys() - known[before])
                change = total(close) - total(before)
                assert (r["recovery_change"], r["late_change"], r["corrected_change"]) == (change, late, change - late)
