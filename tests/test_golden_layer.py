"""Golden and clean layers against plain pandas versions of the same rules."""

import datetime as dt
import re

import pytest

from arrears.plans import clean as c
from arrears.plans import golden as g
from arrears.sources.tables import RAW_SCHEMAS, SOURCE_ROW, read_ordered, read_table
from tests import bruteforce as bf
from tests.conftest import rows_of, rows_of_pandas

ROOTS = ["small", "odd"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def test_golden_borrowers(spark, root):
    got = g.golden_borrowers(read_ordered(spark, root, "borrowers"))
    cols = bf.BORROWER_COLS + ["borrower_profile_conflict_flag"]
    assert rows_of(got, cols) == rows_of_pandas(bf.golden_borrowers(root), cols)


def test_golden_agents(spark, root):
    got = g.golden_agents(read_ordered(spark, root, "agents"))
    cols = bf.AGENT_COLS + ["agent_profile_conflict_flag", "employee_code_not_unique_global_flag"]
    assert rows_of(got, cols) == rows_of_pandas(bf.golden_agents(root), cols)


def test_golden_payments(spark, root):
    got = g.golden_payments(read_ordered(spark, root, "payments"), read_table(spark, root, "accounts"))
    cols = ["payment_id", "account_id", "event_at", "amount", "payment_status", "payment_method",
            "borrower_id", "raw_borrower_id", "payment_id_rows", "payment_accounts", "payment_times",
            "payment_statuses", "reference_row_count", "reference_account_count",
            "payment_reference_collision_flag", "is_valid_recovery", "account_missing_flag",
            "borrower_id_mismatch_flag"]
    expected = bf.golden_payments(root).rename(columns={"srn": "source_row_number"})
    assert rows_of(got, cols) == rows_of_pandas(expected, cols)
    assert rows_of(got, ["payment_id", "source_row_number"]) == \
        rows_of_pandas(expected, ["payment_id", "source_row_number"])


def test_golden_calls_keeps_reused_ids(spark, root):
    got = g.golden_calls(read_ordered(spark, root, "calls"), read_table(spark, root, "accounts"))
    expected = bf.golden_calls_stats(root).rename(columns={"srn": "source_row_number"})
    cols = ["call_id", "source_row_number", "call_id_rows"]
    assert rows_of(got, cols) == rows_of_pandas(expected, cols)


def test_golden_calls_deals_calls_by_id_only(spark, small):
    got = g.golden_calls(read_ordered(spark, small, "calls"), read_table(spark, small, "accounts"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(call_id#\d+, \d+\)", plan)
    # Only calls without an id are dealt by all their columns.
    assert len(re.findall(r"Exchange hashpartitioning\(call_id#\d+, account_id", plan)) == 1


def test_golden_calls_without_id(spark):
    at = dt.datetime(2026, 3, 1)
    row = lambda call, agent, n: (call, "A", "B", at, agent, "C", "OUT", "V", "ANSWERED", 5, "UTC", at, n)
    raw = spark.createDataFrame([row(None, "X", 1), row(None, "X", 2), row(None, "Y", 3), row("1", "X", 4), row("1", "Y", 5),
                                 row("1", "Y", 6)], f"{RAW_SCHEMAS['calls']}, {SOURCE_ROW} bigint")
    accounts = spark.createDataFrame([("A", "B")], "account_id string, borrower_id string")
    got = {r[SOURCE_ROW]: (r["call_id_rows"], r["call_agents"], r["call_id_conflict_flag"]) for r in g.golden_calls(raw, accounts).collect()}
    assert got == {1: (None, None, 0), 3: (None, None, 0), 4: (2, 2, 1), 5: (2, 2, 1)}


def test_clean_payments_and_borrowers(spark, root):
    got = c.clean_payments(read_ordered(spark, root, "payments"))
    assert rows_of(got, bf.PAYMENT_COLS) == rows_of_pandas(bf.clean_payments(root), bf.PAYMENT_COLS)
    got = c.clean_borrowers(read_ordered(spark, root, "borrowers"))
    cols = bf.BORROWER_COLS + ["identity_conflict_flag"]
    assert rows_of(got, cols) == rows_of_pandas(bf.clean_borrowers(root), cols)


def test_exclusions_match_audit(spark, root):
    raws = {n: read_table(spark, root, n) for n in g.AUDIT_DATASETS}
    ordered = {n: read_ordered(spark, root, n) for n in ("borrowers", "calls", "payments")}
    gold = {"borrowers": g.golden_borrowers(ordered["borrowers"]),
            "accounts": g.golden_accounts(raws["accounts"]),
            "agents": g.golden_agents(read_ordered(spark, root, "agents")),
            "calls": g.golden_calls(ordered["calls"], raws["accounts"]),
            "payments": g.golden_payments(ordered["payments"], raws["accounts"])}
    audit = {r["dataset"]: r for r in g.data_quality_audit(raws, gold).collect()}
    excl = {r["dataset"]: r["n"] for r in g.data_quality_exclusions(ordered)
            .groupBy("dataset").count().withColumnRenamed("count", "n").collect()}
    for name in ("borrowers", "calls", "payments"):
        assert excl.get(name, 0) == audit[name]["exact_duplicate_rows_removed"]
        assert audit[name]["rows_removed"] == audit[name]["raw_rows"] - audit[name]["golden_rows"]
    assert audit["accounts"]["golden_rows"] == audit["accounts"]["raw_rows"]


def test_exclusions_take_first_copies_from_stored_calls(spark, root):
    raws = {n: read_ordered(spark, root, n) for n in ("borrowers", "calls", "payments")}
    stored = g.golden_calls(raws["calls"], read_table(spark, root, "accounts")).select(SOURCE_ROW)
    got = g.data_quality_exclusions(raws, stored)
    assert rows_of(got) == rows_of(g.data_quality_exclusions(raws))
    expected = bf.load(root, "calls")
    assert got.filter("dataset = 'calls'").count() == expected.drop(columns="srn").duplicated().sum()


def test_source_order_is_file_order(spark, root):
    df = read_ordered(spark, root, "payments")
    expected = bf.load(root, "payments")
    assert rows_of(df, ["payment_id", "source_row_number"]) == \
        rows_of_pandas(expected.rename(columns={"srn": "source_row_number"}),
                       ["payment_id", "source_row_number"])
