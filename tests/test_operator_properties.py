"""Dedup and survivorship operators against plain Python on random rows with nulls and ties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.operators.dedup import (
    conflict_flags,
    flag_exact_duplicates,
    latest_snapshot,
    most_complete_record,
)
from arrears.sources.tables import SOURCE_ROW

KEYS = st.sampled_from(["k1", "k2", "k3", None])
VALS = st.sampled_from(["a", "b", "A", " a", None])
TIMES = st.sampled_from([dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), None])
ROWS = st.lists(st.tuples(KEYS, VALS, VALS, TIMES), min_size=0, max_size=25)
SCHEMA = "k string, a string, b string, t timestamp_ntz, source_row_number long"


def frame(spark, rows):
    return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(rows)], SCHEMA)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_exact_duplicate_flags(spark, rows):
    got = {r[SOURCE_ROW]: r["exact_duplicate_flag"]
           for r in flag_exact_duplicates(frame(spark, rows), ["k", "a", "b", "t"]).collect()}
    seen, expected = set(), {}
    for i, r in enumerate(rows, start=1):
        expected[i] = int(r in seen)
        seen.add(r)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(ROWS, st.booleans())
def test_latest_snapshot(spark, rows, nulls_win):
    got = {r["k"]: r[SOURCE_ROW] for r in latest_snapshot(frame(spark, rows), "k", "t",
                                                         nulls_win=nulls_win).collect()}
    expected = {}
    for i, (k, _, _, t) in enumerate(rows, start=1):
        if k is None:
            continue
        rank = (1 if nulls_win else -1, dt.datetime.min, i) if t is None else (0, t, i)
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, i)
    assert got == {k: v[1] for k, v in expected.items()}


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_most_complete_record(spark, rows):
    df = frame(spark, rows)
    score = df["a"].isNotNull().cast("int") + df["b"].isNotNull().cast("int")
    got = {r["k"]: r[SOURCE_ROW] for r in most_complete_record(df, "k", score, "t").collect()}
    expected = {}
    for i, (k, a, b, t) in enumerate(rows, start=1):
        if k is None:
            continue
        rank = ((a is not None) + (b is not None), t is not None, t or dt.datetime.min, -i)
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, i)
    assert got == {k: v[1] for k, v in expected.items()}


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_conflict_flags_ignore_nulls(spark, rows):
    got = {r["k"]: r["f"] for r in conflict_flags(frame(spark, rows), "k", ["a", "b"], "f").collect()}
    expected = {}
    for k, a, b, _ in rows:
        if k is None:
            continue
        expected.setdefault(k, ([], []))
        expected[k][0].append(a)
        expected[k][1].append(b)
    want = {k: int(any(len({v for v in vals if v is not None}) > 1 for vals in cols))
            for k, cols in expected.items()}
    assert got == want
