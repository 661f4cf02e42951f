"""Daily refresh of golden events, account features and monthly metrics from new rows.

A run takes the rows that no earlier run took, checks them, and works out what they change: the
payment and call ids they touch, the accounts whose features depend on them, and the months whose
figures they move. Only those are computed again, from the whole staged history, by the same rules
as a full build; everything else stays as stored. The tables are those of
``arrears.sources.versions``, so a run appends and never rewrites.

Under the state folder: ``staging/<table>`` (raw rows as received), ``accounts``, ``golden_calls``,
``golden_payments``, ``features/<as-of time>``, ``monthly_recovery``, ``collection_funnel``,
``checks`` (what each batch held) and ``marks`` (one row per finished run, written last). A run that
stops is simply repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import month_start
from arrears.plans import features as f
from arrears.plans import golden as g
from arrears.plans import incremental as inc
from arrears.plans import metrics as m
from arrears.session import run_folder
from arrears.sources.sinks import write_and_read
from arrears.sources.tables import SOURCE_ROW
from arrears.sources.versions import compact, put_rows, read_rows, table_exists

# Key, time that orders a source's rows, and whether it is the time of arrival. Sources without one
# are compared with the staged rows by source position, so late rows are not missed there either.
EVENTS = {
    "calls": ("call_id", "ingested_at", True),
    "payments": ("payment_id", "ingested_at", True),
    "call_attempts": ("attempt_id", "attempted_at", False),
    "promises_to_pay": ("ptp_id", "created_at", False),
    "message_events": ("message_id", "event_at", False),
    "field_visits": ("visit_id", "visited_at", False),
}
FUNNEL_TIMES = {"calls": "event_at", "call_attempts": "attempted_at", "promises_to_pay": "created_at"}
# What features need to know of a golden call.
FEATURE_CALL_COLS = ["call_id", "account_id", "event_at", "event_at_utc", "call_status", "agent_id", "campaign_id", "vendor_id"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_batches(batches: dict[str, DataFrame], run: str, most_unusable: float) -> list[Row]:
    """Rows of each batch and how many lack a key or an account, as one row per table.

    Raises ValueError, before any table changes, if more than ``most_unusable`` of a batch's rows
    do: a sign of a broken extract.
    """
    unusable = lambda name: F.count_if(F.col(EVENTS[name][0]).isNull() | F.col("account_id").isNull())
    found = _union([b.agg(F.lit(run).alias("run"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                          unusable(name).alias("unusable_rows")) for name, b in batches.items()])
    rows = found.collect()           # one row per table
    if bad := [r["table_name"] for r in rows if r["unusable_rows"] > most_unusable * r["rows"]]:
        raise ValueError(f"new rows without key or account, nothing was changed: {', '.join(sorted(bad))}")
    return rows


def changed_master_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of accounts whose master rows are not the same as before."""
    fields = [c for c in new.columns if c != "account_id"]
    state = lambda df: df.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64(*fields).cast("decimal(38,0)")).alias("h"))
    return (state(old).withColumn("side", F.lit(0)).unionByName(state(new).withColumn("side", F.lit(1)))
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("sides"), F.count_distinct("n", "h").alias("states"))
            .filter("sides < 2 OR states > 1").select("account_id"))


def payment_months(payments: DataFrame) -> DataFrame:
    return payments.select(month_start("event_at").alias("month"))


def refresh_layers(spark: SparkSession, state: str, sources: dict[str, DataFrame], accounts: DataFrame, as_of: str,
                   upto: str | None = None, most_unusable: float = 0.1) -> None:
    """Carry all rows that no earlier run took (up to ``upto``) through to every stored table.

    ``sources`` holds the tables of ``EVENTS``; they and ``accounts`` are in source order. Account
    features are kept as of ``as_of``; a new as-of time gets a table of its own, built in full.
    """
    mark, runs = inc.commits(spark, f"{state}/marks")
    batch_id, work = f"run-{runs}", run_folder(spark, "daily")
    folder = lambda name: f"{state}/staging/{name}"
    batches = {}
    for name, (_, ts, arrival) in EVENTS.items():
        new = inc.unseen_rows(spark, sources[name], ts, folder(name), mark if arrival else None, upto, batch_id)
        batches[name] = write_and_read(new, f"{work}/{name}")
    checked = check_batches(batches, batch_id, most_unusable)
    known = table_exists(spark, f"{state}/accounts")
    if known:
        master = changed_master_rows(read_rows(spark, f"{state}/accounts"), accounts)
        master = write_and_read(master, f"{work}/master")
        if not any(r["rows"] for r in checked) and master.isEmpty():
            return
    else:
        master = None
    spark.createDataFrame(checked).write.mode("append").parquet(f"{state}/checks")
    for name, batch in batches.items():
        inc.stage_batch(batch, folder(name), batch_id)
    history = {name: inc.staged(spark, folder(name), sources[name]) for name in EVENTS}
    _refresh_calls(spark, state, batches["calls"], history["calls"], accounts, master)
    _refresh_features(spark, state, batches, history, accounts, master, as_of, work)
    _refresh_payments(spark, state, batches["payments"], history["payments"], accounts, master, work)
    _refresh_funnel(spark, state, batches, history, work)
    changed = accounts if master is None else accounts.join(master, accounts["account_id"].eqNullSafe(master["account_id"]), "left_semi")
    put_rows(spark, f"{state}/accounts", "account_id", changed, master)
    tops = _union([b.agg(F.max(EVENTS[n][1]).alias("t")) for n, b in batches.items() if EVENTS[n][2]])
    top = tops.agg(F.max("t")).first()[0]
    inc.commit_mark(spark, f"{state}/marks", max(filter(None, (mark, upto or (str(top) if top else None))), default=None),
                    uuid.uuid4().hex)
    for name in ("accounts", "golden_payments", "golden_calls", "monthly_recovery", "collection_funnel",
                 f"features/{as_of[:10]}"):
        compact(spark, f"{state}/{name}", inc.MOST_VERSIONS)


def _refresh_features(spark: SparkSession, state: str, batches: dict[str, DataFrame], history: dict[str, DataFrame],
                      accounts: DataFrame, master: DataFrame | None, as_of: str, work: str) -> None:
    """Compute again the features of every account that a new row or a changed master row concerns.

    A new version of a payment may name another account, so the accounts of all its versions count.
    Calls are read from the stored golden calls, which must be up to date.
    """
    path = f"{state}/features/{as_of[:10]}"
    tables = {n: df if n == "payments" else df.drop(SOURCE_ROW) for n, df in history.items() if n != "calls"}
    tables["accounts"] = accounts
    calls = read_rows(spark, f"{state}/golden_calls")
    if master is None or not table_exists(spark, path):
        put_rows(spark, path, "account_id", f.feature_table(tables, as_of, golden_calls=calls))
        return
    payments = history["payments"]
    versions = payments.join(batches["payments"].select("payment_id").distinct(), "payment_id", "left_semi")
    touched = _union([df.select("account_id") for df in (master, versions, *batches.values())])
    touched = write_and_read(touched.filter("account_id IS NOT NULL").distinct(), f"{work}/touched")
    own = {name: df.join(touched, "account_id", "left_semi") for name, df in tables.items()}
    ids = own["payments"].select("payment_id").distinct()
    tables = own | {"payments": payments.join(ids, "payment_id", "left_semi"), "accounts": accounts}
    calls = write_and_read(calls.select(*FEATURE_CALL_COLS).join(touched, "account_id", "left_semi"), f"{work}/touched_calls")
    rows = f.feature_table(tables, as_of, f.portfolio_features(own["accounts"]), calls)
    put_rows(spark, path, "account_id", rows, touched)


def _refresh_payments(spark: SparkSession, state: str, batch: DataFrame, history: DataFrame, accounts: DataFrame,
                      master: DataFrame | None, work: str) -> None:
    """Golden payments that new rows or changed accounts concern, then the months they left or entered.

    The first run builds all of them.
    """
    path, ids = f"{state}/golden_payments", None
    rebuilt = history
    if master is not None:
        on_changed = history.join(master, "account_id", "left_semi").select("payment_id")
        ids, _ = inc.affected_payment_scope(history, batch)
        ids = ids.unionByName(on_changed).filter("payment_id IS NOT NULL").distinct()
        ids = write_and_read(ids, f"{work}/payment_ids")
        rebuilt = inc.payment_scope(history, ids)
    rebuilt = g.golden_payments(rebuilt, accounts)
    rebuilt = write_and_read(rebuilt if ids is None else rebuilt.join(ids, "payment_id", "left_semi"), f"{work}/golden_payments")
    months = payment_months(rebuilt)
    if ids is not None:
        months = months.union(payment_months(read_rows(spark, path).join(ids, "payment_id", "left_semi")))
    months = write_and_read(months.distinct(), f"{work}/payment_months")
    put_rows(spark, path, "payment_id", rebuilt, ids)
    valid = read_rows(spark, path).filter("is_valid_recovery = 1")
    moved = valid.withColumn("month", month_start("event_at")).join(months, "month", "left_semi")
    put_rows(spark, f"{state}/monthly_recovery", "month", inc.monthly_values(moved, months))


def _refresh_calls(spark: SparkSession, state: str, batch: DataFrame, history: DataFrame, accounts: DataFrame,
                   master: DataFrame | None) -> None:
    """Golden calls of every call id that new rows or changed accounts concern; all of them at first."""
    path = f"{state}/golden_calls"
    if master is None:
        put_rows(spark, path, "call_id", g.golden_calls(history, accounts))
        return
    ids = batch.select("call_id").union(history.join(master, "account_id", "left_semi").select("call_id")).distinct()
    ids = ids.withColumnRenamed("call_id", "id")
    scope = history.join(ids, F.col("call_id").eqNullSafe(F.col("id")), "left_semi")
    put_rows(spark, path, "call_id", g.golden_calls(scope, accounts))


def _refresh_funnel(spark: SparkSession, state: str, batches: dict[str, DataFrame], history: dict[str, DataFrame],
                    work: str) -> None:
    """The collection funnel of the months in which new calls, attempts or promises fall."""
    months = _union([batches[n].select(month_start(ts).alias("month")) for n, ts in FUNNEL_TIMES.items()])
    months = write_and_read(months.distinct(), f"{work}/funnel_months")
    tables = history | {"calls": read_rows(spark, f"{state}/golden_calls")}
    own = {n: tables[n].join(months, month_start(tables[n][ts]).eqNullSafe(months["month"]), "left_semi")
           for n, ts in FUNNEL_TIMES.items()}
    put_rows(spark, f"{state}/collection_funnel", "month", m.collection_funnel(
        own["calls"], own["call_attempts"], own["promises_to_pay"].drop(SOURCE_ROW)))


def stored_monthly_recovery(spark: SparkSession, state: str) -> DataFrame:
    """The stored months from the first to the last with a payment, with their monthly change."""
    return m.monthly_series(read_rows(spark, f"{state}/monthly_recovery").filter("payments > 0"))


def stored_features(spark: SparkSession, state: str, as_of: str) -> DataFrame:
    return read_rows(spark, f"{state}/features/{as_of[:10]}").select(*f.FEATURE_TABLE_COLS)
