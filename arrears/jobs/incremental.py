"""Incremental, late-data, backfill, streaming and publishing jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.jobs.common import golden_payments_df, ordered, raw
from arrears.plans import attribution as a
from arrears.plans import backfill, daily
from arrears.plans import golden as g
from arrears.plans import incremental as inc
from arrears.plans.features import FEATURE_SOURCES
from arrears.plans.metrics import monthly_recovery
from arrears.session import run_folder
from arrears.sources.sinks import publish_table, write_and_read
from arrears.sources.tables import SOURCE_ROW, read_csv_table, table_path
from arrears.sources.versions import read_rows, table_exists
from arrears.streaming import golden_streams as gs
from arrears.streaming import promise_alerts as pa

# Default high-water marks splitting the raw tables into a first and a second run.
PAYMENTS_MARK = "2026-06-30 23:59:59"
BORROWERS_MARK = "2026-03-31 23:59:59"
# Default as-of time for late-data correction and its correction window in days.
LATE_AS_OF = "2026-09-01 00:00:00"
LATE_WINDOW_DAYS = 30
# Default end of the first daily run, and the time that its features describe.
DAILY_MARK, DAILY_AS_OF = "2026-08-01 00:00:00", "2026-09-01 00:00:00"
# Versions of the rules, kept with each recorded run.
GOLDEN_VERSION, METRIC_VERSION = "golden-1", "metrics-1"
# Default backfill range (first days of months, inclusive).
BACKFILL_START, BACKFILL_END = "2026-03-01", "2026-05-01"

PAYMENT_REFRESH_COLS = ["payment_id", "account_id", "event_at", "amount", "payment_status",
                        "payment_id_rows", "reference_row_count",
                        "payment_reference_collision_flag", "is_valid_recovery"]


def incremental_refresh_payments(spark: SparkSession, root: str, mark: str = PAYMENTS_MARK,
                                 state: str | None = None) -> DataFrame:
    """Two incremental runs split at ``mark`` (then a repeated second run); returns the table."""
    state = state or run_folder(spark, "incremental/payments")
    source, accounts = ordered(spark, root, "payments"), raw(spark, root, "accounts")
    inc.run_payments_refresh(spark, state, source, accounts, upto=mark)
    inc.run_payments_refresh(spark, state, source, accounts)
    inc.run_payments_refresh(spark, state, source, accounts)
    return read_rows(spark, f"{state}/golden").select(*PAYMENT_REFRESH_COLS)


def incremental_refresh_borrowers(spark: SparkSession, root: str, mark: str = BORROWERS_MARK,
                                  state: str | None = None) -> DataFrame:
    """Two runs split at ``mark`` on updated_at (then a repeated second run); returns the table."""
    state = state or run_folder(spark, "incremental/borrowers")
    source = ordered(spark, root, "borrowers")
    inc.run_borrowers_refresh(spark, state, source, upto=mark)
    inc.run_borrowers_refresh(spark, state, source)
    inc.run_borrowers_refresh(spark, state, source)
    return read_rows(spark, f"{state}/golden").select(
        "borrower_id", "name", "phone", "email", "city", "updated_at",
        "borrower_profile_conflict_flag")


def account_master_refresh(spark: SparkSession, root: str, older: DataFrame, state: str | None = None) -> DataFrame:
    """Golden calls and payments built with an ``older`` account master, corrected for the present one.

    Returns how each stored event is tied to its borrower.
    """
    state = state or run_folder(spark, "account_master")
    payments = ordered(spark, root, "payments")
    inc.store_golden_events(state, ordered(spark, root, "calls"), payments, older)
    inc.refresh_account_master(spark, state, payments, older, raw(spark, root, "accounts"))
    ties = lambda name, key: read_rows(spark, f"{state}/golden_{name}").select(
        F.lit(name).alias("dataset"), SOURCE_ROW, F.col(key).alias("event_id"), "account_id", "borrower_id",
        "borrower_resolution_rule", "borrower_id_mismatch_flag", "account_missing_flag")
    return ties("calls", "call_id").unionByName(ties("payments", "payment_id"))


def daily_layer_refresh(spark: SparkSession, root: str, mark: str = DAILY_MARK, as_of: str = DAILY_AS_OF,
                        state: str | None = None) -> DataFrame:
    """Two daily runs, the first over what was known by ``mark``; returns the stored feature table.

    The second run carries all later rows through golden events to the features and months they
    affect.
    """
    state = state or run_folder(spark, "daily_layers")
    sources, accounts = {n: ordered(spark, root, n) for n in daily.EVENTS}, ordered(spark, root, "accounts")
    for upto in (mark, None):
        daily.refresh_layers(spark, state, sources, accounts, as_of, upto)
    return daily.stored_features(spark, state, as_of)


def known_recovery(spark: SparkSession, root: str, upto: Column, folder: str) -> tuple[DataFrame, DataFrame]:
    """Recovery per month, and per month and channel, from payments and calls ingested by ``upto``.

    Channels are those of the latest touch within 30 days. Both tables are written to ``folder``.
    """
    accounts = raw(spark, root, "accounts")
    known = lambda name: ordered(spark, root, name).filter(F.col("ingested_at") <= upto)
    valid = write_and_read(g.golden_payments(known("payments"), accounts).filter("is_valid_recovery = 1"),
                           f"{folder}/payments")
    touches = a.interaction_timeline(g.golden_calls(known("calls"), accounts),
                                     raw(spark, root, "message_events"), raw(spark, root, "field_visits"))
    touches = write_and_read(touches, f"{folder}/touches")
    measures = [F.sum("amount").cast("decimal(28,2)").alias("recovery"), F.count(F.lit(1)).alias("payments")]
    monthly = valid.groupBy(F.trunc(F.to_date("event_at"), "month").alias("month")).agg(*measures)
    by_channel = (a.latest_touch(valid, touches, 30)
                  .groupBy(F.trunc(F.to_date("pay_at"), "month").alias("month"), "channel").agg(*measures))
    return write_and_read(monthly, f"{folder}/monthly"), write_and_read(by_channel, f"{folder}/channels")


def late_data_correction(spark: SparkSession, root: str, as_of: str = LATE_AS_OF,
                         window_days: int = LATE_WINDOW_DAYS, state: str | None = None) -> DataFrame:
    """Publish recovery as known ``window_days`` before ``as_of``, then correct it for late rows.

    Months that end within the window are replaced as a whole by what is known at ``as_of``,
    recovery and attribution alike. Older months keep their published values and are marked
    ``needs_backfill`` when late payments or calls changed their recovery, in all or in any
    channel. Returns a row per month from the first to the last with a payment.
    """
    state = state or run_folder(spark, "late_data")
    now = F.lit(as_of).cast("timestamp_ntz")
    cut = now - F.make_dt_interval(F.lit(window_days))
    published, published_channels = known_recovery(spark, root, cut, f"{state}/published")
    corrected, corrected_channels = known_recovery(spark, root, now, f"{state}/corrected")
    monthly, channels = f"{state}/monthly_recovery", f"{state}/attribution_by_month"
    inc.replace_months(spark, monthly, published.withColumn("needs_backfill", F.lit(False)))
    inc.replace_months(spark, channels, published_channels)

    replaced = F.add_months("month", 1).cast("timestamp_ntz") > cut
    signed = lambda df, sign: df.select("month", "channel", (sign * F.col("recovery")).alias("recovery"),
                                        (sign * F.col("payments")).alias("payments"))
    moved = (signed(published_channels, -1).unionByName(signed(corrected_channels, 1))
             .groupBy("month", "channel").agg(F.sum("recovery").alias("recovery"), F.sum("payments").alias("payments"))
             .filter("recovery != 0 OR payments != 0").select("month", F.lit(True).alias("moved")).distinct())
    months = (published.select("month").union(corrected.select("month"))
              .agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
              .select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month")))
    value = lambda side, name, kind: F.coalesce(F.col(f"{side}.{name}"), F.lit(0)).cast(kind)
    pick = lambda name, kind: F.when(replaced, value("new", name, kind)).otherwise(value("old", name, kind)).alias(name)
    differs = ((value("old", "recovery", "decimal(28,2)") != value("new", "recovery", "decimal(28,2)"))
               | (value("old", "payments", "long") != value("new", "payments", "long"))
               | F.coalesce("moved", F.lit(False)))
    rows = write_and_read(
        months.join(published.alias("old"), "month", "left").join(corrected.alias("new"), "month", "left")
              .join(moved, "month", "left")
              .select("month", pick("recovery", "decimal(28,2)"), pick("payments", "long"),
                      (~replaced & differs).alias("needs_backfill"), replaced.alias("replaced"),
                      F.col("old.payments").isNull().alias("absent")), f"{state}/result")
    touched = rows.filter("replaced OR needs_backfill OR absent").drop("replaced", "absent")
    inc.replace_months(spark, monthly, touched)
    inc.replace_months(spark, channels, corrected_channels.filter(replaced), rows.filter("replaced"))
    return read_rows(spark, monthly).select("month", "recovery", "payments", "needs_backfill")


def backfill_monthly_recovery(spark: SparkSession, root: str, start_month: str = BACKFILL_START,
                              end_month: str = BACKFILL_END, state: str | None = None) -> DataFrame:
    """Rerun golden payments and monthly recovery for a month range, replacing just those months.

    When no stored table exists yet it is first built in full.
    """
    state = state or run_folder(spark, "backfill")
    path = f"{state}/monthly_recovery"
    valid = golden_payments_df(spark, root).filter("is_valid_recovery = 1")
    if not table_exists(spark, path):
        inc.replace_months(spark, path, monthly_recovery(valid).drop("recovery_change_pct"))
    months = inc.month_range(spark, start_month, end_month)
    inc.replace_months(spark, path, inc.monthly_values(valid, months))
    return read_rows(spark, path).select("month", "recovery", "payments", "paying_accounts")


def recorded_backfill(spark: SparkSession, root: str, start: str = "2026-01-01", end: str = "2026-03-31",
                      state: str | None = None) -> DataFrame:
    """Rebuild the whole months from ``start`` to ``end`` in four stored tables and compare them with before.

    Without stored tables, those known on the day after ``end`` are stored first. Each run appends
    its record to ``runs`` under ``state``.
    """
    state, run_id = state or run_folder(spark, "recorded_backfill"), uuid.uuid4().hex
    read = {n: ordered if n in ("accounts", "calls", "payments") else raw for n in FEATURE_SOURCES}
    tables = {n: reader(spark, root, n) for n, reader in read.items()}
    months = inc.month_range(spark, start, end)
    first, closes = dt.date.fromisoformat(start), dt.date.fromisoformat(end) + dt.timedelta(days=1)
    listed = [str(dt.date(m // 12, m % 12 + 1, 1)) for m in range(12 * first.year + first.month - 1, 12 * closes.year + closes.month)]
    if not table_exists(spark, f"{state}/monthly_recovery"):
        known = {n: tables[n].filter(F.col("ingested_at") < F.lit(str(closes)).cast("timestamp_ntz")) for n in ("calls", "payments")}
        backfill.replace_months(spark, state, backfill.month_tables(tables | known, listed, f"{state}/known/{run_id}"), months)
    inside = F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    before = write_and_read(backfill.stored_figures(spark, state, inside, "before"), f"{state}/before/{run_id}")
    backfill.replace_months(spark, state, backfill.month_tables(tables, listed, f"{state}/rebuilt/{run_id}"), months)
    after = backfill.stored_figures(spark, state, inside, "after")
    result = write_and_read(backfill.compared(before, after, months), f"{state}/compared/{run_id}")
    (result.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), F.lit(start).alias("range_start"),
                   F.lit(end).alias("range_end"), F.lit(GOLDEN_VERSION).alias("golden_version"),
                   F.lit(METRIC_VERSION).alias("metric_version"), "table_name", "month", "rows_before", "rows_after")
           .write.mode("append").parquet(f"{state}/runs"))
    return result


def _files(root: str, name: str) -> str:
    """Pattern of exactly the table's path, which a stream can read whether it is a file or a folder."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def payments_stream_golden(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Maintain golden payments from the payments files as a stream; returns the final table."""
    state = state or run_folder(spark, "stream/payments")
    q = gs.payments_stream(spark, _files(root, "payments"), raw(spark, root, "accounts"), state, f"{state}/_checkpoint")
    q.awaitTermination()
    return read_rows(spark, f"{state}/golden").select(
        "payment_id", "account_id", "event_at", "amount", "payment_status", "payment_method",
        "is_valid_recovery")


def calls_stream_golden(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Append calls from a stream into golden calls; returns the final table."""
    state = state or run_folder(spark, "stream/calls")
    q = gs.calls_stream(spark, _files(root, "calls"), raw(spark, root, "accounts"), state, f"{state}/_checkpoint")
    q.awaitTermination()
    return read_rows(spark, f"{state}/golden").select(
        "call_id", "account_id", "event_at", "call_status", "call_id_rows", "borrower_id",
        "event_at_utc")


def status_stream_current(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep each account's current status from the status history stream; returns the table."""
    state = state or run_folder(spark, "stream/status")
    q = gs.status_stream(spark, _files(root, "account_status_history"), state, f"{state}/_checkpoint")
    q.awaitTermination()
    return read_rows(spark, f"{state}/golden").select("account_id", "status", "event_at",
                                                           "recorded_at")


def store_golden_outputs(borrowers: DataFrame, accounts: DataFrame, agents: DataFrame, calls: DataFrame,
                         payments: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Build and store five golden tables from raw tables in source order, then three audit
    tables that read the stored ones.

    ``store`` writes a named output and returns the written table.
    """
    raws = {"borrowers": borrowers, "accounts": accounts, "agents": agents, "calls": calls, "payments": payments}
    gold = {
        "borrowers": g.golden_borrowers(borrowers),
        "accounts": g.golden_accounts(accounts),
        "agents": g.golden_agents(agents),
        "calls": g.golden_calls(calls, accounts),
        "payments": g.golden_payments(payments, accounts),
    }
    gold = {n: store(f"golden_{n}", df) for n, df in gold.items()}
    audit = store("data_quality_audit", g.data_quality_audit(raws, gold))
    return {f"golden_{n}": df for n, df in gold.items()} | {
        "data_quality_audit": audit,
        "cleaning_impact": store("cleaning_impact", g.cleaning_impact(audit, payments, gold["payments"])),
        "data_quality_exclusions": store("data_quality_exclusions", g.data_quality_exclusions(raws, gold["calls"])),
    }


def _manifest(outputs: dict[str, DataFrame], columns: Callable[[str], list[Column]]) -> DataFrame:
    """One row per stored output: the ``columns`` of its name, and its rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(*columns(name), "rows") for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, parts)


def golden_build(spark: SparkSession, root: str, folder: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read five raw sources, build five golden and three audit tables, write all eight.

    Returns the manifest (output, path, format, rows).
    """
    folder = folder or run_folder(spark, "golden_build")
    outputs = store_golden_outputs(*(ordered(spark, root, n) for n in g.AUDIT_DATASETS),
                                   lambda name, df: write_and_read(df, f"{folder}/{name}", fmt))
    return _manifest(outputs, lambda name: [F.lit(name).alias("output"), F.lit(f"{folder}/{name}").alias("path"),
                                            F.lit(fmt).alias("format")])


def golden_payments_from_csv(spark: SparkSession, extracts: str, folder: str | None = None) -> DataFrame:
    """The golden build on a folder of CSV extracts, one subfolder per raw table, written as CSV.

    Returns the written golden payments.
    """
    folder = folder or run_folder(spark, "golden_csv")
    raws = [read_csv_table(spark, f"{extracts}/{n}", n, order=SOURCE_ROW) for n in g.AUDIT_DATASETS]
    return store_golden_outputs(*raws, lambda name, df: write_and_read(df, f"{folder}/{name}", "csv"))["golden_payments"]


def publish_golden_layer(spark: SparkSession, root: str, database: str = "golden",
                         folder: str | None = None) -> DataFrame:
    """Publish the eight golden outputs as catalog tables of ``database``.

    Each table is written to a new version folder and then switched over in the catalog, so
    readers see the old or the new version of a table, never a partial one.
    """
    folder = folder or run_folder(spark, "golden_layer")

    def store(name: str, df: DataFrame) -> DataFrame:
        publish_table(spark, database, name, df, f"{folder}/{name}")
        return spark.table(f"`{database}`.`{name}`")

    outputs = store_golden_outputs(*(ordered(spark, root, n) for n in g.AUDIT_DATASETS), store)
    return _manifest(outputs, lambda name: [F.lit(f"{database}.{name}").alias("table"),
                                            F.lit(f"{folder}/{name}").alias("location")])


def promise_due_alerts(spark: SparkSession, root: str, as_of: str = LATE_AS_OF, state: str | None = None) -> DataFrame:
    """Receive promises and payments as streams and raise an alert for each promise broken by ``as_of``."""
    state = state or run_folder(spark, "promise_alerts")
    for name in ("promises_to_pay", "payments"):
        pa.receive(spark, _files(root, name), name, state)
    pa.raise_alerts(spark, state, raw(spark, root, "accounts"), as_of)
    return pa.alerts(spark, state)
