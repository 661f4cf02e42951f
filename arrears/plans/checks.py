"""Row-level quality checks and small operational summaries.

Keys, links, duplicate references, time normalisation, session hours and promise outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import (
    crore,
    hours_between,
    is_valid_recovery,
    lenient_timestamp,
    month_start,
    pct,
    to_utc_strict,
)
from arrears.operators.dedup import distinct_value_counts, exact_duplicate_survivors, flag_exact_duplicates
from arrears.operators.links import activity_reach, broken_link_counts
from arrears.plans.golden import BORROWER_COLS, BORROWER_PROFILE, CALL_COLS, PAYMENT_COLS
from arrears.sources.tables import SOURCE_ROW

# Promise-to-pay outcomes, compared exactly.
PTP_STATUSES = ("KEPT", "BROKEN", "OPEN", "CANCELLED")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicate_flags(calls: DataFrame) -> DataFrame:
    """Per raw call row: its source position and whether it repeats an earlier whole row."""
    return flag_exact_duplicates(calls, CALL_COLS).select("call_id", SOURCE_ROW,
                                                          "exact_duplicate_flag")


def attribute_conflicts(borrowers: DataFrame) -> DataFrame:
    """Per borrower: distinct non-null values of each profile attribute, and a conflict flag."""
    deduped = borrowers.select(*BORROWER_COLS).distinct()
    counts = distinct_value_counts(deduped, "borrower_id",
                                   {f"n_{c}": c for c in BORROWER_PROFILE})
    any_conflict = F.greatest(*[F.col(f"n_{c}") for c in BORROWER_PROFILE]) > 1
    return counts.withColumn("conflict_flag", any_conflict.cast("int"))


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-null keys found on more than one raw row, per table."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
                       .agg(F.count(F.lit(1)).alias("row_count"))
                       .filter(F.col("row_count") > 1)
                       .select(F.lit(name).alias("table_name"), "key_value", "row_count"))
    return _union(parts)


def payment_reference_collisions(payments: DataFrame) -> DataFrame:
    """References on more than one deduplicated payment row and more than one account."""
    deduped = payments.select(*PAYMENT_COLS).distinct()
    return (deduped.filter(F.col("payment_reference").isNotNull())
                   .groupBy("payment_reference")
                   .agg(F.count(F.lit(1)).alias("reference_row_count"),
                        F.count_distinct("account_id").alias("reference_account_count"),
                        F.sum("amount").cast("decimal(28,2)").alias("reference_amount"))
                   .filter((F.col("reference_row_count") > 1)
                           & (F.col("reference_account_count") > 1)))


def referential_integrity(accounts: DataFrame, borrowers: DataFrame, payments: DataFrame,
                          calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Missing and unresolved links for the four entity relationships."""
    return _union([
        broken_link_counts(accounts, borrowers, "borrower_id", "borrower_id", "account_borrower"),
        broken_link_counts(payments, accounts, "account_id", "account_id", "payment_account"),
        broken_link_counts(calls, accounts, "account_id", "account_id", "call_account"),
        broken_link_counts(calls, agents, "agent_id", "agent_id", "call_agent"),
    ])


def reach_coverage(accounts: DataFrame, calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Population accounts ever and never called, ever and never attempted."""
    called = activity_reach(accounts, calls, "account_id", "called")
    reached = called.join(activity_reach(accounts, attempts, "account_id", "attempted"), "account_id")
    return reached.agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if("called").alias("ever_called"), F.count_if(~F.col("called")).alias("never_called"),
        F.count_if("attempted").alias("ever_attempted"),
        F.count_if(~F.col("attempted")).alias("never_attempted"))


def utc_normalization(calls: DataFrame) -> DataFrame:
    """Each call's wall time converted to UTC with its own zone, strictly."""
    return calls.select("call_id", "event_at", "timezone",
                        to_utc_strict("event_at", "timezone").alias("event_at_utc"))


def call_local_time_parts(calls: DataFrame) -> DataFrame:
    """Local and UTC call times side by side, with local hour and local and UTC dates."""
    return utc_normalization(calls).select(
        "call_id", "event_at", "timezone", "event_at_utc",
        F.hour("event_at").alias("local_hour"), F.to_date("event_at").alias("local_date"),
        F.to_date("event_at_utc").alias("utc_date"))


def agent_session_hours(sessions: DataFrame) -> DataFrame:
    """Leniently parsed session ends and the session length in hours."""
    parsed = sessions.select("session_id", "agent_id",
                             lenient_timestamp("login_at").alias("login_ts"),
                             lenient_timestamp("logout_at").alias("logout_ts"))
    hours = hours_between("login_ts", "logout_ts")
    return parsed.withColumn("session_hours", hours) \
                 .withColumn("is_valid", F.coalesce(F.col("session_hours") > 0, F.lit(False)))


def session_summary(session_hours: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total, valid and invalid sessions; mean, median and maximum valid hours (2 decimals).

    ``by`` optionally groups the summary (for example by agent).
    """
    valid_h = F.when(F.col("is_valid"), F.col("session_hours"))
    return session_hours.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if("is_valid").alias("valid_sessions"),
        F.count_if(~F.col("is_valid")).alias("invalid_sessions"),
        F.round(F.avg(valid_h), 2).alias("mean_hours"),
        F.round(F.median(valid_h), 2).alias("median_hours"),
        F.round(F.max(valid_h), 2).alias("max_hours"))


def ptp_kept_rate(promises: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Promise outcomes per created month (and ``by`` columns, such as channel or agent);
    open and cancelled promises are not failures."""
    deduped = promises.distinct()
    counts = [F.count_if(F.col("status") == s).alias(s.lower()) for s in PTP_STATUSES]
    return (deduped.groupBy(*(by or []), month_start("created_at").alias("created_month"))
                   .agg(F.count(F.lit(1)).alias("promises"), *counts)
                   .withColumn("kept_rate_pct", pct("kept", F.col("kept") + F.col("broken"))))


def ptp_maturity(promises: DataFrame, as_of: str) -> DataFrame:
    """Promises per status split by whether the promised date has passed at ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return (promises.distinct().groupBy("status")
                    .agg(F.count(F.lit(1)).alias("promises"),
                         F.count_if(F.col("promised_at") <= cutoff).alias("matured"),
                         F.count_if(F.col("promised_at") > cutoff).alias("not_matured"),
                         F.count_if(F.col("promised_at").isNull()).alias("no_date")))


def account_current_status(history: DataFrame, as_of: str) -> DataFrame:
    """Each account's status as known at ``as_of``: latest event, then latest recording,
    then the alphabetically first status. Recordings after ``as_of`` are ignored."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    known = history.filter((F.col("recorded_at") <= cutoff) & F.col("event_at").isNotNull()
                           & F.col("status").isNotNull() & F.col("account_id").isNotNull())
    w = Window.partitionBy("account_id").orderBy(F.col("event_at").desc(),
                                                 F.col("recorded_at").desc(), F.col("status").asc())
    return (known.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1")
                 .select("account_id", "status", "event_at", "recorded_at"))


def exact_dedup_impact(payments: DataFrame) -> DataFrame:
    """How much exact duplicate payments alone overstate recovery (in crore)."""
    survivors = exact_duplicate_survivors(payments.withColumn(SOURCE_ROW, F.lit(0)),
                                          PAYMENT_COLS, copies="__copies")
    valid_amt = F.when(is_valid_recovery() == 1, F.col("amount"))
    zero = F.lit(0).cast("decimal(28,2)")
    return survivors.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("payment_id").alias("distinct_payment_ids"),
        F.coalesce(F.sum("__copies") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("exact_duplicate_rows"),
        crore(F.coalesce(F.sum(valid_amt * F.col("__copies")), zero)).alias("raw_recovery_cr"),
        crore(F.coalesce(F.sum(valid_amt), zero)).alias("dedup_recovery_cr"))
