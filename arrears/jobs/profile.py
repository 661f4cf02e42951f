"""Profiling and row-level check jobs over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.functions.columns import to_utc_strict
from arrears.jobs.common import ordered, raw
from arrears.plans import checks as k
from arrears.plans import profile as p
from arrears.session import run_folder
from arrears.sources.sinks import write_and_read
from arrears.sources.staging import staging_load
from arrears.sources.tables import RAW_TABLES

ENTITY_KEYS = {"borrowers": "borrower_id", "accounts": "account_id", "agents": "agent_id",
               "calls": "call_id", "payments": "payment_id"}

# As-of times used when the caller gives none.
END_OF_DATA = "2026-08-31 23:59:59"


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and exact duplicates of every raw source, largest first."""
    return p.table_inventory({n: raw(spark, root, n) for n in RAW_TABLES})


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct and null ids per entity table, with call extras."""
    return p.key_profile({n: (raw(spark, root, n), key) for n, key in ENTITY_KEYS.items()})


def missingness(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every column of every raw source."""
    return p.missingness({n: raw(spark, root, n) for n in RAW_TABLES})


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of the categorical fields behind the mix checks."""
    accounts = raw(spark, root, "accounts")
    return p.value_distribution([
        ("accounts", "risk_segment", accounts, False),
        ("accounts", "loan_type", accounts, False),
        ("calls", "timezone", raw(spark, root, "calls"), True),
        ("account_status_history", "status", raw(spark, root, "account_status_history"), False),
        ("promises_to_pay", "status", raw(spark, root, "promises_to_pay"), False),
    ])


def status_history_profile(spark: SparkSession, root: str) -> DataFrame:
    """How much the account status history moves."""
    return p.status_history_profile(raw(spark, root, "account_status_history"))


def timestamp_profile(spark: SparkSession, root: str) -> DataFrame:
    """Time spans, missing times and status recording lag."""
    return p.timestamp_profile(raw(spark, root, "calls"), raw(spark, root, "payments"),
                               raw(spark, root, "account_status_history"))


def ingestion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-delay quantiles of calls and payments per event month."""
    calls = raw(spark, root, "calls").withColumn("event_at_utc",
                                                  to_utc_strict("event_at", "timezone"))
    return p.ingestion_lag_quantiles(calls, raw(spark, root, "payments"))


def exact_duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per raw call row: source position and exact-repeat flag."""
    return k.exact_duplicate_flags(ordered(spark, root, "calls"))


def attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per profile attribute and borrower."""
    return k.attribute_conflicts(raw(spark, root, "borrowers"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys on more than one raw row, per entity table."""
    return k.duplicate_keys({n: (raw(spark, root, n), key) for n, key in ENTITY_KEYS.items()})


def payment_reference_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Payment references reused across rows and accounts."""
    return k.payment_reference_collisions(raw(spark, root, "payments"))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unresolved links per relationship."""
    return k.referential_integrity(raw(spark, root, "accounts"), raw(spark, root, "borrowers"),
                                   raw(spark, root, "payments"), raw(spark, root, "calls"),
                                   raw(spark, root, "agents"))


def reach_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ever and never called or attempted."""
    return k.reach_coverage(raw(spark, root, "accounts"), raw(spark, root, "calls"),
                            raw(spark, root, "call_attempts"))


def utc_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Strict local-to-UTC conversion of call times."""
    return k.utc_normalization(raw(spark, root, "calls"))


def call_local_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Local and UTC call times with local hour and dates."""
    return k.call_local_time_parts(raw(spark, root, "calls"))


def agent_session_hours(spark: SparkSession, root: str) -> DataFrame:
    """Leniently parsed agent sessions with their length in hours."""
    return k.agent_session_hours(raw(spark, root, "agent_sessions"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Session totals and valid logged hours."""
    return k.session_summary(k.agent_session_hours(raw(spark, root, "agent_sessions")))


def ptp_kept_rate(spark: SparkSession, root: str) -> DataFrame:
    """Promise outcomes and kept rate per created month."""
    return k.ptp_kept_rate(raw(spark, root, "promises_to_pay"))


def ptp_maturity(spark: SparkSession, root: str, as_of: str = END_OF_DATA) -> DataFrame:
    """Promises per status split by maturity at ``as_of``."""
    return k.ptp_maturity(raw(spark, root, "promises_to_pay"), as_of)


def account_current_status(spark: SparkSession, root: str, as_of: str = END_OF_DATA) -> DataFrame:
    """Each account's status as known at ``as_of``."""
    return k.account_current_status(raw(spark, root, "account_status_history"), as_of)


def exact_dedup_impact(spark: SparkSession, root: str) -> DataFrame:
    """Recovery overstatement caused by exact duplicate payments alone."""
    return k.exact_dedup_impact(raw(spark, root, "payments"))


def raw_staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Payments loaded with their declared schema and source order, written as staging."""
    return write_and_read(staging_load(spark, root, "payments"),
                          run_folder(spark, "staging/payments"))
