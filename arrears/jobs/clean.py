"""Clean layer jobs (SQL-style rule set) and their reconciliation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.common import ordered, raw
from arrears.plans import clean as c
from arrears.session import run_folder
from arrears.sources.sinks import publish_table, write_and_read, write_outputs
from arrears.sources.staging import staging_load


def _staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "borrowers": ordered(spark, root, "borrowers"),
        "accounts": raw(spark, root, "accounts"),
        "agents": ordered(spark, root, "agents"),
        "calls": raw(spark, root, "calls"),
        "payments": ordered(spark, root, "payments"),
    }


def _clean(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return c.clean_layer(_staging(spark, root))


def clean_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Latest borrower snapshot per id, written as clean.borrowers."""
    return write_and_read(c.clean_borrowers(ordered(spark, root, "borrowers")),
                          run_folder(spark, "clean/borrowers"))


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with missing and unresolved borrower flags, written after clean.borrowers."""
    borrowers = clean_borrowers(spark, root)
    return write_and_read(c.clean_accounts(raw(spark, root, "accounts"), borrowers),
                          run_folder(spark, "clean/accounts"))


def clean_agents(spark: SparkSession, root: str) -> DataFrame:
    """Latest agent snapshot per id, written as clean.agents."""
    return write_and_read(c.clean_agents(ordered(spark, root, "agents")),
                          run_folder(spark, "clean/agents"))


def clean_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls without whole-row repeats, written as clean.calls."""
    return write_and_read(c.clean_calls(raw(spark, root, "calls")), run_folder(spark, "clean/calls"))


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Most complete payment version per id, written as clean.payments."""
    return write_and_read(c.clean_payments(ordered(spark, root, "payments")),
                          run_folder(spark, "clean/payments"))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and flagged rows per clean table, written as clean.data_quality_summary."""
    return write_and_read(c.data_quality_summary(_clean(spark, root)),
                          run_folder(spark, "clean/data_quality_summary"))


def row_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each golden entity of the SQL layer."""
    return c.row_count_summary(_clean(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw staging against golden payments: rows and successful recovery."""
    return c.payment_reconciliation(raw(spark, root, "payments"),
                                    c.clean_payments(ordered(spark, root, "payments")))


def account_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose borrower link is missing or unresolved."""
    clean = _clean(spark, root)
    return c.account_quality_summary(clean["accounts"])


def clean_layer_build(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Whole SQL-style job: stage, clean, publish golden copies and the four summary tables.

    The clean tables are written once and every summary reads the written tables. When
    ``database`` is given, the golden copies are also published to the catalog.
    Returns the manifest of written outputs.
    """
    folder = run_folder(spark, "clean_layer")
    staging = {n: write_and_read(staging_load(spark, root, n), f"{folder}/staging/{n}")
               for n in ("borrowers", "accounts", "agents", "calls", "payments")}
    clean = c.clean_layer(staging)
    stored = {}
    for name in c.CLEAN_TABLES:
        stored[name] = write_and_read(clean[name], f"{folder}/clean/{name}")
        if name == "borrowers":
            # Accounts are checked against the stored clean borrowers.
            clean["accounts"] = c.clean_accounts(staging["accounts"], stored["borrowers"])
    if database:
        for name, df in stored.items():
            publish_table(spark, database, name, df, f"{folder}/golden/{name}")
    outputs = {f"golden_{n}": df for n, df in stored.items()}
    outputs.update({
        "data_quality_summary": c.data_quality_summary(stored),
        "row_count_summary": c.row_count_summary(stored),
        "payment_reconciliation": c.payment_reconciliation(staging["payments"], stored["payments"]),
        "account_quality_summary": c.account_quality_summary(stored["accounts"]),
    })
    return write_outputs(outputs, f"{folder}/golden")
