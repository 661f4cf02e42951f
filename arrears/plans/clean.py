"""Clean layer: the SQL-style rule set (staging -> clean -> golden copies).

It differs from the golden layer on purpose: a null ``updated_at`` loses to any date, the
borrower conflict flag means "more than one source row", payments keep the most complete
version scored on the raw borrower, calls only lose whole-row repeats, and flags are booleans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import completeness_score, is_valid_recovery
from arrears.operators.dedup import latest_snapshot, most_complete_record, repeated_key_flag
from arrears.operators.links import link_flags
from arrears.plans.golden import (
    ACCOUNT_COLS,
    AGENT_COLS,
    BORROWER_COLS,
    CALL_COLS,
    PAYMENT_COLS,
    PAYMENT_SCORED,
)

CLEAN_TABLES = ("borrowers", "accounts", "agents", "calls", "payments")


def clean_borrowers(raw: DataFrame) -> DataFrame:
    flags = repeated_key_flag(raw, "borrower_id", "identity_conflict_flag")
    latest = latest_snapshot(raw, "borrower_id", "updated_at", nulls_win=False)
    return latest.join(flags, "borrower_id", "left").select(*BORROWER_COLS, "identity_conflict_flag")


def clean_accounts(raw: DataFrame, borrowers: DataFrame) -> DataFrame:
    flagged = link_flags(raw, borrowers, "borrower_id", "borrower_id",
                         "borrower_link_missing_flag", "borrower_link_unresolved_flag")
    return flagged.select(*ACCOUNT_COLS, "borrower_link_missing_flag",
                          "borrower_link_unresolved_flag")


def clean_agents(raw: DataFrame) -> DataFrame:
    return latest_snapshot(raw, "agent_id", "updated_at", nulls_win=False).select(*AGENT_COLS)


def clean_calls(raw: DataFrame) -> DataFrame:
    return raw.select(*CALL_COLS).distinct()


def clean_payments(raw: DataFrame) -> DataFrame:
    best = most_complete_record(raw, "payment_id", completeness_score(PAYMENT_SCORED), "event_at")
    return best.select(*PAYMENT_COLS)


def clean_layer(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five clean tables; ``raw`` borrowers, agents and payments carry source order."""
    borrowers = clean_borrowers(raw["borrowers"])
    return {
        "borrowers": borrowers,
        "accounts": clean_accounts(raw["accounts"], borrowers),
        "agents": clean_agents(raw["agents"]),
        "calls": clean_calls(raw["calls"]),
        "payments": clean_payments(raw["payments"]),
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_summary(clean: dict[str, DataFrame]) -> DataFrame:
    """Rows after cleaning and flagged rows per clean table."""
    flagged = {
        "borrowers": F.count_if(F.col("identity_conflict_flag")),
        "accounts": F.count_if(F.col("borrower_link_missing_flag")
                               | F.col("borrower_link_unresolved_flag")),
        "agents": F.lit(0).cast("bigint"),
        "calls": F.count_if(F.col("agent_id").isNull()),
        "payments": F.lit(0).cast("bigint"),
    }
    return _union([clean[t].agg(F.lit(t).alias("table_name"),
                                F.count(F.lit(1)).alias("rows_after_cleaning"),
                                flagged[t].alias("flagged_rows"))
                   for t in CLEAN_TABLES])


def row_count_summary(clean: dict[str, DataFrame]) -> DataFrame:
    """Row count of each golden entity of the SQL layer (golden copies the clean tables)."""
    return _union([clean[t].agg(F.lit(t).alias("entity"), F.count(F.lit(1)).alias("golden_rows"))
                   for t in CLEAN_TABLES])


def payment_reconciliation(raw_payments: DataFrame, golden_payments: DataFrame) -> DataFrame:
    """Rows and exact successful recovery of raw staging against the golden layer."""
    def side(df: DataFrame, label: str) -> DataFrame:
        return df.agg(
            F.lit(label).alias("dataset"),
            F.count(F.lit(1)).alias("payment_rows"),
            F.coalesce(F.sum(F.when(is_valid_recovery() == 1, F.col("amount"))),
                       F.lit(0)).cast("decimal(28,2)").alias("successful_recovery"))
    return side(raw_payments, "Raw staging").unionByName(side(golden_payments, "Golden"))


def account_quality_summary(accounts: DataFrame) -> DataFrame:
    """Total accounts and those whose borrower link is missing or unresolved."""
    return accounts.agg(F.count(F.lit(1)).alias("total_accounts"),
                        F.count_if("borrower_link_missing_flag").alias("missing_borrower_id"),
                        F.count_if("borrower_link_unresolved_flag").alias("unresolved_borrower_id"))
