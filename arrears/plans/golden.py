"""Golden layer: one canonical, flagged table per entity, plus audit tables.

Rules (the "scripted" rule set):

* borrowers: drop exact copies (first in source order survives), flag ids whose profile
  attributes disagree, keep the latest snapshot (a null ``updated_at`` counts as latest,
  ties to the later source row);
* accounts: keep every row, flag a null borrower;
* agents: no exact dedup; conflict flag, shared employee-code flag, latest snapshot;
* calls: drop exact copies, attach per-call-id statistics, resolve the borrower from the
  account master, convert wall time to UTC strictly; call ids that repeat all stay;
* payments: drop exact copies, id statistics, borrower resolution, payment-reference
  collisions, validity flag, then the most complete version per payment id.

Inputs must carry ``source_row_number`` (see ``arrears.sources.tables.with_source_order``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import completeness_score, is_valid_recovery, to_utc_strict
from arrears.operators.dealing import deal
from arrears.operators.dedup import (
    conflict_flags,
    distinct_value_counts,
    exact_duplicate_survivors,
    later_exact_copies,
    latest_snapshot,
    most_complete_record,
    non_unique_value_flag,
    reference_collisions,
)
from arrears.operators.links import master_borrower, resolve_borrower
from arrears.sources.tables import SOURCE_ROW

BORROWER_COLS = ["borrower_id", "name", "phone", "email", "city", "created_at",
                 "updated_at", "state"]
BORROWER_PROFILE = ["name", "phone", "email", "city", "state"]
ACCOUNT_COLS = ["account_id", "borrower_id", "loan_type", "principal_amount",
                "outstanding_amount", "dpd", "risk_segment", "status", "opened_at",
                "timezone", "schema_version"]
AGENT_COLS = ["agent_id", "employee_code", "agent_name", "vendor_id", "team", "status",
              "joined_at", "updated_at"]
AGENT_PROFILE = ["employee_code", "agent_name", "vendor_id", "team", "status", "joined_at"]
CALL_COLS = ["call_id", "account_id", "borrower_id", "event_at", "agent_id", "campaign_id",
             "direction", "vendor_id", "call_status", "duration_sec", "timezone",
             "ingested_at"]
PAYMENT_COLS = ["payment_id", "account_id", "borrower_id", "event_at", "payment_reference",
                "amount", "payment_status", "payment_method", "provider_id", "ingested_at"]
# Non-key payment fields whose presence scores a version's completeness.
PAYMENT_SCORED = ["account_id", "borrower_id", "event_at", "payment_reference", "amount",
                  "payment_status", "payment_method", "provider_id"]

BORROWER_RULE = "latest_updated_at_after_exact_dedup"
AGENT_RULE = "latest_updated_at_after_retaining_agent_id"

RESOLUTION_COLS = ["borrower_resolution_rule", "borrower_id", "borrower_id_mismatch_flag",
                   "account_missing_flag", "raw_borrower_id"]

GOLDEN_CALL_COLS = (["call_id", "account_id", "event_at", "agent_id", "campaign_id",
                     "direction", "vendor_id", "call_status", "duration_sec", "timezone",
                     "ingested_at", SOURCE_ROW, "exact_duplicate_flag", "call_id_rows",
                     "call_accounts", "call_times", "call_agents", "call_statuses",
                     "call_id_conflict_flag"] + RESOLUTION_COLS
                    + ["event_timezone_present_flag", "event_at_utc"])
GOLDEN_PAYMENT_COLS = (["payment_id", "account_id", "event_at", "payment_reference", "amount",
                        "payment_status", "payment_method", "provider_id", "ingested_at",
                        SOURCE_ROW, "exact_duplicate_flag", "payment_id_rows",
                        "payment_accounts", "payment_times", "payment_statuses",
                        "payment_id_conflict_flag"] + RESOLUTION_COLS
                       + ["reference_row_count", "reference_account_count",
                          "payment_reference_collision_flag", "is_valid_recovery",
                          "event_at_utc"])


def golden_borrowers(raw: DataFrame) -> DataFrame:
    survivors = exact_duplicate_survivors(raw, BORROWER_COLS)
    # Asking for the position too keeps the columns those of the other branch, which then shares its shuffle.
    flags = conflict_flags(survivors.filter(F.col(SOURCE_ROW).isNotNull()), "borrower_id", BORROWER_PROFILE,
                           "borrower_profile_conflict_flag")
    latest = latest_snapshot(survivors, "borrower_id", "updated_at", nulls_win=True)
    return (latest.join(flags, "borrower_id", "left")
                  .select(*BORROWER_COLS, "borrower_profile_conflict_flag",
                          F.lit(BORROWER_RULE).alias("profile_snapshot_rule")))


def golden_accounts(raw: DataFrame) -> DataFrame:
    return raw.select(*ACCOUNT_COLS,
                      F.col("borrower_id").isNull().cast("int").alias("borrower_link_missing_flag"))


def golden_agents(raw: DataFrame) -> DataFrame:
    flags = conflict_flags(raw, "agent_id", AGENT_PROFILE, "agent_profile_conflict_flag")
    latest = latest_snapshot(raw, "agent_id", "updated_at", nulls_win=True)
    latest = non_unique_value_flag(latest, raw, "employee_code",
                                   "employee_code_not_unique_global_flag")
    return (latest.join(flags, "agent_id", "left")
                  .select(*AGENT_COLS, "agent_profile_conflict_flag",
                          "employee_code_not_unique_global_flag",
                          F.lit(AGENT_RULE).alias("profile_snapshot_rule")))


def golden_calls(raw: DataFrame, accounts: DataFrame, rows: int | None = None) -> DataFrame:
    """``rows`` is the number of raw calls, if known: it sets how many tasks share them."""
    # Dealt by call id once, rows stay where they are for the copies, the counts and their join.
    survivors = exact_duplicate_survivors(deal(raw.filter("call_id IS NOT NULL"), ["call_id"], rows), CALL_COLS)
    without_id = exact_duplicate_survivors(raw.filter("call_id IS NULL"), CALL_COLS)
    stats = distinct_value_counts(
        survivors, "call_id",
        {"call_accounts": "account_id", "call_times": "event_at",
         "call_agents": "agent_id", "call_statuses": "call_status"},
        rows="call_id_rows", row_col=SOURCE_ROW)
    enriched = (survivors.join(stats, "call_id", "left")
                         .unionByName(without_id, allowMissingColumns=True)
                         .withColumn("call_id_conflict_flag",
                                     F.coalesce((F.col("call_id_rows") > 1).cast("int"), F.lit(0)))
                         .withColumn("exact_duplicate_flag", F.lit(0)))
    resolved = resolve_borrower(enriched, master_borrower(accounts))
    return (resolved
            .withColumn("event_timezone_present_flag", F.col("timezone").isNotNull().cast("int"))
            .withColumn("event_at_utc", to_utc_strict("event_at", "timezone"))
            .select(*GOLDEN_CALL_COLS))


def golden_payments(raw: DataFrame, accounts: DataFrame, rows: int | None = None) -> DataFrame:
    """``rows`` is the number of raw payments, if known: it sets how many tasks share them."""
    survivors = exact_duplicate_survivors(deal(raw, PAYMENT_COLS, rows) if rows else raw, PAYMENT_COLS)
    resolved = resolve_borrower(survivors, master_borrower(accounts))
    id_stats = distinct_value_counts(
        survivors, "payment_id",
        {"payment_accounts": "account_id", "payment_times": "event_at",
         "payment_statuses": "payment_status"},
        rows="payment_id_rows", row_col=SOURCE_ROW)
    best = most_complete_record(resolved, "payment_id", completeness_score(PAYMENT_SCORED),
                                "event_at")
    with_ids = best.join(id_stats, "payment_id", "left")
    out = (reference_collisions(survivors, "payment_reference", "account_id", "reference_row_count",
                                "reference_account_count", "payment_reference_collision_flag",
                                target=with_ids, row_col=SOURCE_ROW)
               .withColumn("payment_id_conflict_flag",
                           F.coalesce((F.col("payment_id_rows") > 1).cast("int"), F.lit(0)))
               .withColumn("is_valid_recovery", is_valid_recovery())
               .withColumn("exact_duplicate_flag", F.lit(0))
               .withColumn("event_at_utc", F.col("event_at")))
    return out.select(*GOLDEN_PAYMENT_COLS)



# ---------------------------------------------------------------- audit tables

AUDIT_DATASETS = ("borrowers", "accounts", "agents", "calls", "payments")
AUDIT_KEYS = {"borrowers": "borrower_id", "accounts": "account_id", "agents": "agent_id",
              "calls": "call_id", "payments": "payment_id"}
AUDIT_DEDUP_COLS = {"borrowers": BORROWER_COLS, "calls": CALL_COLS, "payments": PAYMENT_COLS}
AUDIT_NOTES = {
    "borrowers": "exact duplicates removed; latest snapshot per borrower_id; conflicts flagged",
    "accounts": "all rows kept; missing borrower flagged",
    "agents": "latest snapshot per agent_id; conflicts and shared employee codes flagged",
    "calls": "exact duplicates removed; reused call ids kept and flagged; UTC added",
    "payments": "exact duplicates removed; most complete version per payment_id kept",
}


def _conflicting_ids(dataset: str):
    """Aggregate counting the ids the audit reports as conflicting for ``dataset``."""
    if dataset == "borrowers":
        return F.count_if(F.col("borrower_profile_conflict_flag") == 1)
    if dataset == "agents":
        return F.count_if(F.col("agent_profile_conflict_flag") == 1)
    if dataset == "calls":
        return F.count_distinct(F.when(F.col("call_id_conflict_flag") == 1, F.col("call_id")))
    if dataset == "payments":
        return F.count_if(F.col("payment_id_conflict_flag") == 1)
    return F.lit(0).cast("bigint")


def data_quality_audit(raw: dict[str, DataFrame], golden: dict[str, DataFrame]) -> DataFrame:
    """Per entity: raw against golden rows, exact copies removed, conflicting ids, null keys.

    Raw figures come from one aggregation chain (distinct rows with their copy counts), golden
    figures from one aggregation. Golden calls are the distinct raw calls, so those are not counted
    again. The partial rows are stacked and merged by dataset, so the
    result is five rows without any join, however large the inputs are.
    """
    parts = []
    for name in AUDIT_DATASETS:
        key = AUDIT_KEYS[name]
        r = raw[name]
        if name == "calls":
            raw_part = r.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col(key).isNull()).alias("null_key_rows"))
        elif name in AUDIT_DEDUP_COLS:
            copies = r.groupBy(*AUDIT_DEDUP_COLS[name]).agg(F.count(F.lit(1)).alias("__n"))
            raw_part = copies.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("raw_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0))
                 .cast("bigint").alias("null_key_rows"))
        else:
            raw_part = r.agg(F.count(F.lit(1)).alias("raw_rows"),
                             F.count(F.lit(1)).alias("distinct_rows"),
                             F.count_if(F.col(key).isNull()).alias("null_key_rows"))
        gold_part = golden[name].agg(F.count(F.lit(1)).alias("golden_rows"),
                                     _conflicting_ids(name).cast("bigint")
                                     .alias("conflicting_identifier_rows_flagged"))
        tag = F.lit(name).alias("dataset")
        parts.append(raw_part.select(tag, "*"))
        parts.append(gold_part.select(tag, "*"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    merged = stacked.groupBy("dataset").agg(
        *[F.max(c).alias(c) for c in ("raw_rows", "distinct_rows", "null_key_rows", "golden_rows",
                                      "conflicting_identifier_rows_flagged")])
    return merged.select(
        "dataset", "raw_rows", "golden_rows",
        (F.col("raw_rows") - F.col("golden_rows")).alias("rows_removed"),
        (F.col("raw_rows") - F.coalesce("distinct_rows", "golden_rows")).alias("exact_duplicate_rows_removed"),
        "conflicting_identifier_rows_flagged", "null_key_rows",
        F.create_map([F.lit(x) for kv in AUDIT_NOTES.items() for x in kv])[F.col("dataset")]
         .alias("notes"),
        F.try_divide((F.col("raw_rows") - F.col("golden_rows")).cast("double") * 100.0,
                     F.col("raw_rows").cast("double")).alias("reduction_pct"),
    )


def successful_amount(payments: DataFrame) -> DataFrame:
    """One row: exact sum of valid recovery (0 when none)."""
    return payments.agg(F.coalesce(
        F.sum(F.when(is_valid_recovery() == 1, F.col("amount"))),
        F.lit(0).cast("decimal(28,2)")).alias("amount"))


def cleaning_impact(audit: DataFrame, raw_payments: DataFrame,
                    golden_payments_df: DataFrame) -> DataFrame:
    """Six rows: five row counts and the successful amount, raw against golden, with delta."""
    names = {"borrowers": "raw_borrower_rows", "accounts": "raw_account_rows",
             "agents": "raw_agent_rows", "calls": "raw_call_rows",
             "payments": "raw_payment_rows"}
    metric = F.create_map([F.lit(x) for kv in names.items() for x in kv])[F.col("dataset")]
    counts = audit.select(metric.alias("metric"),
                          F.col("raw_rows").cast("double").alias("raw_value"),
                          F.col("golden_rows").cast("double").alias("golden_value"))
    tag = F.lit("successful_payment_amount").alias("metric")
    stacked = (successful_amount(raw_payments).select(tag, F.col("amount").alias("raw_amount"))
               .unionByName(successful_amount(golden_payments_df)
                            .select(tag, F.col("amount").alias("golden_amount")),
                            allowMissingColumns=True))
    money = stacked.groupBy("metric").agg(F.max("raw_amount").alias("raw_amount"),
                                          F.max("golden_amount").alias("golden_amount")).select(
        "metric", F.col("raw_amount").cast("double").alias("raw_value"),
        F.col("golden_amount").cast("double").alias("golden_value"),
        (F.col("golden_amount") - F.col("raw_amount")).cast("double").alias("delta"))
    return (counts.withColumn("delta", F.col("golden_value") - F.col("raw_value"))
                  .unionByName(money))


def data_quality_exclusions(raw: dict[str, DataFrame], stored_calls: DataFrame | None = None) -> DataFrame:
    """One row per raw row removed as an exact duplicate of borrowers, calls and payments.

    ``stored_calls`` are the golden calls, if stored: they hold the first copy of every call.
    """
    parts = []
    for name in ("borrowers", "calls", "payments"):
        key = AUDIT_KEYS[name]
        parts.append(later_exact_copies(raw[name], AUDIT_DEDUP_COLS[name],
                                        survivors=stored_calls if name == "calls" else None).select(
            F.lit(name).alias("dataset"), F.col(key).alias("record_id"),
            F.lit("EXACT_DUPLICATE").alias("reason_code"), F.lit("REJECT").alias("action"),
            F.concat(F.lit("exact copy of an earlier row; source row "),
                     F.col(SOURCE_ROW).cast("string")).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
