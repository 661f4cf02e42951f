"""Feature store and pilot evaluation jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import ratio
from arrears.jobs.common import ordered, raw, valid_payments
from arrears.jobs.metrics import latest_touch_attribution
from arrears.operators.ranking import numbered, quantile_groups
from arrears.plans import checks as k
from arrears.plans import clean as c
from arrears.plans import experiments as x
from arrears.plans import features as f
from arrears.plans import golden as g
from arrears.plans import intervals as iv
from arrears.plans import metrics as m
from arrears.plans import propensity as pr
from arrears.plans import survival
from arrears.plans import targeting as t
from arrears.session import run_folder
from arrears.sources.sinks import write_and_read

# Default as-of time of the feature jobs (just after the event span).
DEFAULT_AS_OF = "2026-09-01 00:00:00"
PROPENSITY_AS_OF = "2026-08-01 00:00:00"
TARGET_DATE = "2026-08-01"
# Pilot design: cutoff, pre and post periods (month starts, end exclusive).
PILOT_CUTOFF = "2026-03-01 00:00:00"
PRE_PERIOD = ("2026-01-01", "2026-03-01")
POST_PERIOD = ("2026-03-01", "2026-09-01")
BALANCE_COVARIATES = ["dpd", "outstanding_amount", "call_count", "successful_amount"]
# Coarsening bands for matching: DPD buckets (days) and outstanding buckets (rupees).
DPD_EDGES = [1, 31, 61, 91, 181]
OUTSTANDING_EDGES = [25_000.0, 50_000.0, 100_000.0, 250_000.0, 500_000.0]


def _spine(spark: SparkSession, root: str) -> DataFrame:
    return f.portfolio_features(ordered(spark, root, "accounts"))


def portfolio_features(spark: SparkSession, root: str) -> DataFrame:
    """Account spine with risk, loan type, DPD, amounts and status."""
    return _spine(spark, root)


def collection_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-account call and attempt activity before ``as_of``."""
    return f.collection_features(_spine(spark, root), c.clean_calls(raw(spark, root, "calls")),
                                 raw(spark, root, "call_attempts"), as_of)


def digital_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-account SMS and WhatsApp engagement before ``as_of``."""
    return f.digital_features(_spine(spark, root), raw(spark, root, "message_events"), as_of)


def ptp_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-account promise-to-pay history before ``as_of``."""
    return f.ptp_features(_spine(spark, root), raw(spark, root, "promises_to_pay"),
                          raw(spark, root, "call_attempts"), as_of)


def payment_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-account successful payments before ``as_of``."""
    return f.payment_features(latest_touch_attribution(spark, root, 30), as_of)


def agent_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-agent tenure, hours, calls, answers and associated recovery before ``as_of``."""
    return f.agent_features(g.golden_agents(ordered(spark, root, "agents")),
                            k.agent_session_hours(raw(spark, root, "agent_sessions")),
                            c.clean_calls(raw(spark, root, "calls")),
                            latest_touch_attribution(spark, root, 30), as_of)


def feature_table(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    read = {n: ordered if n in ("accounts", "calls", "payments") else raw for n in f.FEATURE_SOURCES}
    return f.feature_table({n: reader(spark, root, n) for n, reader in read.items()}, as_of)


def account_feature_table(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          folder: str | None = None) -> DataFrame:
    """Feature table at ``as_of``, written partitioned by the as-of date; returns that partition."""
    folder = folder or run_folder(spark, "account_features")
    df = feature_table(spark, root, as_of).withColumn("as_of_date", F.to_date(F.lit(as_of)))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("as_of_date").parquet(folder))
    stored = spark.read.parquet(folder)
    return stored.filter(F.col("as_of_date") == F.to_date(F.lit(as_of))).select(*f.FEATURE_TABLE_COLS)


def _arms(spark: SparkSession, root: str) -> DataFrame:
    return x.pilot_arms(raw(spark, root, "daily_targeting"))


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Pre-pilot balance of treatment and control as standardised mean differences."""
    return x.covariate_balance(feature_table(spark, root, PILOT_CUTOFF), _arms(spark, root),
                               BALANCE_COVARIATES)


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return x.account_period_outcomes(_arms(spark, root), valid_payments(spark, root),
                                     PRE_PERIOD, POST_PERIOD)


def difference_in_differences(spark: SparkSession, root: str) -> DataFrame:
    """Treatment minus control change in monthly recovery per account, before to after."""
    return x.difference_in_differences(_outcomes(spark, root))


def matched_controls(spark: SparkSession, root: str) -> DataFrame:
    """Coarsened exact matching of the pilot arms with control weights."""
    return x.matched_controls(_spine(spark, root), _arms(spark, root), DPD_EDGES, OUTSTANDING_EDGES)


def pilot_evaluation(spark: SparkSession, root: str, max_abs_smd: float = 0.1,
                     max_trend_gap_share: float = 0.1) -> DataFrame:
    """Decision table: balance, matching coverage, DID, matched DID and pre-trend checks."""
    arms = _arms(spark, root)
    outcomes = _outcomes(spark, root)
    matches = x.matched_controls(_spine(spark, root), arms, DPD_EDGES, OUTSTANDING_EDGES)
    balance = x.covariate_balance(feature_table(spark, root, PILOT_CUTOFF), arms, BALANCE_COVARIATES)
    trend = x.pre_trend(valid_payments(spark, root), arms, ["2026-01-01", "2026-02-01"])
    return x.pilot_decision(balance, x.difference_in_differences(outcomes), matches,
                            x.weighted_did(outcomes, matches), trend, max_abs_smd,
                            max_trend_gap_share)


def pilot_assignment(spark: SparkSession, root: str, seed: int = 1, folder: str | None = None) -> DataFrame:
    """Arms of a new targeting pilot; stored by seed, with a report of how balanced they are."""
    folder = folder or run_folder(spark, "pilot_assignment")
    spine, valid = _spine(spark, root), write_and_read(valid_payments(spark, root), f"{folder}/payments")
    drawn = x.pilot_assignment(spine, raw(spark, root, "accounts"), valid, seed)
    stored = write_and_read(drawn, f"{folder}/arms/seed={seed}")
    calls = c.clean_calls(raw(spark, root, "calls")).groupBy("account_id").agg(F.count(F.lit(1)).alias("calls"))
    recovered = valid.groupBy("account_id").agg(F.sum("amount").alias("recovery"))
    known = (spine.select("account_id", "dpd", "outstanding_amount").join(calls, "account_id", "left")
                  .join(recovered, "account_id", "left").fillna(0, ["calls", "recovery"]))
    x.covariate_balance(known, stored, ["dpd", "outstanding_amount", "calls", "recovery"]).write.parquet(f"{folder}/balance/seed={seed}")
    return stored


def payment_propensity(spark: SparkSession, root: str, as_of: str = PROPENSITY_AS_OF, folder: str | None = None) -> DataFrame:
    """Chance of each account to pay within 30 days from ``as_of``, and whether it did.

    Writes a report of how well earlier scores matched a period that they were not learned from.
    """
    folder = folder or run_folder(spark, "payment_propensity")
    now = F.lit(as_of).cast("timestamp_ntz")
    known = lambda name, ts, read: read(spark, root, name).filter(F.col(ts) < now)
    accounts = ordered(spark, root, "accounts")
    opened = accounts.filter("account_id IS NOT NULL").groupBy("account_id").agg(F.min("opened_at").alias("opened_at"))
    paid = g.golden_payments(known("payments", "event_at", ordered), accounts).filter("is_valid_recovery = 1")
    described = write_and_read(pr.described_accounts(
        _spine(spark, root).join(opened, "account_id"), paid, c.clean_calls(known("calls", "event_at", raw)),
        known("promises_to_pay", "created_at", raw).distinct(), as_of), f"{folder}/described")
    counts = pr.code_counts(described)
    spark.createDataFrame(pr.tested(counts), "tenth int, accounts long, mean_score double, share_paid double") \
         .write.parquet(f"{folder}/tested")
    scored = described.filter("back = 0").select("account_id", pr.chance(pr.fit_weights(counts)).alias("score"))
    scored = quantile_groups(write_and_read(scored, f"{folder}/scores"), "score", "account_id", 10, "decile")
    after = (F.col("event_at") >= now) & (F.col("event_at") < now + F.make_dt_interval(F.lit(pr.PERIOD)))
    payers = valid_payments(spark, root).filter(after).select("account_id", F.lit(1).alias("paid")).distinct()
    return (scored.join(payers, "account_id", "left")
                  .select("account_id", "score", "decile", F.coalesce("paid", F.lit(0)).alias("paid_next_30d")))


def daily_targeting_plan(spark: SparkSession, root: str, target_date: str = TARGET_DATE, folder: str | None = None) -> DataFrame:
    """Accounts to contact on ``target_date``, those expected to pay most within 30 days first.

    Nothing dated or received on that day or later is used. The plan is stored by target date, with a
    report of how well earlier estimates matched a period that they were not learned from.
    """
    folder, day = folder or run_folder(spark, "targeting_plan"), f"target_date={target_date}"
    now = F.lit(target_date).cast("date").cast("timestamp_ntz")
    received = lambda name, read: read(spark, root, name).filter((F.col("event_at") < now) & (F.col("ingested_at") < now))
    accounts = ordered(spark, root, "accounts")
    # Accounts on the plan are described even if their opening is dated later.
    opened = accounts.filter("account_id IS NOT NULL").groupBy("account_id").agg(
        F.least(F.min("opened_at"), now - F.expr("INTERVAL 1 SECOND")).alias("opened_at"))
    paid = write_and_read(g.golden_payments(received("payments", ordered), accounts).filter("is_valid_recovery = 1"),
                          f"{folder}/payments/{day}")
    promises = raw(spark, root, "promises_to_pay").filter(F.col("created_at") < now).distinct()
    described = write_and_read(t.with_amounts(pr.described_accounts(
        _spine(spark, root).join(opened, "account_id"), paid, c.clean_calls(received("calls", raw)), promises,
        f"{target_date} 00:00:00"), paid, target_date), f"{folder}/described/{day}")
    counts = pr.code_counts(described)
    write_and_read(t.tested_estimates(described, counts), f"{folder}/tested/{day}")
    estimate = t.expected_recovery(pr.fit_weights(counts), t.payer_amounts(described))
    open_ones = t.workable_accounts(raw(spark, root, "accounts_eligibility"), raw(spark, root, "account_status_history"), target_date)
    plan = (described.filter("back = 0").select("account_id", estimate.alias("expected_recovery")).join(open_ones, "account_id")
                     .join(t.calls_left(raw(spark, root, "calls"), target_date), "account_id", "left")
                     .fillna(t.CALLS_A_WEEK, ["calls_left"]).filter("calls_left > 0"))
    ranked = numbered(plan, [F.desc("expected_recovery"), F.asc("account_id")], "priority", f"{folder}/ranges/{day}")
    return write_and_read(ranked.select("account_id", "calls_left", "expected_recovery", F.col("priority").cast("int").alias("priority")),
                          f"{folder}/plan/{day}")


def time_to_payment_curves(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of placed accounts still unpaid after each day, per risk segment."""
    return survival.time_to_payment_curves(raw(spark, root, "accounts_eligibility"), _spine(spark, root),
                                           valid_payments(spark, root), as_of)


def kpi_intervals(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Main monthly KPIs and the pilot's effect, each with a 95% interval from redrawn accounts."""
    folder = run_folder(spark, "kpi_intervals")
    accounts, attempts = raw(spark, root, "accounts"), raw(spark, root, "call_attempts")
    calls, promises = c.clean_calls(raw(spark, root, "calls")), raw(spark, root, "promises_to_pay").distinct()
    valid = write_and_read(valid_payments(spark, root), f"{folder}/payments")
    outcomes = x.account_period_outcomes(_arms(spark, root), valid, PRE_PERIOD, POST_PERIOD)
    value = lambda df, kpi, month, v: df.select(F.lit(kpi).alias("kpi"), month.alias("month"), v.alias("value"))
    funnel, month = m.collection_funnel(calls, attempts, promises), F.col("month")
    values = [value(m.recovery_per_eligible(valid, accounts), "recovery_per_eligible", month, F.col("recovery_per_eligible")),
              value(funnel, "contact_rate", month, F.col("contact_rate")), value(funnel, "ptp_rate", month, F.col("ptp_rate")),
              value(k.ptp_kept_rate(promises), "ptp_kept_rate", F.col("created_month"), ratio("kept", F.col("kept") + F.col("broken"))),
              value(x.difference_in_differences(outcomes).filter("arm = 'DID'"), "pilot_effect", F.lit(None).cast("date"), F.col("change"))]
    parts = iv.kpi_parts(valid, accounts, calls, attempts, promises, outcomes)
    sums = write_and_read(iv.replicate_sums(parts, seed), f"{folder}/replicates")
    return iv.kpi_intervals(reduce(DataFrame.unionByName, values), sums)
