"""Business metrics: recovery by month, eligibility, funnel, vendor and agent performance.

Each source is aggregated to the output grain before any join, so joins never fan out.
Month-level series are tiny (one row per month); their running and lag windows run over
that small table, never over fact rows. Several-source outputs stack zero-filled partial
aggregates and sum them, which treats null keys (for example a missing vendor) as their own
group without null-safe outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import month_start, ratio

MONEY = "decimal(28,2)"


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)



def fixed_spine(start: str, end: str, step: str, name: str) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                                F.expr(f"INTERVAL 1 {step}"))).alias(name)


def _change_pct(col: str) -> Column:
    prev = F.lag(col).over(Window.orderBy("month"))
    return F.try_divide((F.col(col) - prev).cast("double") * 100.0, prev.cast("double"))


def monthly_recovery(valid_payments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Recovery, payments and paying accounts per month, gaps filled, with month-on-month change.

    ``by`` adds grouping columns (for example a segment); each group gets its own gap-free
    series from its first to its last month.
    """
    by = by or []
    per_month = (valid_payments.groupBy(*by, month_start("event_at").alias("month"))
                               .agg(F.sum("amount").cast(MONEY).alias("recovery"),
                                    F.count(F.lit(1)).alias("payments"),
                                    F.count_distinct("account_id").alias("paying_accounts"))
                               .filter(F.col("month").isNotNull()))
    return monthly_series(per_month, by)


def monthly_series(per_month: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Fill the months missing between a group's first and last one with zeros, and add the change."""
    by = by or []
    bounds = per_month.groupBy(*by).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    spine = bounds.select(*by, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
                          .alias("month"))
    keys = [*by, "month"]
    join_on = [spine[k].eqNullSafe(per_month[k]) for k in keys]
    filled = (spine.join(per_month, join_on, "left")
                   .select(*[spine[k] for k in keys],
                           F.coalesce("recovery", _zero_money()).alias("recovery"),
                           F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                           F.coalesce("paying_accounts", F.lit(0)).cast("bigint")
                            .alias("paying_accounts")))
    w = Window.partitionBy(*by).orderBy("month") if by else Window.orderBy("month")
    prev = F.lag("recovery").over(w)
    return filled.withColumn("recovery_change_pct",
                             F.try_divide((F.col("recovery") - prev).cast("double") * 100.0,
                                          prev.cast("double")))


def account_profile(accounts: DataFrame) -> DataFrame:
    """Per distinct account: first opening time, largest outstanding, first risk segment."""
    return (accounts.filter(F.col("account_id").isNotNull()).groupBy("account_id")
                    .agg(F.min("opened_at").alias("opened_at"),
                         F.max("outstanding_amount").alias("outstanding_amount"),
                         F.min("risk_segment").alias("risk_segment")))


def eligible_by_month(profile: DataFrame, months: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accounts opened on or before each month's end (and their outstanding), per month.

    Accounts are counted by opening month, then accumulated over a month-level table.
    ``by`` adds grouping columns such as the risk segment.
    """
    by = by or []
    opened = (profile.groupBy(*by, month_start("opened_at").alias("month"))
                     .agg(F.count(F.lit(1)).alias("__n"),
                          F.sum("outstanding_amount").alias("__out")))
    spine = months.select("month")
    if by:
        # Every group needs every month. The month list (one array, bounded by the months of
        # the series) is spread over the group rows (one per distinct group) with a window over
        # that small table, then exploded: no join between the two.
        listed = months.agg(F.sort_array(F.collect_set("month")).alias("__months")) \
                       .withColumn("__group", F.lit(False))
        groups = opened.select(*by).distinct().withColumn("__group", F.lit(True))
        combo = groups.unionByName(listed, allowMissingColumns=True)
        spread = combo.withColumn("__months", F.max("__months").over(Window.partitionBy()))
        spine = spread.filter("__group").select(*by, F.explode("__months").alias("month"))
    both = (opened.unionByName(spine.select(*by, "month")
                               .withColumn("__n", F.lit(0).cast("bigint"))
                               .withColumn("__out", F.lit(None).cast("decimal(28,2)")),
                               allowMissingColumns=True))
    w = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0) \
        if by else Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = (both.groupBy(*by, "month").agg(F.sum("__n").alias("__n"), F.sum("__out").alias("__out"))
                   .withColumn("eligible_accounts", F.sum("__n").over(w).cast("bigint"))
                   .withColumn("eligible_outstanding",
                               F.coalesce(F.sum("__out").over(w), _zero_money()).cast(MONEY)))
    return running.join(months.select("month"), "month").select(
        *by, "month", "eligible_accounts", "eligible_outstanding")


def recovery_per_eligible(valid_payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Recovery per eligible account and recovery rate per month, with monthly change."""
    monthly = monthly_recovery(valid_payments)
    elig = eligible_by_month(account_profile(accounts), monthly)
    out = (monthly.select("month", "recovery").join(elig, "month", "left")
                  .withColumn("eligible_accounts", F.coalesce("eligible_accounts", F.lit(0)).cast("bigint"))
                  .withColumn("eligible_outstanding",
                              F.coalesce("eligible_outstanding", _zero_money()).cast(MONEY))
                  .withColumn("recovery_per_eligible", ratio("recovery", "eligible_accounts"))
                  .withColumn("recovery_rate", ratio("recovery", "eligible_outstanding")))
    return out.select("month", "eligible_accounts", "eligible_outstanding", "recovery",
                      "recovery_per_eligible", "recovery_rate",
                      _change_pct("recovery_per_eligible").alias("per_eligible_change_pct"),
                      _change_pct("recovery_rate").alias("rate_change_pct"))


def _stack_sum(parts: list[DataFrame], keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Stack partial aggregates (missing measures as zero) and sum them per key."""
    filled = []
    for p in parts:
        cols = [F.col(k) for k in keys]
        for name in measures:
            cols.append(F.col(name) if name in p.columns else F.lit(0).cast("bigint").alias(name))
        filled.append(p.select(*cols))
    stacked = filled[0]
    for p in filled[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(*keys).agg(*[agg.alias(name) for name, agg in measures.items()])


def collection_funnel(clean_calls: DataFrame, attempts: DataFrame, promises: DataFrame) -> DataFrame:
    """Monthly calls, answers, attempts, promises, contact rate and promise rate."""
    calls = (clean_calls.groupBy(month_start("event_at").alias("month"))
                        .agg(F.count(F.lit(1)).alias("calls"),
                             F.count_if(F.col("call_status") == "ANSWERED").alias("answered_calls")))
    att = (attempts.groupBy(month_start("attempted_at").alias("month"))
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.count_distinct("account_id").alias("accounts_attempted")))
    ptp = (promises.distinct().groupBy(month_start("created_at").alias("month"))
                   .agg(F.count(F.lit(1)).alias("promises"),
                        F.count_distinct("account_id").alias("accounts_with_ptp")))
    names = ["calls", "answered_calls", "attempts", "accounts_attempted", "promises",
             "accounts_with_ptp"]
    out = _stack_sum([calls, att, ptp], ["month"],
                     {n: F.sum(n).cast("bigint") for n in names})
    return (out.withColumn("contact_rate", ratio("answered_calls", "calls"))
               .withColumn("ptp_rate", ratio("accounts_with_ptp", "accounts_attempted"))
               .select("month", *names, "contact_rate", "ptp_rate"))


def vendor_campaign_kpis(clean_calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Calls, answer rate, talk time and attempts per vendor, campaign and month."""
    keys = ["vendor_id", "campaign_id", "month"]
    answered = F.col("call_status") == "ANSWERED"
    calls = (clean_calls.groupBy("vendor_id", "campaign_id", month_start("event_at").alias("month"))
                        .agg(F.count(F.lit(1)).alias("calls"),
                             F.count_if(answered).alias("answered_calls"),
                             F.coalesce(F.sum(F.when(answered & (F.col("duration_sec") > 0),
                                                     F.col("duration_sec"))), F.lit(0))
                              .cast("bigint").alias("talk_seconds")))
    att = (attempts.groupBy("vendor_id", "campaign_id", month_start("attempted_at").alias("month"))
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.count_if(F.col("dialer_result") == "CONNECTED").alias("connected_attempts")))
    names = ["calls", "answered_calls", "talk_seconds", "attempts", "connected_attempts"]
    out = _stack_sum([calls, att], keys, {n: F.sum(n).cast("bigint") for n in names})
    return out.select(*keys, "calls", "answered_calls",
                      ratio("answered_calls", "calls").alias("answer_rate"),
                      "talk_seconds", "attempts", "connected_attempts")


def recovery_per_agent_hour(attributed: DataFrame, session_hours: DataFrame) -> DataFrame:
    """Associated recovery per agent and month divided by logged session hours."""
    rec = (attributed.filter(F.col("agent_id").isNotNull())
                     .groupBy("agent_id", month_start("pay_at").alias("month"))
                     .agg(F.sum("amount").cast(MONEY).alias("associated_recovery")))
    hrs = (session_hours.filter(F.col("is_valid") & F.col("agent_id").isNotNull())
                        .groupBy("agent_id", month_start("login_ts").alias("month"))
                        .agg(F.sum("session_hours").alias("logged_hours")))
    stacked = (rec.withColumn("logged_hours", F.lit(0.0))
                  .unionByName(hrs.withColumn("associated_recovery", _zero_money())))
    out = stacked.groupBy("agent_id", "month").agg(
        F.sum("associated_recovery").cast(MONEY).alias("associated_recovery"),
        F.sum("logged_hours").alias("logged_hours"))
    return out.withColumn("recovery_per_hour", ratio("associated_recovery", "logged_hours"))


def cost_per_recovered(attempts: DataFrame, clean_calls: DataFrame, attributed: DataFrame,
                       cost_per_attempt: float, cost_per_talk_minute: float) -> DataFrame:
    """Collection cost per rupee recovered, by month and vendor.

    Cost = attempts x ``cost_per_attempt`` + answered talk minutes x ``cost_per_talk_minute``
    (rates supplied by the caller). Recovery is the latest-touch recovery associated with the
    vendor's calls in the payment month.
    """
    att = (attempts.groupBy(month_start("attempted_at").alias("month"), "vendor_id")
                   .agg(F.count(F.lit(1)).alias("attempts")))
    talk = (clean_calls.filter((F.col("call_status") == "ANSWERED") & (F.col("duration_sec") > 0))
                       .groupBy(month_start("event_at").alias("month"), "vendor_id")
                       .agg((F.sum("duration_sec") / 60.0).alias("talk_minutes")))
    rec = (attributed.filter(F.col("channel") == "CALL")
                     .groupBy(month_start("pay_at").alias("month"), "vendor_id")
                     .agg(F.sum("amount").cast(MONEY).alias("associated_recovery")))
    out = _stack_sum(
        [att, talk.withColumn("talk_minutes", F.col("talk_minutes")),
         rec.withColumn("associated_recovery", F.col("associated_recovery").cast("double"))],
        ["month", "vendor_id"],
        {"attempts": F.sum("attempts").cast("bigint"),
         "talk_minutes": F.sum("talk_minutes").cast("double"),
         "associated_recovery": F.sum("associated_recovery").cast("double")})
    cost = (F.col("attempts") * F.lit(float(cost_per_attempt))
            + F.coalesce(F.col("talk_minutes"), F.lit(0.0)) * F.lit(float(cost_per_talk_minute)))
    return out.select("month", "vendor_id", "attempts", "talk_minutes", cost.alias("cost"),
                      "associated_recovery",
                      ratio(cost, "associated_recovery").alias("cost_per_rupee_recovered"))


def approx_monthly_reach(touches: DataFrame, log_entries: int = 14) -> DataFrame:
    """Touches and approximately distinct accounts reached per channel and month.

    One pass with a theta sketch of fixed size per group. It counts exactly up to
    2^``log_entries`` accounts; above, its relative error is about 1 / sqrt of that number.
    """
    sketch = F.theta_sketch_agg("account_id", log_entries)
    return (touches.groupBy("channel", month_start("touch_at").alias("month"))
                   .agg(F.count(F.lit(1)).alias("touches"),
                        F.theta_sketch_estimate(sketch).cast("bigint").alias("accounts_reached")))



def uplift_scenarios(valid_payments: DataFrame, cost: float, uplifts: tuple[float, ...],
                     annualize: bool = False) -> DataFrame:
    """Incremental recovery, net value, return and break-even for uplift scenarios."""
    base = valid_payments.agg(
        F.coalesce(F.sum("amount"), _zero_money()).cast("double").alias("base"),
        (F.months_between(F.max(month_start("event_at")), F.min(month_start("event_at"))) + 1)
        .alias("__months"))
    if annualize:
        base = base.withColumn("base", F.try_divide(F.col("base") * 12.0, F.col("__months")))
    scen = base.select("base", F.explode(F.array(*[F.lit(float(u)) for u in uplifts])).alias("__u"))
    c = F.lit(float(cost))
    return scen.select(
        (F.col("__u") * 100.0).alias("uplift_pct"), "base",
        (F.col("base") * F.col("__u")).alias("incremental"),
        (F.col("base") * F.col("__u") - c).alias("net"),
        F.try_divide((F.col("base") * F.col("__u") - c) * 100.0, c).alias("roi_pct"),
        F.try_divide(c * 100.0, F.when(F.col("base") != 0, F.col("base"))).alias("break_even_pct"))


def cohort_recovery(valid_payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Recovery per account by opening-month cohort and payment month."""
    profile = account_profile(accounts).select("account_id",
                                               month_start("opened_at").alias("cohort_month"))
    sizes = profile.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    paid = (valid_payments.join(profile, "account_id")
                          .groupBy("cohort_month", month_start("event_at").alias("payment_month"))
                          .agg(F.count_distinct("account_id").alias("paying_accounts"),
                               F.sum("amount").cast(MONEY).alias("recovery")))
    return (paid.join(sizes, "cohort_month", "left")
                .select("cohort_month", "payment_month", "cohort_accounts", "paying_accounts",
                        "recovery", ratio("recovery", "cohort_accounts").alias("recovery_per_account")))


def portfolio_mix_shift(accounts: DataFrame, start: str = "2026-01-01",
                        end: str = "2026-08-01") -> DataFrame:
    """Risk-segment shares of the eligible portfolio per month and their change in points."""
    months = accounts.sparkSession.range(1).select(fixed_spine(start, end, "MONTH", "month"))
    per_seg = eligible_by_month(account_profile(accounts), months, by=["risk_segment"])
    total = per_seg.groupBy("month").agg(F.sum("eligible_accounts").alias("__total"))
    out = (per_seg.filter(F.col("eligible_accounts") > 0).join(total, "month")
                  .select("month", "risk_segment", F.col("eligible_accounts").alias("accounts"),
                          F.try_divide(F.col("eligible_accounts") * 100.0,
                                       F.col("__total").cast("double")).alias("share_pct")))
    w = Window.partitionBy("risk_segment").orderBy("month")
    return out.withColumn("share_change_pp", F.col("share_pct") - F.lag("share_pct").over(w))


def simpsons_check(valid_payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Months where the pooled change in recovery per eligible account opposes every segment."""
    profile = account_profile(accounts)
    monthly = monthly_recovery(valid_payments).select("month")
    seg_elig = eligible_by_month(profile, monthly, by=["risk_segment"])
    seg_rec = (valid_payments.join(profile.select("account_id", "risk_segment"), "account_id")
                             .groupBy("risk_segment", month_start("event_at").alias("month"))
                             .agg(F.sum("amount").alias("recovery")))
    # A null segment is its own group, so the join is null-safe.
    on = (seg_elig["risk_segment"].eqNullSafe(seg_rec["risk_segment"])
          & (seg_elig["month"] == seg_rec["month"]))
    seg = (seg_elig.join(seg_rec, on, "left")
                   .select(seg_elig["risk_segment"], seg_elig["month"], "eligible_accounts",
                           F.coalesce(seg_rec["recovery"], _zero_money()).alias("recovery")))
    pooled = seg.groupBy("month").agg(F.sum("recovery").alias("recovery"),
                                      F.sum("eligible_accounts").alias("eligible_accounts"))
    w_seg = Window.partitionBy("risk_segment").orderBy("month")
    seg = seg.withColumn("ratio", ratio("recovery", "eligible_accounts")) \
             .withColumn("change", F.col("ratio") - F.lag("ratio").over(w_seg))
    pooled = pooled.withColumn("ratio", ratio("recovery", "eligible_accounts")) \
                   .withColumn("pooled_change", F.col("ratio") - F.lag("ratio").over(Window.orderBy("month")))
    counts = seg.groupBy("month").agg(
        F.count_if(F.col("change") > 0).cast("int").alias("segments_up"),
        F.count_if(F.col("change") < 0).cast("int").alias("segments_down"),
        F.count_if(F.col("change").isNotNull()).alias("__defined"))
    out = (pooled.join(counts, "month", "left")
                 .withColumn("__first", F.min("month").over(Window.partitionBy()))
                 .filter(F.col("month") > F.col("__first")))
    up, down = F.coalesce("segments_up", F.lit(0)), F.coalesce("segments_down", F.lit(0))
    defined = F.coalesce("__defined", F.lit(0))
    reversal = ((F.col("pooled_change") > 0) & (defined > 0) & (down == defined)) | \
               ((F.col("pooled_change") < 0) & (defined > 0) & (up == defined))
    return out.select("month", "pooled_change", up.cast("int").alias("segments_up"),
                      down.cast("int").alias("segments_down"),
                      F.coalesce(reversal, F.lit(False)).cast("int").alias("reversal_flag"))


def selection_survivorship(spine: DataFrame, calls: DataFrame, valid_payments: DataFrame,
                           current_status: DataFrame,
                           closed: tuple[str, ...] = ("PAID", "CLOSED", "WRITEOFF")) -> DataFrame:
    """Reached against unreached accounts and all against still-open ones."""
    reached = calls.select("account_id").filter(F.col("account_id").isNotNull()).distinct() \
                   .withColumn("reached", F.lit(True))
    rec = valid_payments.groupBy("account_id").agg(F.sum("amount").alias("recovery"))
    status = current_status.select("account_id", F.col("status").alias("__status"))
    acc = (spine.join(reached, "account_id", "left").join(rec, "account_id", "left")
                .join(status, "account_id", "left")
                .select("account_id", "outstanding_amount", "dpd",
                        F.coalesce("reached", F.lit(False)).alias("reached"),
                        F.coalesce("recovery", _zero_money()).alias("recovery"),
                        (F.col("__status").isNull() | ~F.col("__status").isin(*closed)).alias("open")))
    groups = F.explode(F.filter(F.array(
        F.when(F.col("reached"), F.lit("reached")).otherwise(F.lit("unreached")),
        F.lit("all"), F.when(F.col("open"), F.lit("still_open"))), lambda x: x.isNotNull()))
    return (acc.select(groups.alias("group_name"), "outstanding_amount", "dpd", "recovery")
               .groupBy("group_name")
               .agg(F.count(F.lit(1)).alias("accounts"),
                    F.avg(F.col("outstanding_amount").cast("double")).alias("mean_outstanding"),
                    F.avg("dpd").alias("mean_dpd"),
                    F.sum("recovery").cast(MONEY).alias("recovery"))
               .withColumn("recovery_per_account", ratio("recovery", "accounts")))


# Field-visit outcomes counted separately, compared exactly.
VISIT_MET = "MET_BORROWER"
VISIT_PAID = "PAID_ON_SPOT"


def field_visit_outcomes(visits: DataFrame) -> DataFrame:
    """Scheduled and completed field visits per agent and scheduled month, with outcomes."""
    made = F.col("visited_at").isNotNull()
    return (visits.groupBy("agent_id", month_start("scheduled_at").alias("month"))
                  .agg(F.count(F.lit(1)).alias("visits"), F.count_if(made).alias("visited"),
                       F.count_if(F.col("outcome") == VISIT_MET).alias("met_borrower"),
                       F.count_if(F.col("outcome") == VISIT_PAID).alias("paid_on_spot"))
                  .withColumn("completion_rate", ratio("visited", "visits")))


def agent_leaderboard(per_agent_month: DataFrame, min_hours: float, top: int) -> DataFrame:
    """Top ``top`` agents per month by recovery per logged hour, among agents with at least
    ``min_hours`` logged hours; ties share a rank and all tied agents are kept."""
    eligible = per_agent_month.filter(F.col("logged_hours") >= F.lit(float(min_hours)))
    w = Window.partitionBy("month").orderBy(F.col("recovery_per_hour").desc())
    return (eligible.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)
                    .select("month", "rank", "agent_id", "associated_recovery", "logged_hours",
                            "recovery_per_hour"))
