"""Checks on the running collection work: vendor invoices, contact rules, teams, roll rates.

Facts are reduced to the output grain before they are joined, and several sources meet by
stacking partial aggregates, so null groups (such as a missing vendor) need no special joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import month_start, pct, ratio, to_utc_strict
from arrears.operators.asof import asof_latest
from arrears.operators.dedup import latest_snapshot
from arrears.plans.attribution import NO_TOUCH
from arrears.plans.metrics import account_profile
from arrears.sources.tables import SOURCE_ROW

MONEY = "decimal(28,2)"
WEEK_US = 7 * 24 * 3600 * 1_000_000


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def latest_invoices(costs: DataFrame) -> DataFrame:
    """One row per invoice: the one issued last, ties to the later source row."""
    return latest_snapshot(costs, "invoice_id", "issued_at")


def vendor_invoice_check(costs: DataFrame, attempts: DataFrame, clean_calls: DataFrame) -> DataFrame:
    """Invoiced amounts and quantities per vendor and month against the logged work.

    ``sum_error`` is what invoices ask beyond their own lines, ``overcharge`` what they ask
    beyond the logged attempts and talk minutes at the vendor's highest rates of that month.
    """
    lines = (F.col("billed_attempts") * F.col("rate_per_attempt")
             + F.col("billed_talk_minutes") * F.col("rate_per_talk_minute"))
    invoices = latest_invoices(costs).groupBy("vendor_id", month_start("cost_month").alias("month")).agg(
        F.sum("invoice_total").alias("invoiced"), F.sum("billed_attempts").alias("billed_attempts"),
        F.sum("billed_talk_minutes").alias("billed_minutes"),
        F.sum((F.col("invoice_total") - lines).cast(MONEY)).alias("sum_error"),
        F.max("rate_per_attempt").alias("per_attempt"), F.max("rate_per_talk_minute").alias("per_minute"))
    dialed = (attempts.groupBy("vendor_id", month_start("attempted_at").alias("month"))
                      .agg(F.count(F.lit(1)).alias("logged_attempts")))
    talked = F.when((F.col("call_status") == "ANSWERED") & (F.col("duration_sec") > 0), F.col("duration_sec"))
    talk = (clean_calls.groupBy("vendor_id", month_start("event_at").alias("month"))
                       .agg(F.sum(talked).alias("talk_seconds")))
    merged = _stacked([invoices, dialed, talk]).groupBy("vendor_id", "month").agg(
        *[F.max(c).alias(c) for c in ("invoiced", "billed_attempts", "billed_minutes", "sum_error",
                                      "per_attempt", "per_minute")],
        F.coalesce(F.max("logged_attempts"), F.lit(0)).cast("bigint").alias("logged_attempts"),
        (F.coalesce(F.max("talk_seconds"), F.lit(0)) / 60.0).cast("double").alias("logged_minutes"))
    owed = (F.col("logged_attempts") * F.col("per_attempt").cast("double")
            + F.col("logged_minutes") * F.col("per_minute").cast("double"))
    return merged.select("vendor_id", "month", F.col("invoiced").cast(MONEY).alias("invoiced"), "billed_attempts",
                         "billed_minutes", "logged_attempts", "logged_minutes",
                         F.col("sum_error").cast(MONEY).alias("sum_error"),
                         (F.col("invoiced").cast("double") - owed).alias("overcharge"))


def contact_policy_breaches(clean_calls: DataFrame, first_hour: int = 8, end_hour: int = 19,
                            most_calls: int = 7) -> DataFrame:
    """Outbound calls outside the allowed local hours, or beyond ``most_calls`` to one account
    in the seven days up to the call, per vendor and month.

    Calls are counted per account and week, and each call also joins the next week as context.
    A very busy account is thus spread over its weeks instead of landing in one task. A call is one too
    many if the call ``most_calls`` places before it, or before one at the same time, is in its seven days;
    so no call looks at all others of its week.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                              to_utc_strict("event_at", "timezone"))
    local_hour = F.hour("event_at")
    calls = clean_calls.filter(F.col("direction") == "OUTBOUND").select(
        "vendor_id", "account_id", month_start("event_at").alias("month"), micros.alias("at"),
        ((local_hour < first_hour) | (local_hour >= end_hour)).alias("outside"))
    week = F.floor(F.col("at") / F.lit(WEEK_US))
    placed = (calls.filter(F.col("at").isNotNull())
                   .withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
                   .withColumn("week", week + F.col("ahead")))
    in_order = Window.partitionBy("account_id", "week").orderBy("at")
    placed = placed.withColumn("late", F.coalesce(F.lag("at", most_calls).over(in_order) > F.col("at") - WEEK_US, F.lit(False)))
    counted = (placed.withColumn("over", F.max("late").over(in_order.rangeBetween(Window.currentRow, Window.currentRow)))
                     .filter("ahead = 0").drop("ahead", "week", "late"))
    undated = calls.filter(F.col("at").isNull()).withColumn("over", F.lit(False))
    breach = F.col("outside") | F.col("over")
    return (counted.unionByName(undated).groupBy("vendor_id", "month")
                   .agg(F.count(F.lit(1)).alias("outbound_calls"), F.count_if("outside").alias("outside_hours"),
                        F.count_if("over").alias("over_limit"), F.count_if(breach).alias("breaches"),
                        F.count_distinct(F.when(breach, F.col("account_id"))).alias("accounts_affected"))
                   .withColumn("breach_rate_pct", pct("breaches", "outbound_calls", None)))


def team_kpis_at_call_time(clean_calls: DataFrame, agents: DataFrame, golden_agents: DataFrame) -> DataFrame:
    """Call results per month and team, by the team each agent was in at the time of the call.

    ``agents`` has all snapshots with their source position. ``moved_calls`` counts calls whose
    team is not the agent's present one.
    """
    snapshots = agents.withColumn("__later", -F.col(SOURCE_ROW))
    calls = clean_calls.select("agent_id", "event_at", "call_status", "duration_sec")
    placed = asof_latest(calls, snapshots, ["agent_id"], "event_at", "updated_at", ["team"], prefer=["__later"],
                         match="snapshot", bucket_unit="DAY")
    now = golden_agents.select("agent_id", F.col("team").alias("team_now"))
    answered = F.col("call_status") == "ANSWERED"
    return (placed.withColumn("team", F.col("snapshot.team")).join(now, "agent_id", "left")
                  .groupBy("team", month_start("event_at").alias("month"))
                  .agg(F.count(F.lit(1)).alias("calls"), F.count_if(answered).alias("answered_calls"),
                       F.coalesce(F.sum(F.when(answered & (F.col("duration_sec") > 0), F.col("duration_sec"))),
                                  F.lit(0)).cast("bigint").alias("talk_seconds"),
                       F.count_distinct("agent_id").alias("agents"),
                       F.count_if(~F.col("team").eqNullSafe(F.col("team_now"))).alias("moved_calls"))
                  .select("team", "month", "calls", "answered_calls",
                          ratio("answered_calls", "calls").alias("contact_rate"), "talk_seconds", "agents",
                          "moved_calls"))


def status_roll_rates(history: DataFrame, spine: DataFrame, months: list[str]) -> DataFrame:
    """Accounts and outstanding that move between statuses in each of the consecutive ``months``.

    ``months`` are first days. One aggregation finds every account's status at all month ends:
    the latest event, then the latest recording, then the alphabetically first status.
    """
    end = lambda first: F.lit(first).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    ends = [end(m) for m in months] + [
        F.add_months(F.lit(months[-1]).cast("date"), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")]
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    back = lambda c: -F.timestamp_diff("MICROSECOND", epoch, F.col(c))
    newest = F.struct(back("event_at"), back("recorded_at"), F.col("status").alias("status"))
    known = history.filter("event_at IS NOT NULL AND status IS NOT NULL AND account_id IS NOT NULL")
    at_ends = known.groupBy("account_id").agg(*[
        F.min(F.when(F.col("recorded_at") <= e, newest)).alias(f"s{i}") for i, e in enumerate(ends)])
    moves = F.inline(F.array(*[F.struct(F.lit(m).cast("date").alias("month"), F.col(f"s{i}.status").alias("from_status"),
                                        F.col(f"s{i + 1}.status").alias("to_status"))
                               for i, m in enumerate(months)]))
    rolled = (at_ends.join(spine.select("account_id", "outstanding_amount"), "account_id", "left")
                     .select("outstanding_amount", moves).filter("to_status IS NOT NULL")
                     .groupBy("month", "from_status", "to_status")
                     .agg(F.count(F.lit(1)).alias("accounts"),
                          F.coalesce(F.sum("outstanding_amount"), F.lit(0)).cast(MONEY).alias("outstanding")))
    started = F.sum("accounts").over(Window.partitionBy("month", "from_status"))
    return rolled.select("month", "from_status", "to_status", "accounts",
                         pct("accounts", started, None).alias("roll_rate_pct"), "outstanding")


def recovery_bridge(valid_payments: DataFrame, eligibility: DataFrame, spine: DataFrame) -> DataFrame:
    """Each monthly change in recovery as volume, mix, rate and outside effects.

    An account is eligible in a month when its rows for it hold a true and no false flag. The
    four effects add up to the change: more eligible accounts at the old recovery per account,
    another mix of risk segments, another recovery per account within segments, and payments
    of accounts that were not eligible.
    """
    eligible = (eligibility.groupBy("account_id", month_start("eligible_month").alias("month"))
                           .agg(F.bool_and("is_eligible").alias("eligible")).filter("eligible"))
    paid = (valid_payments.groupBy("account_id", month_start("event_at").alias("month"))
                          .agg(F.sum("amount").alias("recovery")))
    per_account = _stacked([eligible, paid]).groupBy("account_id", "month").agg(
        F.coalesce(F.max("eligible"), F.lit(False)).alias("eligible"), F.max("recovery").alias("recovery"))
    amount = F.coalesce(F.sum("recovery"), F.lit(0)).cast(MONEY)
    segments = (per_account.join(spine.select("account_id", "risk_segment"), "account_id", "left")
                           .groupBy("month", "eligible", F.when(F.col("eligible"), F.col("risk_segment")).alias("segment"))
                           .agg(F.count(F.lit(1)).alias("n"), amount.alias("recovery")))
    # From here on there is a row per month and segment.
    before = segments.select(F.add_months("month", 1).alias("month"), "eligible", "segment",
                             F.col("n").alias("n0"), F.col("recovery").alias("recovery0"))
    zero = lambda c: F.coalesce(F.max(c), F.lit(0))
    both = _stacked([segments, before]).groupBy("month", "eligible", "segment").agg(
        zero("n").alias("n"), zero("n0").alias("n0"), zero("recovery").cast(MONEY).alias("recovery"),
        zero("recovery0").cast(MONEY).alias("recovery0"))
    month = Window.partitionBy("month")
    total = lambda c: F.coalesce(F.sum(F.when(F.col("eligible"), F.col(c))).over(month), F.lit(0))
    sized = both.withColumns({"all_n": total("n"), "all_n0": total("n0"),
                              "all_r0": total("recovery0").cast("double")}).filter("all_n > 0 AND all_n0 > 0")
    mean0 = F.col("all_r0") / F.col("all_n0")
    rate0 = F.when(F.col("n0") > 0, F.col("recovery0").cast("double") / F.col("n0")).otherwise(mean0)
    of = lambda value: F.sum(F.when(F.col("eligible"), value).otherwise(0.0))
    change = F.col("recovery") - F.col("recovery0")
    return sized.groupBy("month").agg(
        F.sum(change).cast(MONEY).alias("recovery_change"),
        F.max((F.col("all_n") - F.col("all_n0")) * mean0).alias("volume_effect"),
        of((F.col("n") - F.col("all_n") * F.col("n0") / F.col("all_n0")) * rate0).alias("mix_effect"),
        of(F.col("recovery").cast("double") - F.col("n") * rate0).alias("rate_effect"),
        F.coalesce(F.sum(F.when(~F.col("eligible"), change)), F.lit(0)).cast(MONEY).alias("outside_effect"))


def opened_by_day(accounts: DataFrame, days: DataFrame) -> DataFrame:
    """Accounts opened by the end of each day and their outstanding."""
    opened = (account_profile(accounts).filter("opened_at IS NOT NULL").groupBy(F.to_date("opened_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("outstanding_amount").alias("owed")))
    upto = Window.orderBy("day")    # over one row per day, not over accounts
    return (_stacked([opened, days]).groupBy("day").agg(F.sum("n").alias("n"), F.sum("owed").alias("owed"))
            .select("day", F.sum("n").over(upto).alias("accounts"), F.sum("owed").over(upto).alias("owed"))
            .join(days, "day"))


def operating_kpis(days: DataFrame, accounts: DataFrame, raw_payments: DataFrame, golden_payments: DataFrame,
                   attempts: DataFrame, promises: DataFrame, attributed: DataFrame,
                   session_hours: DataFrame) -> DataFrame:
    """Daily recovery, promise, agent, duplicate and attribution KPIs (``kpi``, ``day``, ``value``)."""
    day = lambda ts: F.to_date(ts).alias("day")
    n = F.count(F.lit(1))
    status = F.col("status")
    parts = [
        golden_payments.groupBy(day("event_at")).agg(
            n.alias("golden_rows"), F.sum(F.when(F.col("is_valid_recovery") == 1, F.col("amount"))).alias("recovery")),
        raw_payments.groupBy(day("event_at")).agg(n.alias("raw_rows")),
        attempts.groupBy(day("attempted_at")).agg(F.count_distinct("account_id").alias("attempted")),
        promises.groupBy(day("created_at")).agg(F.count_distinct("account_id").alias("promised")),
        promises.distinct().groupBy(day("promised_at")).agg(
            F.count_if(status == "KEPT").alias("kept"), F.count_if(status.isin("KEPT", "BROKEN")).alias("due")),
        attributed.groupBy(day("pay_at")).agg(
            n.alias("payments"), F.count_if(F.col("channel") != NO_TOUCH).alias("touched"),
            F.sum(F.when(F.col("agent_id").isNotNull(), F.col("amount"))).alias("associated")),
        session_hours.filter("is_valid AND agent_id IS NOT NULL").groupBy(day("login_ts")).agg(
            F.sum("session_hours").alias("hours")),
        opened_by_day(accounts, days),
    ]
    counters = [c for p in parts for c in p.columns if c != "day"]
    wide = days.join(_stacked(parts).groupBy("day").agg(*[F.max(c).alias(c) for c in counters]), "day", "left")
    or_zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    kpis = {
        "recovery_per_eligible": ratio(or_zero("recovery"), "accounts"),
        "recovery_rate": ratio(or_zero("recovery"), "owed"),
        "ptp_rate": ratio(or_zero("promised"), "attempted"),
        "ptp_kept_rate": ratio("kept", "due"),
        "recovery_per_agent_hour": ratio(or_zero("associated"), "hours"),
        "duplicate_payment_rate": ratio(F.col("raw_rows") - or_zero("golden_rows"), "raw_rows"),
        "attribution_coverage": ratio("touched", "payments"),
    }
    return wide.select("day", *[c.alias(k) for k, c in kpis.items()]).unpivot("day", list(kpis), "kpi", "value")


def collection_costs(costs: DataFrame) -> DataFrame:
    """Invoiced collection cost per month."""
    return latest_invoices(costs).groupBy(month_start("cost_month").alias("month")).agg(
        F.sum("invoice_total").cast(MONEY).alias("collection_cost"))


def metrics_layer(recovery: DataFrame, eligible: DataFrame, funnel: DataFrame, kept: DataFrame,
                  per_agent: DataFrame, attributed: DataFrame, costs: DataFrame) -> DataFrame:
    """Every monthly KPI side by side, one row per month that any of them has."""
    coverage = attributed.groupBy(month_start("pay_at").alias("month")).agg(
        pct(F.count_if(F.col("channel") != NO_TOUCH), F.count(F.lit(1)), None).alias("attribution_coverage_pct"))
    hourly = per_agent.groupBy("month").agg(
        ratio(F.sum("associated_recovery"), F.sum("logged_hours")).alias("recovery_per_agent_hour"))
    parts = [recovery.select("month", "recovery", "recovery_change_pct"),
             eligible.select("month", "recovery_per_eligible", "recovery_rate"),
             funnel.select("month", "contact_rate", "ptp_rate"),
             kept.select(F.col("created_month").alias("month"), F.col("kept_rate_pct").alias("ptp_kept_rate_pct")),
             hourly, coverage, collection_costs(costs)]
    columns = [c for p in parts for c in p.columns if c != "month"]
    return (_stacked(parts).groupBy("month").agg(*[F.max(c).alias(c) for c in columns])
            .withColumn("cost_per_recovered", ratio("collection_cost", "recovery")))
