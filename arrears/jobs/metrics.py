"""Attribution and business metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.common import golden_calls_df, ordered, raw, valid_payments
from arrears.plans import attribution as a
from arrears.plans import checks as k
from arrears.plans import clean as c
from arrears.plans import journeys as j
from arrears.plans import metrics as m
from arrears.session import run_folder
from arrears.sources.sinks import write_and_read

JOURNEYS_AS_OF = "2026-09-01 00:00:00"
# Default pilot-economics parameters: programme cost (10 crore) and uplift scenarios.
DEFAULT_COST = 100_000_000.0
DEFAULT_UPLIFTS = (0.02, 0.05, 0.10)
# Default collection cost rates (rupees) when no cost source is given.
DEFAULT_COST_PER_ATTEMPT = 2.0
DEFAULT_COST_PER_TALK_MINUTE = 1.5


def touches(spark: SparkSession, root: str) -> DataFrame:
    return a.interaction_timeline(golden_calls_df(spark, root), raw(spark, root, "message_events"),
                                  raw(spark, root, "field_visits"))


def stored_events(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Successful payments and touches, written once for jobs that read them several times."""
    folder = run_folder(spark, name)
    paid = valid_payments(spark, root).select("payment_id", "account_id", "event_at_utc", "amount")
    return write_and_read(paid, f"{folder}/payments"), write_and_read(touches(spark, root), f"{folder}/touches")


def interaction_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every customer touch across calls, SMS, WhatsApp and field visits."""
    return touches(spark, root)


def latest_touch_attribution(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Each successful payment with its latest prior touch inside the window."""
    return a.latest_touch(*stored_events(spark, root, "latest_touch"), window_days)


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payments, recovery and value share per latest-touch channel (30 days)."""
    return a.attribution_summary(latest_touch_attribution(spark, root, 30))


def any_touch_attribution(spark: SparkSession, root: str, window_days: int | None = None) -> DataFrame:
    """Payments with any earlier touch per channel (overlapping shares)."""
    return a.any_touch(valid_payments(spark, root), touches(spark, root), window_days)


def attribution_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Latest-touch channel shares for 7, 14 and 30 days."""
    prior = a.latest_prior_touch(*stored_events(spark, root, "latest_touch"))
    return a.attribution_sensitivity(prior, (7, 14, 30))


def payment_contact_paths(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Payments and recovery per sequence of channels that touched the account before paying."""
    valid, seen = stored_events(spark, root, "contact_paths")
    return a.payment_contact_paths(a.contact_paths(valid, seen, window_days))


def channel_removal_effect(spark: SparkSession, root: str, as_of: str = JOURNEYS_AS_OF,
                           window_days: int = 30) -> DataFrame:
    """Paying contact journeys that would be lost without each channel, from events before ``as_of``."""
    steps = j.journey_steps(*stored_events(spark, root, "journeys"), as_of, window_days)
    return j.channel_removal_effect(spark, write_and_read(steps, run_folder(spark, "journey_steps")))


def monthly_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Successful recovery per month with month-on-month change."""
    return m.monthly_recovery(valid_payments(spark, root))


def recovery_per_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Recovery per eligible account and recovery rate per month."""
    return m.recovery_per_eligible(valid_payments(spark, root), raw(spark, root, "accounts"))


def collection_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly collection activity and conversion."""
    return m.collection_funnel(c.clean_calls(raw(spark, root, "calls")),
                               raw(spark, root, "call_attempts"), raw(spark, root, "promises_to_pay"))


def vendor_campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and campaign performance per month."""
    return m.vendor_campaign_kpis(c.clean_calls(raw(spark, root, "calls")),
                                  raw(spark, root, "call_attempts"))


def recovery_per_agent_hour(spark: SparkSession, root: str) -> DataFrame:
    """Latest-touch recovery per agent and month over logged hours."""
    attributed = latest_touch_attribution(spark, root, 30)
    return m.recovery_per_agent_hour(attributed,
                                     k.agent_session_hours(raw(spark, root, "agent_sessions")))


def cost_per_recovered(spark: SparkSession, root: str,
                       cost_per_attempt: float = DEFAULT_COST_PER_ATTEMPT,
                       cost_per_talk_minute: float = DEFAULT_COST_PER_TALK_MINUTE) -> DataFrame:
    """Collection cost per rupee recovered by month and vendor, from dialer and talk volumes."""
    return m.cost_per_recovered(raw(spark, root, "call_attempts"),
                                c.clean_calls(raw(spark, root, "calls")),
                                latest_touch_attribution(spark, root, 30),
                                cost_per_attempt, cost_per_talk_minute)


def approx_monthly_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts reached per channel and month."""
    from pyspark.sql import functions as F
    calls = raw(spark, root, "calls").select("account_id", F.lit("CALL").alias("channel"),
                                             F.col("event_at").alias("touch_at"))
    att = raw(spark, root, "call_attempts").select("account_id", F.lit("ATTEMPT").alias("channel"),
                                                   F.col("attempted_at").alias("touch_at"))
    msg = raw(spark, root, "message_events").select("account_id", "channel",
                                                    F.col("event_at").alias("touch_at"))
    vis = (raw(spark, root, "field_visits").filter(F.col("visited_at").isNotNull())
           .select("account_id", F.lit("FIELD_VISIT").alias("channel"),
                   F.col("visited_at").alias("touch_at")))
    return m.approx_monthly_reach(calls.unionByName(att).unionByName(msg).unionByName(vis))


def uplift_scenarios(spark: SparkSession, root: str, cost: float = DEFAULT_COST,
                     uplifts: tuple[float, ...] = DEFAULT_UPLIFTS,
                     annualize: bool = False) -> DataFrame:
    """Incremental recovery, net value, return and break-even per uplift scenario."""
    return m.uplift_scenarios(valid_payments(spark, root), cost, uplifts, annualize)


def cohort_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Recovery per account by opening cohort and payment month."""
    return m.cohort_recovery(valid_payments(spark, root), raw(spark, root, "accounts"))


def portfolio_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Risk-segment shares of the eligible portfolio by month."""
    return m.portfolio_mix_shift(raw(spark, root, "accounts"))


def simpsons_check(spark: SparkSession, root: str) -> DataFrame:
    """Months where the pooled change opposes every risk segment's change."""
    return m.simpsons_check(valid_payments(spark, root), raw(spark, root, "accounts"))


def selection_survivorship(spark: SparkSession, root: str) -> DataFrame:
    """Reached against unreached, and all against still-open accounts."""
    from arrears.plans.features import portfolio_features
    spine = portfolio_features(ordered(spark, root, "accounts"))
    status = k.account_current_status(raw(spark, root, "account_status_history"),
                                      "2026-08-31 23:59:59")
    return m.selection_survivorship(spine, raw(spark, root, "calls"), valid_payments(spark, root),
                                    status)


def attribution_by_month(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Latest-touch channel mix of successful payments per payment month."""
    return a.attribution_by_month(latest_touch_attribution(spark, root, window_days))


def agent_ptp_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Promise outcomes and kept rate per agent and created month."""
    return k.ptp_kept_rate(raw(spark, root, "promises_to_pay"), by=["agent_id"])


def promise_channel_kept_rate(spark: SparkSession, root: str) -> DataFrame:
    """Promise outcomes and kept rate per promise channel and created month."""
    return k.ptp_kept_rate(raw(spark, root, "promises_to_pay"), by=["channel"])


def field_visit_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Field visits scheduled and made per agent and month, with outcome counts."""
    return m.field_visit_outcomes(raw(spark, root, "field_visits"))


def promise_to_payment_match(spark: SparkSession, root: str) -> DataFrame:
    """Each promise with the money paid on its account between creation and the promised date."""
    return a.promise_payment_match(raw(spark, root, "promises_to_pay"), valid_payments(spark, root))


def agent_leaderboard(spark: SparkSession, root: str, min_hours: float = 20.0,
                      top: int = 5) -> DataFrame:
    """Monthly top agents by latest-touch recovery per logged hour (minimum hours apply)."""
    return m.agent_leaderboard(recovery_per_agent_hour(spark, root), min_hours, top)
