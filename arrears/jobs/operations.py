"""Jobs that watch the running collection work and build the monthly metrics layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.jobs import metrics as m
from arrears.jobs.common import golden_payments_df, ordered, raw, valid_payments
from arrears.jobs.features import portfolio_features
from arrears.jobs.monitoring import SPAN_END, SPAN_START
from arrears.plans import checks as k
from arrears.plans import clean as c
from arrears.plans import golden as g
from arrears.plans import lineage, linkage
from arrears.plans import monitoring as mon
from arrears.plans import operations as o
from arrears.session import run_folder
from arrears.sources.sinks import write_and_read

METRIC_VERSION = "metrics-1"


def vendor_invoice_check(spark: SparkSession, root: str) -> DataFrame:
    """Vendor invoices against the attempts and talk time that were logged."""
    return o.vendor_invoice_check(ordered(spark, root, "vendor_costs"), raw(spark, root, "call_attempts"),
                                  c.clean_calls(raw(spark, root, "calls")))


def contact_policy_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Outbound calls at forbidden hours or too often to one account, per vendor and month."""
    return o.contact_policy_breaches(c.clean_calls(raw(spark, root, "calls")))


def team_kpis_at_call_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly call results of the team each agent was in when calling."""
    agents = ordered(spark, root, "agents")
    return o.team_kpis_at_call_time(c.clean_calls(raw(spark, root, "calls")), agents, g.golden_agents(agents))


def linked_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Borrower ids that share a phone or email, directly or through others, with their joint exposure."""
    return linkage.linked_borrowers(raw(spark, root, "borrowers"), raw(spark, root, "accounts"))


def status_roll_rates(spark: SparkSession, root: str, first: str = "2026-01", last: str = "2026-08") -> DataFrame:
    """Accounts and money that move from one status to another in each month."""
    span = range(int(first[:4]) * 12 + int(first[5:]) - 1, int(last[:4]) * 12 + int(last[5:]))
    return o.status_roll_rates(raw(spark, root, "account_status_history"), portfolio_features(spark, root),
                               [f"{i // 12}-{i % 12 + 1:02d}-01" for i in span])


def recovery_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What each monthly change in recovery comes from: accounts, risk mix or recovery per account."""
    return o.recovery_bridge(valid_payments(spark, root), raw(spark, root, "accounts_eligibility"),
                             portfolio_features(spark, root))


def operating_kpi_alerts(spark: SparkSession, root: str, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Daily operating KPIs against a rolling baseline, flagging large deviations."""
    kpis = o.operating_kpis(
        mon.day_spine(spark, SPAN_START, SPAN_END), raw(spark, root, "accounts"), raw(spark, root, "payments"),
        golden_payments_df(spark, root), raw(spark, root, "call_attempts"), raw(spark, root, "promises_to_pay"),
        m.latest_touch_attribution(spark, root, 30), k.agent_session_hours(raw(spark, root, "agent_sessions")))
    return mon.kpi_anomalies(kpis, lookback, threshold)


def metrics_layer_build(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build and store the monthly metrics table with the version of its definitions."""
    folder = folder or run_folder(spark, "metrics_layer")
    attributed = write_and_read(m.latest_touch_attribution(spark, root, 30), f"{folder}/attribution")
    hours = k.agent_session_hours(raw(spark, root, "agent_sessions"))
    layer = o.metrics_layer(
        m.monthly_recovery(spark, root), m.recovery_per_eligible(spark, root), m.collection_funnel(spark, root),
        k.ptp_kept_rate(raw(spark, root, "promises_to_pay")), m.m.recovery_per_agent_hour(attributed, hours),
        attributed, ordered(spark, root, "vendor_costs"))
    stored = write_and_read(layer.withColumn("metric_version", F.lit(METRIC_VERSION)), f"{folder}/metrics")
    return stored.drop("metric_version")


def metric_lineage(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The fate of every raw payment and call, written as a table."""
    traced = lineage.metric_lineage(ordered(spark, root, "payments"), ordered(spark, root, "calls"), golden_payments_df(spark, root))
    return write_and_read(traced, folder or run_folder(spark, "metric_lineage"))


def recovery_restatements(spark: SparkSession, root: str, first_month: str = "2026-01-01", last_month: str = "2026-08-01",
                          last_close: str = "2026-11-01") -> DataFrame:
    """Monthly recovery as reported at each later month-end close, with late and corrected payments apart."""
    return lineage.recovery_restatements(ordered(spark, root, "payments"), raw(spark, root, "accounts"),
                                         first_month, last_month, last_close)
