"""Per-account and per-agent features as of a time.

Every source is filtered to events strictly before ``as_of`` and aggregated to the output
grain before it is joined to the spine, so no join fans out and nothing after ``as_of`` leaks
in. ``as_of`` is always an argument; no feature reads the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import ratio, whole_days_between
from arrears.plans import attribution as a
from arrears.plans import golden as g
from arrears.sources.tables import SOURCE_ROW

MONEY = "decimal(28,2)"


def _ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def portfolio_features(accounts: DataFrame) -> DataFrame:
    """Account spine: for a repeated id, the row with the largest outstanding (nulls last),
    ties to the first in source order. ``accounts`` carries ``source_row_number``."""
    w = Window.partitionBy("account_id").orderBy(F.col("outstanding_amount").desc_nulls_last(),
                                                 F.col(SOURCE_ROW).asc())
    return (accounts.filter(F.col("account_id").isNotNull())
                    .withColumn("__rank", F.row_number().over(w)).filter("__rank = 1")
                    .select("account_id", "risk_segment", "loan_type", "dpd",
                            "outstanding_amount", "principal_amount", "status"))


def collection_features(spine: DataFrame, clean_calls: DataFrame, attempts: DataFrame,
                        as_of: str) -> DataFrame:
    cut = _ts(as_of)
    calls = (clean_calls.filter(F.col("event_at") < cut).groupBy("account_id")
                        .agg(F.count(F.lit(1)).alias("call_count"),
                             F.count_if(F.col("call_status") == "ANSWERED").alias("answered_count"),
                             F.max("event_at").alias("last_call_at")))
    att = (attempts.filter(F.col("attempted_at") < cut).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("attempt_count")))
    out = spine.select("account_id").join(calls, "account_id", "left").join(att, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "account_id", F.coalesce("call_count", zero).alias("call_count"),
        F.coalesce("answered_count", zero).alias("answered_count"),
        F.coalesce("attempt_count", zero).alias("attempt_count"),
        ratio("answered_count", "call_count").alias("contact_rate"), "last_call_at",
        whole_days_between(F.col("last_call_at"), cut).alias("days_since_last_call"))


def digital_features(spine: DataFrame, messages: DataFrame, as_of: str) -> DataFrame:
    """Distinct SMS and WhatsApp messages, WhatsApp reads and last times per account.

    Messages are first reduced to one row per (account, channel, message), so repeated
    callbacks cannot change any count and no distinct-count expansion is needed.
    """
    per_msg = (messages.filter(F.col("event_at") < _ts(as_of))
                       .groupBy("account_id", "channel", "message_id")
                       .agg(F.max("event_at").alias("last_at"),
                            F.max((F.col("delivery_status") == "READ").cast("int")).alias("read")))
    sms, wa = F.col("channel") == "SMS", F.col("channel") == "WHATSAPP"
    per_acc = per_msg.groupBy("account_id").agg(
        F.count_if(sms).alias("sms_messages"), F.count_if(wa).alias("whatsapp_messages"),
        F.count_if(wa & (F.col("read") == 1)).alias("whatsapp_read"),
        F.max(F.when(sms, F.col("last_at"))).alias("last_sms_at"),
        F.max(F.when(wa, F.col("last_at"))).alias("last_whatsapp_at"),
        F.count(F.lit(1)).alias("__any"))
    zero = F.lit(0).cast("bigint")
    return (spine.select("account_id").join(per_acc, "account_id", "left")
                 .select("account_id", F.coalesce("sms_messages", zero).alias("sms_messages"),
                         F.coalesce("whatsapp_messages", zero).alias("whatsapp_messages"),
                         F.coalesce("whatsapp_read", zero).alias("whatsapp_read"),
                         "last_sms_at", "last_whatsapp_at",
                         F.when(F.coalesce("__any", zero) > 0, 1).otherwise(0).alias("digital_engaged")))


def ptp_features(spine: DataFrame, promises: DataFrame, attempts: DataFrame, as_of: str) -> DataFrame:
    cut = _ts(as_of)
    ptp = (promises.distinct().filter(F.col("created_at") < cut).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("ptp_created"),
                        F.count_if(F.col("status") == "KEPT").alias("ptp_kept"),
                        F.count_if(F.col("status") == "BROKEN").alias("ptp_broken")))
    att = (attempts.filter(F.col("attempted_at") < cut).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("__attempts")))
    zero = F.lit(0).cast("bigint")
    out = spine.select("account_id").join(ptp, "account_id", "left").join(att, "account_id", "left")
    kept, broken = F.coalesce("ptp_kept", zero), F.coalesce("ptp_broken", zero)
    return out.select("account_id", F.coalesce("ptp_created", zero).alias("ptp_created"),
                      kept.alias("ptp_kept"), broken.alias("ptp_broken"),
                      ratio(F.coalesce("ptp_created", zero), "__attempts").alias("ptp_per_attempt"),
                      ratio(kept, kept + broken).alias("kept_rate"))


def payment_features(attributed: DataFrame, as_of: str) -> DataFrame:
    """Successful payments before ``as_of`` per account, with mean days from touch to payment."""
    return (attributed.filter(F.col("pay_at") < _ts(as_of)).groupBy("account_id")
                      .agg(F.count(F.lit(1)).alias("successful_payments"),
                           F.sum("amount").cast(MONEY).alias("successful_amount"),
                           F.max("pay_at").alias("last_payment_at"),
                           F.avg("days_since_touch").alias("avg_days_touch_to_payment")))


def agent_features(golden_agents: DataFrame, session_hours: DataFrame, clean_calls: DataFrame,
                   attributed: DataFrame, as_of: str) -> DataFrame:
    cut = _ts(as_of)
    hours = (session_hours.filter(F.col("is_valid") & (F.col("login_ts") < cut))
                          .groupBy("agent_id").agg(F.sum("session_hours").alias("logged_hours")))
    calls = (clean_calls.filter(F.col("event_at") < cut).groupBy("agent_id")
                        .agg(F.count(F.lit(1)).alias("calls"),
                             F.count_if(F.col("call_status") == "ANSWERED").alias("answered")))
    rec = (attributed.filter((F.col("pay_at") < cut) & F.col("agent_id").isNotNull())
                     .groupBy("agent_id").agg(F.sum("amount").cast(MONEY).alias("recovery")))
    out = (golden_agents.select("agent_id", "joined_at")
                        .join(hours, "agent_id", "left").join(calls, "agent_id", "left")
                        .join(rec, "agent_id", "left"))
    zero = F.lit(0).cast("bigint")
    hrs = F.coalesce("logged_hours", F.lit(0.0))
    return out.select(
        "agent_id", F.timestamp_diff("MONTH", F.col("joined_at"), cut).cast("int").alias("tenure_months"),
        hrs.alias("logged_hours"), F.coalesce("calls", zero).alias("calls"),
        F.coalesce("answered", zero).alias("answered"),
        F.coalesce("recovery", F.lit(0).cast(MONEY)).alias("recovery"),
        ratio(F.coalesce("calls", zero), hrs).alias("calls_per_hour"),
        ratio(F.coalesce("answered", zero), hrs).alias("answered_per_hour"),
        ratio(F.coalesce("recovery", F.lit(0).cast(MONEY)), hrs).alias("recovery_per_hour"))


FEATURE_TABLE_COLS = ["account_id", "risk_segment", "loan_type", "dpd", "outstanding_amount",
                      "principal_amount", "status",
                      "call_count", "answered_count", "attempt_count", "contact_rate",
                      "last_call_at", "days_since_last_call",
                      "sms_messages", "whatsapp_messages", "whatsapp_read", "last_sms_at",
                      "last_whatsapp_at", "digital_engaged",
                      "ptp_created", "ptp_kept", "ptp_broken", "ptp_per_attempt", "kept_rate",
                      "successful_payments", "successful_amount", "last_payment_at",
                      "avg_days_touch_to_payment"]


def account_feature_table(spine: DataFrame, collection: DataFrame, digital: DataFrame,
                          ptp: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per spine account joining all feature groups (each already one row per account)."""
    joined = (spine.join(collection, "account_id", "left").join(digital, "account_id", "left")
                   .join(ptp, "account_id", "left").join(payment, "account_id", "left"))
    return joined.withColumn("successful_payments",
                             F.coalesce("successful_payments", F.lit(0).cast("bigint"))) \
                 .select(*FEATURE_TABLE_COLS)


# Raw tables behind the feature table; accounts, calls and payments carry their source order.
FEATURE_SOURCES = ("accounts", "calls", "call_attempts", "message_events", "promises_to_pay", "payments",
                   "field_visits")


def known_payments(tables: dict[str, DataFrame], golden_calls: DataFrame, as_of: str) -> DataFrame:
    """Successful payments with the days since their latest touch, from events before ``as_of`` only.

    Later events are left out before any other rule, so a later version of a payment cannot
    hide an earlier one.
    """
    def before(name: str, ts: str) -> DataFrame:
        return tables[name].filter(F.col(ts) < _ts(as_of))

    payments = g.golden_payments(before("payments", "event_at"), tables["accounts"])
    touches = a.interaction_timeline(golden_calls, before("message_events", "event_at"), before("field_visits", "visited_at"))
    return a.days_since_touch(payments.filter("is_valid_recovery = 1"), touches, 30)


def feature_table(tables: dict[str, DataFrame], as_of: str, spine: DataFrame | None = None,
                  golden_calls: DataFrame | None = None) -> DataFrame:
    """All features at ``as_of`` of the accounts of ``spine`` (of all accounts by default).

    ``golden_calls`` are those of ``tables``, if they are stored already; else they are built here.
    """
    spine = portfolio_features(tables["accounts"]) if spine is None else spine
    attempts = tables["call_attempts"]
    # Copies of a call share its time, so late calls can be left out before or after the copies.
    calls = g.golden_calls(tables["calls"], tables["accounts"]) if golden_calls is None else golden_calls
    calls = calls.filter(F.col("event_at") < _ts(as_of))
    return account_feature_table(
        spine, collection_features(spine, calls, attempts, as_of),
        digital_features(spine, tables["message_events"], as_of),
        ptp_features(spine, tables["promises_to_pay"], attempts, as_of),
        payment_features(known_payments(tables, calls, as_of), as_of))
