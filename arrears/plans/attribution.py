"""Payment attribution to customer touches (an association, not a causal effect).

Touches come from one stacked timeline of calls, SMS, WhatsApp and field visits. Each
successful payment is given its account's latest touch at or before the payment, found by
the bucketed as-of join; a window of N days then decides whether that touch counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import pct, whole_days_between
from arrears.operators.asof import EPOCH, asof_latest, running_total

NO_TOUCH = "NO_PRIOR_INTERACTION"
# Touch channels of the timeline.
CHANNELS = ("CALL", "SMS", "WHATSAPP", "FIELD_VISIT")
TOUCH_COLS = ["account_id", "channel", "touch_at", "touch_id", "agent_id", "campaign_id",
              "vendor_id"]


def interaction_timeline(golden_calls: DataFrame, messages: DataFrame,
                         visits: DataFrame) -> DataFrame:
    """Every customer touch: calls (UTC time), sent messages (once per message), visits made."""
    null_s = F.lit(None).cast("string")
    calls = golden_calls.select("account_id", F.lit("CALL").alias("channel"),
                                F.col("event_at_utc").alias("touch_at"),
                                F.col("call_id").alias("touch_id"), "agent_id", "campaign_id",
                                "vendor_id")
    sent = (messages.filter(F.col("delivery_status") == "SENT")
                    .select("account_id", "channel", F.col("event_at").alias("touch_at"),
                            F.col("message_id").cast("string").alias("touch_id"),
                            null_s.alias("agent_id"), null_s.alias("campaign_id"),
                            null_s.alias("vendor_id"))
                    .dropDuplicates(["touch_id"]))
    made = visits.filter(F.col("visited_at").isNotNull()).select(
        "account_id", F.lit("FIELD_VISIT").alias("channel"), F.col("visited_at").alias("touch_at"),
        F.col("visit_id").alias("touch_id"), "agent_id", null_s.alias("campaign_id"),
        null_s.alias("vendor_id"))
    return (calls.unionByName(sent).unionByName(made)
                 .filter(F.col("account_id").isNotNull() & F.col("touch_at").isNotNull()))


def latest_prior_touch(valid_payments: DataFrame, touches: DataFrame) -> DataFrame:
    """Each successful payment with its account's latest touch at or before it (no window).

    Ties on the touch time go to the alphabetically first channel, then touch id. Touches are counted
    first, so they should be stored.
    """
    pays = valid_payments.select("payment_id", "account_id",
                                 F.col("event_at_utc").alias("pay_at"), "amount")
    joined = asof_latest(pays, touches, ["account_id"], "pay_at", "touch_at",
                         ["channel", "touch_id", "agent_id", "campaign_id", "vendor_id"],
                         prefer=["channel", "touch_id"], match="touch", rows=touches.count())
    return joined.select("payment_id", "account_id", "pay_at", "amount", "touch.*")


def apply_window(prior: DataFrame, window_days: int | None) -> DataFrame:
    """Keep a prior touch only when it lies within ``window_days`` before the payment."""
    within = F.col("touch_at").isNotNull()
    if window_days is not None:
        start = F.col("pay_at") - F.make_dt_interval(F.lit(window_days))
        within = within & (F.col("touch_at") >= start)
    def keep(c: str):
        return F.when(within, F.col(c))

    return prior.select(
        "payment_id", "account_id", "pay_at", "amount",
        F.when(within, F.col("channel")).otherwise(F.lit(NO_TOUCH)).alias("channel"),
        keep("touch_id").alias("touch_id"), keep("touch_at").alias("touch_at"),
        keep("agent_id").alias("agent_id"), keep("campaign_id").alias("campaign_id"),
        keep("vendor_id").alias("vendor_id"),
        F.when(within, whole_days_between("touch_at", "pay_at")).alias("days_since_touch"))


def latest_touch(valid_payments: DataFrame, touches: DataFrame, window_days: int = 30) -> DataFrame:
    return apply_window(latest_prior_touch(valid_payments, touches), window_days)


def days_since_touch(valid_payments: DataFrame, touches: DataFrame, window_days: int = 30) -> DataFrame:
    """Each successful payment with the whole days since its account's latest touch inside the window.

    Touches at one time count alike here, so only their times are sorted and shuffled.
    """
    pays = valid_payments.select("payment_id", "account_id", F.col("event_at_utc").alias("pay_at"), "amount")
    joined = asof_latest(pays, touches, ["account_id"], "pay_at", "touch_at", [], match="touch")
    touched, start = F.col("touch.touch_at"), F.col("pay_at") - F.make_dt_interval(F.lit(window_days))
    return joined.select(*pays.columns, F.when(touched >= start, whole_days_between(touched, F.col("pay_at"))).alias("days_since_touch"))


def _with_total(df: DataFrame, measures: dict[str, str], by: list[str]) -> DataFrame:
    """Add totals over ``by`` groups (all rows when empty) to each row of a small table."""
    # Totals are window sums over the small per-group table (one row per channel and window).
    w = Window.partitionBy(*by)
    for out, src in measures.items():
        df = df.withColumn(out, F.sum(src).over(w))
    return df


def attribution_summary(attributed: DataFrame) -> DataFrame:
    """Payments, recovery and value share per channel, plus overall touch coverage."""
    per = (attributed.groupBy("channel")
                     .agg(F.count(F.lit(1)).alias("payments"),
                          F.sum("amount").cast("decimal(28,2)").alias("recovery"),
                          F.count_if(F.col("channel") != NO_TOUCH).alias("__touched")))
    tot = _with_total(per, {"__total_rec": "recovery", "__total_pay": "payments",
                            "__total_touched": "__touched"}, [])
    return tot.select("channel", "payments", "recovery",
                      pct("recovery", "__total_rec").alias("share_pct"),
                      pct("__total_touched", "__total_pay").alias("coverage_pct"))


def attribution_sensitivity(prior: DataFrame, windows: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Latest-touch channel shares for several windows from one as-of pass."""
    def channel_within(days: int) -> Column:
        inside = F.col("touch_at") >= F.col("pay_at") - F.make_dt_interval(F.lit(days))
        return F.struct(F.lit(days).alias("window_days"),
                        F.when(inside, F.col("channel")).otherwise(F.lit(NO_TOUCH)).alias("channel"))

    per = (prior.select("amount", F.inline(F.array(*map(channel_within, windows))))
                .groupBy("window_days", "channel")
                  .agg(F.count(F.lit(1)).alias("payments"),
                       F.sum("amount").cast("decimal(28,2)").alias("recovery")))
    tot = _with_total(per, {"__total": "recovery"}, ["window_days"])
    return tot.select("window_days", "channel", "payments", "recovery",
                      pct("recovery", "__total").alias("share_pct"))


def any_touch(valid_payments: DataFrame, touches: DataFrame,
              window_days: int | None = None) -> DataFrame:
    """Per channel: payments with at least one touch of that channel at or before the payment
    (and within ``window_days`` when given). Shares overlap across channels.

    The latest same-channel touch decides: some touch lies in the window exactly when the
    latest one at or before the payment does. Payments are expanded once per channel (a fixed
    factor of four) and matched with the as-of join keyed by account and channel.
    """
    pays = valid_payments.select("payment_id", "account_id",
                                 F.col("event_at_utc").alias("pay_at"), "amount")
    per_channel = pays.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in CHANNELS])))
    joined = asof_latest(per_channel, touches, ["account_id", "channel"], "pay_at", "touch_at",
                         ["touch_id"], match="touch")
    hit = F.col("touch").isNotNull()
    if window_days is not None:
        hit = hit & (F.col("touch.touch_at")
                     >= F.col("pay_at") - F.make_dt_interval(F.lit(window_days)))
    flagged = joined.select("payment_id", "channel", "amount", hit.alias("hit"))
    per = (flagged.groupBy("channel")
                  .agg(F.count_if("hit").alias("payments"),
                       F.coalesce(F.sum(F.when(F.col("hit"), F.col("amount"))),
                                  F.lit(0)).cast("decimal(28,2)").alias("recovery"),
                       F.sum("amount").cast("decimal(28,2)").alias("__total"),
                       F.count(F.lit(1)).alias("__n")))
    return per.select("channel", F.lit(window_days).cast("int").alias("window_days"),
                      "payments", "recovery",
                      pct("recovery", "__total").alias("value_share_pct"),
                      pct("payments", "__n").alias("payment_share_pct"))


def _mirrored(ts: str) -> Column:
    """The time as far before 1970 as ``ts`` is after it, so that later times come first."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    return epoch - (F.col(ts) - epoch)


def contact_paths(valid_payments: DataFrame, touches: DataFrame, window_days: int = 30) -> DataFrame:
    """Per payment, the channels that touched its account in the window before it, in order of
    their first touch there, with the number of touches and the time of the first.

    No payment is paired with its touches. Touches are numbered per account and channel; two as-of
    joins then give the last touch up to the payment and the first one from the window's start,
    and their numbers give the count.
    """
    by = ["account_id", "channel"]
    numbered = running_total(touches.select(*by, "touch_at", "touch_id", F.lit(1).alias("one")), by, "touch_at", "one",
                             "touch_id", "nth").withColumns({"back": -F.col("nth"), "mirrored": _mirrored("touch_at")})
    window = F.make_dt_interval(F.lit(window_days))
    pays = valid_payments.select("payment_id", "account_id", F.col("event_at_utc").alias("pay_at"), "amount",
                                 F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"))
    last = asof_latest(pays, numbered, by, "pay_at", "touch_at", ["nth", "back"], prefer=["back"], match="last")
    opened = last.withColumn("opens", F.col("pay_at") - window).withColumn(
        "mirrored_opens", F.when(F.col("last.touch_at") >= F.col("opens"), _mirrored("opens")))
    both = asof_latest(opened, numbered, by, "mirrored_opens", "mirrored", ["touch_at", "nth"], prefer=["nth"], match="first")
    met = F.when(F.col("first").isNotNull(), F.struct(F.col("first.touch_at").alias("at"), "channel"))
    return (both.groupBy("payment_id", "pay_at", "amount")
                .agg(F.sort_array(F.collect_list(met)).alias("met"),       # at most one entry per channel
                     F.coalesce(F.sum(F.col("last.nth") - F.col("first.nth") + 1), F.lit(0)).alias("touches"))
                .select("payment_id", "pay_at", "amount", "touches", F.get("met", F.lit(0))["at"].alias("first_touch_at"),
                        F.when(F.size("met") > 0, F.array_join("met.channel", " > ")).otherwise(NO_TOUCH).alias("path")))


def payment_contact_paths(paths: DataFrame) -> DataFrame:
    """Payments, recovery and value share per contact path, with mean touches and days to payment."""
    days = F.timestamp_diff("MICROSECOND", F.col("first_touch_at"), F.col("pay_at")) / 86_400_000_000
    per = paths.groupBy("path").agg(F.count(F.lit(1)).alias("payments"),
                                    F.sum("amount").cast("decimal(28,2)").alias("recovery"),
                                    F.avg("touches").alias("avg_touches"), F.avg(days).alias("avg_days_to_payment"))
    return _with_total(per, {"__total": "recovery"}, []).select(
        "path", "payments", "recovery", pct("recovery", "__total", None).alias("share_pct"), "avg_touches", "avg_days_to_payment")


def attribution_by_month(attributed: DataFrame) -> DataFrame:
    """Latest-touch payments, recovery and value share per payment month and channel."""
    per = (attributed.groupBy(F.trunc(F.to_date("pay_at"), "month").alias("month"), "channel")
                     .agg(F.count(F.lit(1)).alias("payments"),
                          F.sum("amount").cast("decimal(28,2)").alias("recovery")))
    tot = _with_total(per, {"__total": "recovery"}, ["month"])
    return tot.select("month", "channel", "payments", "recovery",
                      pct("recovery", "__total").alias("share_pct"))


def promise_payment_match(promises: DataFrame, valid_payments: DataFrame) -> DataFrame:
    """Each promise with the successful payments made on its account from its creation to the
    end of its promised date, and whether that money covers the promised amount.

    Paid amount = C(end) - C(created_at), where C(t) is the account's cumulative recovery
    strictly before t, read with the as-of join from a running total. No promise is paired
    with individual payments.
    """
    pays = valid_payments.select("account_id", F.col("event_at_utc").alias("pay_at"), "payment_id",
                                 F.col("amount").cast("decimal(28,2)").alias("amount"))
    cum = (running_total(pays, ["account_id"], "pay_at", "amount", "payment_id", "cum")
           .withColumn("neg_cum", -F.col("cum")))
    tick = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.000001))
    base = (promises.distinct()
                    .withColumn("__start", F.col("created_at") - tick)
                    .withColumn("__end", F.col("promised_at") + F.make_dt_interval(F.lit(1)) - tick))

    def cumulative_at(df: DataFrame, t: str, name: str) -> DataFrame:
        j = asof_latest(df, cum, ["account_id"], t, "pay_at", ["cum", "neg_cum"],
                        prefer=["neg_cum"], match="__m")
        return j.withColumn(name, F.coalesce(F.col("__m.cum"), F.lit(0).cast("decimal(38,2)"))).drop("__m")

    both = cumulative_at(cumulative_at(base, "__start", "__c0"), "__end", "__c1")
    paid = F.when(F.col("promised_at").isNotNull() & F.col("created_at").isNotNull(),
                  (F.col("__c1") - F.col("__c0")).cast("decimal(28,2)"))
    out = both.withColumn("paid_amount", paid)
    kept = (F.col("paid_amount") >= F.col("promised_amount")) & (F.col("promised_amount") > 0)
    return out.select("ptp_id", "account_id", "created_at", "promised_at", "promised_amount", "status",
                      "paid_amount", F.coalesce(kept, F.lit(False)).alias("kept_by_payment"))
