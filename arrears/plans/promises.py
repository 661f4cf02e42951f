"""Promises to pay whose date passes without the promised money.

A promise is judged by what was known at the midnight that ends its date: the payments received
before it, each in the version that then was the best. So the verdict is the same whenever it is
computed, and later arrivals do not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import completeness_score, is_valid_recovery
from arrears.operators.dedup import exact_duplicate_survivors
from arrears.operators.links import master_borrower, resolve_borrower
from arrears.plans.golden import PAYMENT_COLS, PAYMENT_SCORED
from arrears.sources.tables import SOURCE_ROW

MONEY = "decimal(28,2)"


def known_recovery_changes(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Golden recovery as changes: what each arrival adds to an account's payments of a time.

    A better version of a payment takes back the amount of the version that it replaces. The changes
    received before any moment add up to the golden payments of that moment. ``first_received_at`` is
    when the payment was first heard of, in any version.
    """
    rows = resolve_borrower(exact_duplicate_survivors(payments, PAYMENT_COLS), master_borrower(accounts))
    rank = F.struct(completeness_score(PAYMENT_SCORED).alias("score"), F.col("event_at").alias("at"),
                    (-F.col(SOURCE_ROW)).alias("row"))
    kept = F.struct("account_id", "event_at", F.when(is_valid_recovery() == 1, F.col("amount")).alias("amount"))
    arrivals = Window.partitionBy("payment_id").orderBy("ingested_at", SOURCE_ROW)
    best = F.max(F.struct(rank.alias("rank"), kept.alias("kept"))).over(arrivals)
    seen = (rows.filter("payment_id IS NOT NULL AND ingested_at IS NOT NULL").withColumn("now", best)
                .withColumn("first_received_at", F.min("ingested_at").over(arrivals))
                .withColumn("before", F.lag("now").over(arrivals)).filter(~F.col("now").eqNullSafe(F.col("before"))))
    changes = F.array(F.struct("now.kept.*", F.lit(1).alias("sign")), F.struct("before.kept.*", F.lit(-1).alias("sign")))
    return (seen.select("ingested_at", "first_received_at", F.inline(changes)).filter("amount IS NOT NULL")
                .select("account_id", "event_at", "ingested_at", "first_received_at", (F.col("amount") * F.col("sign")).cast(MONEY).alias("amount")))


def judged_promises(promises: DataFrame, payments: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Every promise due by ``as_of``, with the money paid for it in time and whether it is ``broken``.

    Money counts from the promise's creation to the end of its date. Changes are added up per
    account, day paid and day received before they meet the promises, so a busy account does not pair
    every promise with every payment; single changes matter only on the day of creation.
    """
    due = promises.distinct().filter("promised_at IS NOT NULL AND NOT status <=> 'CANCELLED'").withColumn(
        "due_at", (F.to_date("promised_at") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz"))
    due = due.filter(F.col("due_at") <= F.lit(as_of).cast("timestamp_ntz")).withColumn(
        "promise", F.sha2(F.to_json(F.struct(*promises.columns)), 256))
    changes = known_recovery_changes(payments, accounts).withColumns(
        {"paid_on": F.to_date("event_at"), "known_on": F.to_date("ingested_at")})
    daily = changes.groupBy("account_id", "paid_on", "known_on").agg(F.sum("amount").alias("amount"))
    created, last = F.to_date("created_at"), F.date_sub(F.to_date("due_at"), 1)
    in_time = F.col("known_on") < F.to_date("due_at")
    own = due.select("promise", "account_id", "created_at", "due_at")
    later = (own.filter(created < last).withColumn("paid_on", F.explode(F.sequence(F.date_add(created, 1), last)))
                .join(daily, ["account_id", "paid_on"]).filter(in_time))
    same_day = (own.filter(created <= last).withColumn("paid_on", created).join(changes, ["account_id", "paid_on"])
                   .filter(in_time & (F.col("event_at") >= F.col("created_at"))))
    paid = (later.select("promise", "amount").unionByName(same_day.select("promise", "amount"))
                 .groupBy("promise").agg(F.sum("amount").cast(MONEY).alias("paid_amount")))
    judged = due.join(paid, "promise", "left").withColumn("paid_amount", F.coalesce("paid_amount", F.lit(0)).cast(MONEY))
    short = F.when(F.col("promised_amount").isNull(), F.col("paid_amount") == 0).otherwise(F.col("paid_amount") < F.col("promised_amount"))
    return judged.select("promise", "ptp_id", "account_id", "agent_id", "due_at", "promised_amount", "paid_amount",
                         (F.col("promised_amount") - F.col("paid_amount")).cast("decimal(18,2)").alias("shortfall"),
                         short.alias("broken"))
