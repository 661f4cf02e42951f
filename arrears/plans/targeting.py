"""Whom to contact on a day: accounts that may be worked, by the money they are expected to pay.

The expected money is the chance to pay within the next period (see ``propensity``) times what
payers with as much outstanding paid in earlier periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import to_utc_strict
from arrears.operators.ranking import quantile_groups
from arrears.plans import propensity as pr
from arrears.plans.checks import account_current_status
from arrears.plans.clean import clean_calls

CLOSED = ("PAID", "CLOSED", "WRITEOFF")
CALLS_A_WEEK = 7
FEW = 20        # payers of all accounts that count with those of each outstanding band


def _at(date: str) -> Column:
    return F.lit(date).cast("date").cast("timestamp_ntz")


def workable_accounts(eligibility: DataFrame, history: DataFrame, date: str) -> DataFrame:
    """Accounts placed for work in the month of ``date`` and not closed when it begins.

    An account that the month lists both as eligible and as held is left out; one whose status
    nobody recorded counts as open.
    """
    month = F.trunc(F.lit(date).cast("date"), "month")
    placed = (eligibility.filter(F.col("eligible_month") == month).groupBy("account_id")
                         .agg(F.bool_and("is_eligible").alias("free")).filter("free").select("account_id"))
    closed = account_current_status(history, f"{date} 00:00:00").filter(F.col("status").isin(*CLOSED))
    return placed.join(closed, "account_id", "left_anti")


def calls_left(calls: DataFrame, date: str) -> DataFrame:
    """Outbound calls that each called account may still get, by those of the seven days before."""
    day = _at(date)
    # Local times lie within a day of UTC, so the scan can leave other weeks out.
    near = calls.filter((F.col("direction") == "OUTBOUND") & (F.col("ingested_at") < day)
                        & F.col("event_at").between(day - F.expr("INTERVAL 8 DAYS"), day + F.expr("INTERVAL 1 DAY")))
    at = to_utc_strict("event_at", "timezone")
    recent = clean_calls(near).filter((at >= day - F.expr("INTERVAL 7 DAYS")) & (at < day))
    return recent.groupBy("account_id").agg((CALLS_A_WEEK - F.count(F.lit(1))).cast("int").alias("calls_left"))


def with_amounts(described: DataFrame, valid_payments: DataFrame, date: str) -> DataFrame:
    """Add to described accounts what each paid in the period after the time of the description."""
    days = F.datediff(F.lit(date).cast("date"), F.to_date("event_at"))
    back = F.ceil(days / pr.PERIOD).cast("int")     # a payment on the first day of a period belongs to it
    paid = (valid_payments.filter(days <= pr.PERIOD * max(pr.PAST)).groupBy("account_id", back.alias("back"))
                          .agg(F.sum("amount").cast("double").alias("amount")))
    return described.join(paid, ["account_id", "back"], "left").fillna(0.0, ["amount"])


def payer_amounts(described: DataFrame) -> dict[int, float]:
    """Mean amount of a payer in a period, for each band of outstanding money; -1 holds that of all.

    Bands with few payers lean on the mean of all.
    """
    rows = (described.filter("back > 0 AND amount > 0").groupBy("outstanding")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).collect())
    mean = sum(r["amount"] for r in rows) / max(sum(r["n"] for r in rows), 1)
    return {-1: mean} | {r["outstanding"]: (r["amount"] + FEW * mean) / (r["n"] + FEW) for r in rows}


def expected_recovery(weights, amounts: dict[int, float]) -> Column:
    """Money that a described account is expected to pay in the next period, to the paisa."""
    amount = F.lit(amounts[-1])
    for band, mean in sorted(amounts.items()):
        amount = F.when(F.col("outstanding") == band, mean).otherwise(amount)
    return F.round(pr.chance(weights) * amount, 2)


def tested_estimates(described: DataFrame, counts) -> DataFrame:
    """How estimates learned without the latest past period matched what was paid in it.

    A row per tenth of its accounts, highest estimates first: ``tenth``, ``accounts``, ``expected``
    and ``paid`` (means per account).
    """
    weights = pr.fit_weights(counts[counts[:, 0] != pr.TESTED])
    amounts = payer_amounts(described.filter(F.col("back") != pr.TESTED))
    own = (described.filter(F.col("back") == pr.TESTED)
                    .select("account_id", "amount", expected_recovery(weights, amounts).alias("expected")))
    return (quantile_groups(own, "expected", "account_id", 10, "tenth").groupBy("tenth")
            .agg(F.count(F.lit(1)).alias("accounts"), F.avg("expected").alias("expected"), F.avg("amount").alias("paid")))
