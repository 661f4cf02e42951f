"""Intervals for ratio KPIs, by drawing whole accounts again and again.

A KPI of a month is a sum over accounts divided by another. Each replicate gives every account a
Poisson weight with mean one, which draws accounts with replacement in a single pass: the weight
depends only on the account, the replicate and the seed, so all rows of an account, wherever they
are, are drawn together. Sums are in whole numbers and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import month_start
from arrears.plans.experiments import CONTROL, TREATMENT
from arrears.plans.metrics import account_profile

REPLICATES = 500
MICRO = 1_000_000        # money is added up in millionths, as whole numbers
# Highest fractions of a uniform draw that give a Poisson weight of 0, 1, 2 and so on.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 20)], dtype=float))
# Weights by the first 16 bits of a draw; -1 where they do not settle it.
_LOW = np.searchsorted(_POISSON, np.arange(1 << 16) / (1 << 16), side="right")
_HIGH = np.searchsorted(_POISSON, np.arange(1, (1 << 16) + 1) / (1 << 16), side="right")
_WEIGHTS = np.where(_LOW == _HIGH, _LOW, -1).astype(np.int8)


def poisson_weights(draws: np.ndarray, replicates: int) -> np.ndarray:
    """A weight for each of the 64-bit ``draws`` (a row each) and each replicate."""
    x = draws.view(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    weights = _WEIGHTS[x >> np.uint64(48)]
    open_ = weights < 0
    weights[open_] = np.searchsorted(_POISSON, (x[open_] >> np.uint64(11)) * 2.0 ** -53, side="right")
    return weights


def _weighted_sums(weights: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per replicate, each times the weight in its row of ``weights``."""
    some = values != 0
    return values[some] @ weights[rows[some]].astype(np.int64)


def replicate_sums(parts: DataFrame, seed: int, replicates: int = REPLICATES) -> DataFrame:
    """Sums of ``y`` and ``x`` per ``kpi``, ``month`` and replicate.

    ``parts`` has a row per account, KPI and month, with whole numbers ``y`` and ``x``.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["kpi", "month"])
            keys = list(dict.fromkeys(cells := [tuple(c.values()) for c in cell.to_pylist()]))
            place = {k: i for i, k in enumerate(keys)}
            codes = np.array([place[c] for c in cells])
            order = np.argsort(codes, kind="stable")
            starts = np.searchsorted(codes[order], np.arange(len(keys)))
            draws, of = np.unique(batch.column(2).to_numpy()[order], return_inverse=True)
            weights = poisson_weights(draws, replicates)
            ends = [*starts[1:], len(order)]
            y, x = ([_weighted_sums(weights, of[a:b], values[a:b]) for a, b in zip(starts, ends, strict=True)]
                    for values in (batch.column(c).to_numpy()[order] for c in (3, 4)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.date32()),
                 pa.array(list(y), pa.list_(pa.int64())), pa.array(list(x), pa.list_(pa.int64()))], ["kpi", "month", "y", "x"])

    # Rows are dealt by account: tasks get equal shares, and an account's weights are drawn once a batch.
    drawn = (parts.select("kpi", "month", F.xxhash64(F.lit(seed), "account_id").alias("draw"), "y", "x")
                  .repartition("draw").sortWithinPartitions("draw"))
    sums = drawn.mapInArrow(draw, "kpi string, month date, y array<long>, x array<long>")
    return (sums.select("kpi", "month", F.posexplode(F.arrays_zip("y", "x")).alias("replicate", "s"))
                .groupBy("kpi", "month", "replicate").agg(F.sum("s.y").alias("y"), F.sum("s.x").alias("x")))


def kpi_parts(valid_payments: DataFrame, accounts: DataFrame, calls: DataFrame, attempts: DataFrame,
              promises: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each account adds to both sums of each KPI and month; the pilot has a KPI per arm."""
    def part(kpi: str, df: DataFrame, month: Column, y: Column, x: Column) -> DataFrame:
        return df.groupBy("account_id", month.alias("month")).agg(y.cast("long").alias("y"), x.cast("long").alias("x")).withColumn("kpi", F.lit(kpi))

    none, one = F.max(F.lit(0)), F.max(F.lit(1))
    money = F.sum(F.col("amount") * MICRO)
    span = valid_payments.agg(F.min(month_start("event_at")).alias("first"), F.max(month_start("event_at")).alias("last"))
    first, last = span.first()
    placed = account_profile(accounts).filter(month_start("opened_at") <= F.lit(last)).withColumn("month", F.explode(F.sequence(
        F.greatest(month_start("opened_at"), F.lit(first)), F.lit(last), F.expr("INTERVAL 1 MONTH"))))
    kept, broken = F.count_if(F.col("status") == "KEPT"), F.count_if(F.col("status") == "BROKEN")
    arm = F.when(F.col("arm") == TREATMENT, TREATMENT).otherwise(CONTROL)
    return reduce(DataFrame.unionByName, [
        part("recovery_per_eligible", valid_payments, month_start("event_at"), money, none),
        part("recovery_per_eligible", placed, F.col("month"), none, one),
        part("contact_rate", calls, month_start("event_at"), F.count_if(F.col("call_status") == "ANSWERED"), F.count(F.lit(1))),
        part("ptp_rate", promises, month_start("created_at"), one, none),
        part("ptp_rate", attempts, month_start("attempted_at"), none, one),
        part("ptp_kept_rate", promises, month_start("created_at"), kept, kept + broken),
        outcomes.select("account_id", F.lit(None).cast("date").alias("month"), F.round(
            (F.col("post_outcome") - F.col("pre_outcome")) * MICRO).cast("long").alias("y"), F.lit(1).cast("long").alias("x"), arm.alias("kpi")),
    ])


def kpi_intervals(values: DataFrame, sums: DataFrame) -> DataFrame:
    """``values`` (``kpi``, ``month``, ``value``) with the middle 95% of their replicates."""
    money = F.col("kpi").isin("recovery_per_eligible", TREATMENT, CONTROL)
    ratio = sums.withColumn("r", F.try_divide(F.col("y").cast("double"), F.col("x") * F.when(money, MICRO).otherwise(1)))
    arms = F.col("kpi").isin(TREATMENT, CONTROL)
    effect = (ratio.filter(arms).groupBy("replicate").agg(
        (F.max(F.when(F.col("kpi") == TREATMENT, F.col("r"))) - F.max(F.when(F.col("kpi") == CONTROL, F.col("r")))).alias("r"))
        .select(F.lit("pilot_effect").alias("kpi"), F.lit(None).cast("date").alias("month"), "r"))
    spread = (ratio.filter(~arms).select("kpi", "month", "r").unionByName(effect).groupBy("kpi", "month")
                   .agg(F.percentile("r", F.array(F.lit(0.025), F.lit(0.975))).alias("p")))
    v, s = values.alias("v"), spread.alias("s")
    joined = v.join(s, (F.col("v.kpi") == F.col("s.kpi")) & F.col("v.month").eqNullSafe(F.col("s.month")), "left")
    bound = lambda i: F.when(F.col("value").isNotNull(), F.get("p", F.lit(i)))
    return joined.select("v.kpi", "v.month", "value", bound(0).alias("low"), bound(1).alias("high"))
