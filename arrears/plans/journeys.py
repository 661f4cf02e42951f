"""Contact journeys: chains of touches that end in a payment or run out.

After a touch, the account's next touch within the window continues the journey and a payment ends
it; otherwise the journey is lost, unless its last touch is so recent that the window is still open
at the as-of time: such a journey is left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions.columns import pct

START, PAID, LOST = "START", "PAID", "LOST"


def journey_steps(valid_payments: DataFrame, touches: DataFrame, as_of: str, window_days: int) -> DataFrame:
    """Every touch and journey end before ``as_of``, with the account and the start of its ``journey``.

    ``state`` is the touch's channel, PAID or LOST, and ``came_from`` the state before it.

    Events are sorted per account and day only. What a day needs to know of the days around it is found
    among one row per day, so a busy account is spread over as many tasks as it has days.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    window = F.make_dt_interval(F.lit(window_days))
    event = lambda at, kind, state: [F.col("account_id"), F.col(at).alias("at"), F.lit(kind).alias("kind"), state.alias("state")]
    events = (touches.select(*event("touch_at", 0, F.col("channel")))
              .unionByName(valid_payments.select(*event("event_at_utc", 1, F.lit(PAID))))
              .filter(F.col("at") < cut).withColumn("day", F.to_date("at")))
    place = F.struct("at", "kind", "state")

    def follows(before: str, at: str) -> Column:
        """Whether the event at ``at`` continues or ends the journey of the one before it."""
        return F.coalesce((F.col(f"{before}.kind") == 0) & (F.col(at) <= F.col(f"{before}.at") + window), F.lit(False))

    in_day = Window.partitionBy("account_id", "day").orderBy("at", "kind", "state")
    seen = events.withColumns({"before": F.lag(place).over(in_day), "after": F.lead("at").over(in_day)})
    starts = F.col("before").isNotNull() & (F.col("kind") == 0) & ~follows("before", "at")
    seen = seen.withColumn("start", F.when(starts, F.col("at")))

    by_day = Window.partitionBy("account_id").orderBy("day")
    earlier, whole = (by_day.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    opens = (F.col("first.kind") == 0) & ~follows("day_before", "first.at")
    days = (seen.groupBy("account_id", "day").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("start").alias("start"))
                .withColumns({"day_before": F.lag("last").over(by_day), "day_after": F.lead("first.at").over(by_day)})
                .withColumn("opening", F.when(opens, F.col("first.at")))
                .withColumn("latest", F.coalesce("start", "opening")))
    # A journey that may still go on is the last one of its account.
    is_open = (F.col("end.kind") == 0) & (F.col("end.at") >= cut - window)
    days = (days.withColumns({"entered": F.coalesce("opening", F.last("latest", ignorenulls=True).over(earlier)),
                              "end": F.max("last").over(whole), "newest": F.max("latest").over(whole)})
                .select("account_id", "day", "day_before", "day_after", "entered", F.when(is_open, F.col("newest")).alias("open")))

    begun = F.last("start", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    linked = (seen.withColumn("begun", begun).join(days, ["account_id", "day"])
                  .withColumns({"before": F.coalesce("before", "day_before"), "after": F.coalesce("after", "day_after"),
                                "journey": F.coalesce("begun", "entered")})
                  .withColumn("goes_on", follows("before", "at"))
                  .filter("(kind = 0 OR goes_on) AND (open IS NULL OR journey < open)"))
    step = lambda state, came_from: F.struct(state.alias("state"), came_from.alias("came_from"))
    lost = (F.col("kind") == 0) & ~F.coalesce(F.col("after") <= F.col("at") + window, F.lit(False))
    return linked.select("account_id", "journey", F.inline(F.array_compact(F.array(
        step(F.col("state"), F.when(F.col("goes_on"), F.col("before.state")).otherwise(START)),
        F.when(lost, step(F.lit(LOST), F.col("state")))))))


def paid_chance(steps: dict[tuple[str, str], int], without: str | None = None) -> float:
    """Chance to reach PAID from START when steps are taken at their observed shares.

    Steps into the channel ``without`` lead to LOST instead.
    """
    states = sorted({a for a, _ in steps} - {START, without})
    names = [START, *states]
    left = {a: sum(n for (x, _), n in steps.items() if x == a) for a in names}
    share = lambda a, b: steps.get((a, b), 0) / left[a] if left[a] else 0.0
    among = np.array([[share(a, b) for b in names] for a in names])
    return float(np.linalg.solve(np.eye(len(names)) - among, [share(a, PAID) for a in names])[0])


def channel_removal_effect(spark: SparkSession, steps: DataFrame) -> DataFrame:
    """Share of paid journeys that would be lost without each channel, from ``journey_steps``."""
    channel = F.when(~F.col("state").isin(PAID, LOST), F.col("state"))
    counts = (steps.groupBy("account_id", "journey").agg(F.collect_set(channel).alias("channels"), F.max(F.col("state") == PAID).alias("paid"))
                   .select(F.explode("channels").alias("channel"), "paid").groupBy("channel")
                   .agg(F.count(F.lit(1)).alias("journeys"), F.count_if("paid").alias("paid_journeys")))
    # One row per pair of states: the number of channels bounds it.
    observed = {(r["came_from"], r["state"]): r["n"] for r in
                steps.groupBy("came_from", "state").agg(F.count(F.lit(1)).alias("n")).collect()}
    whole = paid_chance(observed)
    effects = [(c, 1 - paid_chance(observed, c) / whole if whole else None) for c in sorted({b for _, b in observed} - {PAID, LOST})]
    total = sum(e for _, e in effects if e)
    table = spark.createDataFrame([(c, e, total or None) for c, e in effects], "channel string, removal_effect double, total double")
    return counts.join(table, "channel").select("channel", "journeys", "paid_journeys", "removal_effect",
                                                pct("removal_effect", "total", None).alias("share_pct"))
