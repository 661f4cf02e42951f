"""As-of join: for each left row, the latest right row at or before it on the same keys.

Spark has no as-of join operator, and a range join on a busy key is quadratic. This one is
composed of windows and an aggregate, with no pairwise expansion:

1. Left and right rows are stacked into one timeline and cut into time buckets (hours by
   default) per key. Inside a bucket, a running ``last(..., ignorenulls)`` carries the latest
   right row forward to every left row after it (right rows sort first on equal times).
2. Each (key, bucket) gets its best right row from an aggregate (``min_by`` on a sort key). Rows
   are dealt by bucket first, so a task sorts its share of the buckets, not a whole input split.
3. A window over the bucket summaries per key (one row per bucket, not per event) gives,
   for each bucket, the best right row of all earlier buckets.
4. A left row's match is its in-bucket match, else the earlier-bucket one.

Because every window is partitioned by (key, bucket) or runs over bucket summaries, one very
busy key is spread over as many tasks as it has buckets instead of landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.dealing import deal

EPOCH = "1970-01-01 00:00:00"


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def asof_latest(left: DataFrame, right: DataFrame, by: list[str], left_time: str,
                right_time: str, right_cols: list[str], prefer: list[str] | None = None,
                match: str = "match", bucket_unit: str = "HOUR", rows: int | None = None) -> DataFrame:
    """Attach to every left row a struct ``match`` of the latest right row with
    ``right_time <= left_time`` and equal ``by`` keys (null when none).

    ``right_cols`` are carried in the struct (``right_time`` is always included). Among right
    rows at the same time, the one with the smallest ``prefer`` values wins. Left rows with a
    null time or key get no match. ``rows`` is the number of right rows, if known: it sets how many
    tasks share them.
    """
    prefer = prefer or []
    carried = [right_time] + [c for c in right_cols if c != right_time]
    epoch = F.lit(EPOCH).cast("timestamp_ntz")

    def bucket_of(t: Column) -> Column:
        return F.timestamp_diff(bucket_unit, epoch, t)

    keys_set = F.lit(True)
    for b in by:
        keys_set = keys_set & F.col(b).isNotNull()

    r = (right.filter(F.col(right_time).isNotNull() & keys_set)
              .select(*by, F.col(right_time).alias("__t"),
                      *[F.col(p).alias(f"__p{i}") for i, p in enumerate(prefer)],
                      F.struct(*carried).alias("__r")))
    r_type = r.schema["__r"].dataType
    lt = left.select(*[F.col(b) for b in by], F.col(left_time).alias("__t"),
                     F.struct(*left.columns).alias("__l"))
    usable = F.col("__t").isNotNull() & keys_set
    lt_ok, lt_bad = lt.filter(usable), lt.filter(~usable)

    null_prefs = [F.lit(None).cast(right.schema[p].dataType).alias(f"__p{i}")
                  for i, p in enumerate(prefer)]
    timeline = (r.withColumn("__kind", F.lit(0))
                 .withColumn("__l", F.lit(None).cast(lt.schema["__l"].dataType))
                 .unionByName(lt_ok.select(*by, "__t", *null_prefs,
                                           F.lit(None).cast(r_type).alias("__r"),
                                           F.lit(1).alias("__kind"), "__l"))
                 .withColumn("__b", bucket_of(F.col("__t"))))
    if rows:
        timeline = deal(timeline, [*by, "__b"], rows)

    # 1. in-bucket carry: right rows first on equal times, the preferred right row last.
    order = [F.col("__t"), F.col("__kind")] + [F.col(f"__p{i}").desc() for i in range(len(prefer))]
    w_in = (Window.partitionBy(*by, "__b").orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried_in = (timeline.withColumn("__in", F.last("__r", ignorenulls=True).over(w_in))
                          .filter(F.col("__kind") == 1)
                          .select(*by, "__b", "__l", "__in"))

    # 2. best right row per (key, bucket): latest time, then smallest preference values.
    sort_key = F.struct(-_micros(F.col("__t")), *[F.col(f"__p{i}") for i in range(len(prefer))])
    summary = (deal(r.withColumn("__b", bucket_of(F.col("__t"))), [*by, "__b"], rows)
                .groupBy(*by, "__b").agg(F.min_by("__r", sort_key).alias("__best")))

    # 3. best of all earlier buckets, kept only for buckets that hold left rows.
    left_buckets = (carried_in.select(*by, "__b").distinct()
                              .withColumn("__best", F.lit(None).cast(r_type))
                              .withColumn("__is_left", F.lit(True)))
    w_prev = (Window.partitionBy(*by).orderBy("__b")
                    .rangeBetween(Window.unboundedPreceding, -1))
    buckets = summary.withColumn("__is_left", F.lit(False)).unionByName(left_buckets)
    earlier = ((deal(buckets, by, rows) if rows else buckets)
                      .withColumn("__prev", F.last("__best", ignorenulls=True).over(w_prev))
                      .filter("__is_left")
                      .select(*by, "__b", "__prev"))

    # 4. combine; left rows without a usable time or key come back unmatched.
    matched = (carried_in.join(earlier, [*by, "__b"], "left")
                         .select("__l", F.coalesce("__in", "__prev").alias(match)))
    out = matched.unionByName(lt_bad.select("__l", F.lit(None).cast(r_type).alias(match)))
    return out.select("__l.*", match)


def running_total(df: DataFrame, by: list[str], ts: str, value: str, order: str,
                  out: str = "running_total", bucket_unit: str = "DAY") -> DataFrame:
    """Running sum of ``value`` per key in (``ts``, ``order``) order, including the current row.

    Computed per time bucket: a window inside each (key, bucket) plus the totals of earlier
    buckets from a window over one row per bucket, so a very busy key is not one task.
    """
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    b = df.withColumn("__b", F.timestamp_diff(bucket_unit, epoch, F.col(ts)))
    w_in = (Window.partitionBy(*by, "__b").orderBy(ts, order)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = b.groupBy(*by, "__b").agg(F.sum(value).alias("__bucket_total"))
    w_prev = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*by, "__b", F.coalesce(F.sum("__bucket_total").over(w_prev),
                                                  F.lit(0)).alias("__before"))
    return (b.withColumn("__in", F.sum(value).over(w_in))
             .join(before, [*by, "__b"])
             .withColumn(out, F.col("__before") + F.col("__in"))
             .drop("__b", "__in", "__before"))
