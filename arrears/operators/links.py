"""Joins between entities: borrower resolution, link flags, integrity and reach.

None of these joins is forced to broadcast: accounts and borrowers grow with the data, so
the planner picks broadcast or sort-merge at run time, and adaptive execution splits the
very busy accounts that skew event-to-account joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def master_borrower(accounts: DataFrame, key: str = "account_id",
                    borrower: str = "borrower_id", out: str = "master_borrower_id") -> DataFrame:
    """Per account: its single distinct non-null borrower, else null (none or several)."""
    return (accounts.filter(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.when(F.min(borrower) == F.max(borrower), F.min(borrower)).alias(out)))


def resolve_borrower(events: DataFrame, master: DataFrame, key: str = "account_id",
                     borrower: str = "borrower_id",
                     master_col: str = "master_borrower_id") -> DataFrame:
    """Resolve each event's borrower from the account master.

    Adds ``borrower_resolution_rule``, replaces ``borrower_id`` by the master borrower when there
    is one (else keeps the event's), and adds ``borrower_id_mismatch_flag`` (both set and
    different), ``account_missing_flag`` (no master borrower) and ``raw_borrower_id``.
    """
    joined = events.withColumnRenamed(borrower, "raw_borrower_id").join(master, key, "left")
    m, raw = F.col(master_col), F.col("raw_borrower_id")
    return (joined
            .withColumn("borrower_resolution_rule",
                        F.when(m.isNotNull(), F.lit("account_master"))
                         .otherwise(F.lit("raw_event_borrower")))
            .withColumn(borrower, F.coalesce(m, raw))
            .withColumn("borrower_id_mismatch_flag",
                        F.when(m.isNotNull() & raw.isNotNull() & (m != raw), 1).otherwise(0))
            .withColumn("account_missing_flag", F.when(m.isNull(), 1).otherwise(0))
            .drop(master_col))


def link_flags(child: DataFrame, parent: DataFrame, fk: str, pk: str,
               missing: str = "link_missing", unresolved: str = "link_unresolved") -> DataFrame:
    """Tell a missing foreign key (null) from one that is set but matches no parent key.

    Keeps every child row. The parent side is reduced to its distinct keys first, so a
    repeated parent key cannot multiply child rows.
    """
    parents = (parent.select(F.col(pk).alias("__pk")).filter(F.col("__pk").isNotNull())
                     .distinct().withColumn("__hit", F.lit(True)))
    joined = child.join(parents, F.col(fk) == F.col("__pk"), "left")
    return (joined.withColumn(missing, F.col(fk).isNull())
                  .withColumn(unresolved, F.col(fk).isNotNull() & F.col("__hit").isNull())
                  .drop("__pk", "__hit"))


def broken_link_counts(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                       relationship: str) -> DataFrame:
    """One row: child rows, missing, unresolved and broken links of one relationship."""
    flagged = link_flags(child.select(fk), parent, fk, pk, "__m", "__u")
    return flagged.agg(
        F.lit(relationship).alias("relationship"),
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if("__m").alias("missing_links"),
        F.count_if("__u").alias("unresolved_links"),
    ).withColumn("broken_links", F.col("missing_links") + F.col("unresolved_links"))


def activity_reach(population: DataFrame, activity: DataFrame, key: str,
                   flag: str) -> DataFrame:
    """Population keys (distinct, non-null) with a boolean: does any activity row carry the key?"""
    keys = population.select(key).filter(F.col(key).isNotNull()).distinct()
    touched = activity.select(key).filter(F.col(key).isNotNull()).distinct() \
                      .withColumn(flag, F.lit(True))
    return (keys.join(touched, key, "left")
                .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
