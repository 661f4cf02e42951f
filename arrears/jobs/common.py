"""Shared readers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import golden as g
from arrears.sources.tables import read_ordered, read_table


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_ordered(spark, root, name)


def golden_payments_df(spark: SparkSession, root: str) -> DataFrame:
    return g.golden_payments(ordered(spark, root, "payments"), raw(spark, root, "accounts"), raw(spark, root, "payments").count())


def golden_calls_df(spark: SparkSession, root: str) -> DataFrame:
    return g.golden_calls(ordered(spark, root, "calls"), raw(spark, root, "accounts"), raw(spark, root, "calls").count())


def valid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Golden payments that count as recovery."""
    return golden_payments_df(spark, root).filter("is_valid_recovery = 1")
