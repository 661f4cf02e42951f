"""Dealing rows to tasks so that a task's share stays the same however large a table grows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

# Rows that one task sorts or aggregates at a time, and the tasks below which Spark's own number is left.
ROWS_PER_TASK = 200_000
FEW_TASKS = 16


def deal(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` together, in tasks of about ``ROWS_PER_TASK`` if ``rows`` are many.

    Without ``rows``, or with few, the session's settings decide how many tasks there are.
    """
    tasks = ceil((rows or 0) / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > FEW_TASKS else df.repartition(*keys)
