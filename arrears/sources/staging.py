"""Typed staging load of a raw source.

The source is read with its declared schema: the file schema must match it exactly (names,
order and types), otherwise the load fails before any row is written. Rows are numbered in
source order and tagged with their file; nothing is trimmed, recased or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.sources.tables import (
    SOURCE_ROW,
    check_schema,
    read_table,
    schema_of,
    with_source_order,
)


def staging_load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw rows of ``name`` with ``source_row_number`` and ``source_file``."""
    df = read_table(spark, root, name)
    check_schema(df, schema_of(name), name)
    return with_source_order(df, SOURCE_ROW, file_column="source_file")
