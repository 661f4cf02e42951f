"""Intermediate tables in the cluster's shared folder.

A written table is computed once, is read by later steps without its lineage and outlives any
lost executor. Each call writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrears.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return the written table."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
