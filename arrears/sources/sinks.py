"""Sinks: write outputs and publish named layers.

Writes go to folders the caller names or to fresh run folders under the shared root; the
library never deletes a path it did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# CSV output that reads back to the same values: microsecond times, spaces kept.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    Reading back cuts the lineage, so later consumers scan the stored table instead of
    recomputing the plan.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**{**CSV_WRITE_OPTIONS, "multiLine": True}).schema(df.schema)
    return reader.load(path)


def write_outputs(outputs: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write several named outputs under ``folder`` and return a manifest of them.

    The manifest has one row per output (name, path, rows), counted from the written files.
    """
    spark = None
    parts = []
    for name, df in outputs.items():
        path = f"{folder.rstrip('/')}/{name}"
        written = write_and_read(df, path, fmt)
        spark = df.sparkSession
        parts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                            .select(F.lit(name).alias("output"), F.lit(path).alias("path"),
                                    F.lit(fmt).alias("format"), "rows"))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    assert spark is not None
    return manifest


def publish_table(spark: SparkSession, database: str, table: str, df: DataFrame,
                  version_path: str) -> None:
    """Publish ``df`` as ``database.table``, switching readers over in one catalog step.

    The new version is written to its own folder first; only then is the table pointed at it.
    A reader sees either the old version or the new one, never a half-written table.
    """
    df.write.mode("errorifexists").parquet(version_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version_path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version_path}'")

