"""Streams that keep golden payments, golden calls and current account status up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.plans import golden as g
from arrears.plans import incremental as inc
from arrears.session import checkpoint_dir, shared_root
from arrears.sources.tables import SOURCE_ROW, schema_of
from arrears.sources.versions import compact, path_exists, put_rows


def file_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder`` with its declared schema.

    Each row keeps its file and in-file position so that source order can be rebuilt.
    """
    reader = spark.readStream.schema(schema_of(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(folder)
                  .withColumn("__file", F.col("_metadata.file_path"))
                  .withColumn("__row", F.col("_metadata.row_index")))


def number_batch(batch: DataFrame, before: int) -> DataFrame:
    """Give batch rows their source position, assuming files land in name order.

    Position = rows staged by earlier batches + rows of this batch's files with smaller names
    + index in file + 1. The per-file counts are one row per file.
    """
    per_file = batch.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    ordered = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("__file", (F.coalesce(F.sum("__rows").over(ordered), F.lit(0))
                                         + F.lit(before)).alias("__offset"))
    return (batch.join(offsets, "__file")
                 .withColumn(SOURCE_ROW, (F.col("__offset") + F.col("__row") + 1).cast("bigint"))
                 .drop("__file", "__row", "__offset"))


def _log_path(state: str) -> str:
    return f"{state}/batch_log"


def rows_before(spark: SparkSession, state: str) -> int:
    """Rows staged by all logged batches (read from the small batch log, not the history)."""
    if not path_exists(spark, _log_path(state)):
        return 0
    total = spark.read.parquet(_log_path(state)).agg(F.sum("rows")).first()[0]
    return int(total or 0)


def log_batch(spark: SparkSession, state: str, key: str, rows: int) -> None:
    """Record a staged batch once; a replayed batch is already logged and is skipped."""
    path = _log_path(state)
    if path_exists(spark, path) and \
            spark.read.parquet(path).filter(F.col("batch") == key).limit(1).count() > 0:
        return
    spark.createDataFrame([(key, rows)], "batch string, rows long").write.mode("append").parquet(path)


def numbered_batch(spark: SparkSession, state: str, batch: DataFrame, key: str) -> DataFrame:
    """The batch with source positions: reused from staging when the batch is a replay."""
    staging = f"{state}/staging"
    checkpoint_dir(spark, shared_root(spark) + "/checkpoints")
    if path_exists(spark, staging) and \
            spark.read.parquet(staging).filter(F.col("batch") == key).limit(1).count() > 0:
        # Checkpointed first: the refresh re-stages this batch into the partition it came from.
        staged = spark.read.parquet(staging).filter(F.col("batch") == key).drop("batch")
        return staged.checkpoint(eager=True)
    return number_batch(batch, rows_before(spark, state)).checkpoint(eager=True)


def batch_key(spark: SparkSession, batch_id: int) -> str:
    """Name of a batch that is the same in a replay and new under another checkpoint.

    Batch numbers start again from 0 with a new checkpoint, also at an old path, so the number alone
    would mistake new rows for a replay. Spark keeps a query's id in its checkpoint.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query}={batch_id}"


def payments_batch_handler(spark: SparkSession, state: str, accounts: DataFrame):
    """The ``foreachBatch`` function of the payments stream (idempotent per batch of a checkpoint)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        key = batch_key(spark, batch_id)
        numbered = numbered_batch(spark, state, batch, key)
        inc.refresh_golden_payments(spark, state, numbered, key, accounts)
        log_batch(spark, state, key, numbered.count())
        compact(spark, f"{state}/golden", inc.MOST_VERSIONS)

    return apply


def payments_stream(spark: SparkSession, folder: str, accounts: DataFrame, state: str,
                    checkpoint: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that maintains golden payments under ``state``; returns the query."""
    apply = payments_batch_handler(spark, state, accounts)

    stream = file_stream(spark, folder, "payments", file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def refresh_golden_calls(spark: SparkSession, state: str, batch: DataFrame, batch_id: str,
                         accounts: DataFrame) -> None:
    """Stage raw calls and upsert golden calls of every call id they touch."""
    staging = f"{state}/staging"
    inc.stage_batch(batch, staging, batch_id)
    ids = inc.staged(spark, staging, batch, batch_id).select("call_id").filter(F.col("call_id").isNotNull()).distinct()
    rebuilt = g.golden_calls(inc.staged(spark, staging, batch).join(ids, "call_id", "left_semi"), accounts)
    put_rows(spark, f"{state}/golden", "call_id", rebuilt, ids)


def calls_stream(spark: SparkSession, folder: str, accounts: DataFrame, state: str,
                 checkpoint: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that appends calls into golden calls; returns the query."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        key = batch_key(spark, batch_id)
        numbered = numbered_batch(spark, state, batch, key)
        refresh_golden_calls(spark, state, numbered, key, accounts)
        log_batch(spark, state, key, numbered.count())
        compact(spark, f"{state}/golden", inc.MOST_VERSIONS)

    stream = file_stream(spark, folder, "calls", file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def status_stream(spark: SparkSession, folder: str, state: str, checkpoint: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the stream that keeps each account's current status; returns the query."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("__file", "__row")
        if rows.isEmpty():
            return
        inc.current_status_upsert(spark, state, rows)

    stream = file_stream(spark, folder, "account_status_history", file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
