"""Alerts for promises to pay, from streams of promises and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import incremental as inc
from arrears.plans.promises import judged_promises
from arrears.sources.tables import SOURCE_ROW, schema_of
from arrears.sources.versions import compact, put_rows, read_rows, table_exists
from arrears.streaming.golden_streams import batch_key, file_stream, log_batch, numbered_batch


def receive(spark: SparkSession, folder: str, table: str, state: str, max_files_per_trigger: int | None = None) -> None:
    """Take all files of ``table`` that landed in ``folder`` since the last call into ``state``.

    Progress is kept in a checkpoint under ``state``; a batch that is done again replaces itself.
    """
    own = f"{state}/{table}"

    def stage(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            key = batch_key(spark, batch_id)
            numbered = numbered_batch(spark, own, batch, key)
            inc.stage_batch(numbered, f"{own}/staging", key)
            log_batch(spark, own, key, numbered.count())

    (file_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(stage)
     .option("checkpointLocation", f"{own}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def raise_alerts(spark: SparkSession, state: str, accounts: DataFrame, as_of: str) -> None:
    """Judge every received promise whose date has passed by ``as_of`` and that was not judged before.

    Verdicts become visible together with the fact that they were made, so a stop at any moment
    neither loses an alert nor repeats one.
    """
    received = {}
    for table in ("promises_to_pay", "payments"):
        rows = spark.createDataFrame([], schema_of(table).add(SOURCE_ROW, "long"))
        received[table] = inc.staged(spark, f"{state}/{table}/staging", rows)
    promises = received["promises_to_pay"].drop(SOURCE_ROW)
    verdicts, path = judged_promises(promises, received["payments"], accounts, as_of), f"{state}/judged"
    if table_exists(spark, path):
        verdicts = verdicts.join(read_rows(spark, path).select("promise"), "promise", "left_anti")
    put_rows(spark, path, "promise", verdicts)
    compact(spark, path, inc.MOST_VERSIONS)


def alerts(spark: SparkSession, state: str) -> DataFrame:
    """All alerts raised so far, one per broken promise."""
    return read_rows(spark, f"{state}/judged").filter("broken").drop("promise", "broken")
