"""Sources and sinks: CSV extracts, declared schemas, staging load, write and read back."""

import pytest
from pyspark.sql import functions as F

from arrears.sources.sinks import CSV_WRITE_OPTIONS, write_and_read
from arrears.sources.staging import staging_load
from arrears.sources.tables import check_schema, read_csv_table, read_ordered, read_table, schema_of
from tests.conftest import rows_of


def test_csv_round_trip_with_missing_tokens(spark, small, tmp_path):
    payments = read_table(spark, small, "payments")
    folder = str(tmp_path / "csv")
    payments.write.options(**CSV_WRITE_OPTIONS).csv(folder)
    back = read_csv_table(spark, folder, "payments")
    assert back.schema == schema_of("payments")
    assert sorted(back.collect()) == sorted(payments.collect())
    # Made-up extract with missing-value tokens and a malformed amount.
    odd = tmp_path / "odd.csv"
    odd.write_text("payment_id,account_id,borrower_id,event_at,payment_reference,amount,"
                   "payment_status,payment_method,provider_id,ingested_at\n"
                   "P1,A1,N/A,2026-01-01 10:00:00,NA,12.5x,SUCCESS,,null,2026-01-01 11:00:00\n")
    row = read_csv_table(spark, str(odd), "payments").first()
    assert row["borrower_id"] is None and row["payment_reference"] is None
    assert row["amount"] is None and row["payment_method"] is None and row["provider_id"] is None


def test_declared_schema_mismatch_fails(spark, small):
    with pytest.raises(ValueError):
        check_schema(read_table(spark, small, "calls"), schema_of("payments"), "calls")


def test_staging_load_numbers_rows(spark, small, tmp_path):
    staged = write_and_read(staging_load(spark, small, "payments"), str(tmp_path / "stg"))
    n = read_table(spark, small, "payments").count()
    agg = staged.agg(F.count("*"), F.min("source_row_number"), F.max("source_row_number"),
                     F.count_distinct("source_row_number")).first()
    assert tuple(agg) == (n, 1, n, n)


def test_golden_build_writes_eight_outputs_in_both_formats(spark, small, tmp_path):
    from arrears.jobs.incremental import golden_build
    parquet = {r["output"]: r["rows"] for r in golden_build(spark, small, str(tmp_path / "pq")).collect()}
    csv = {r["output"]: r["rows"] for r in golden_build(spark, small, str(tmp_path / "csv"), "csv").collect()}
    assert len(parquet) == 8 and parquet == csv


def test_clean_layer_build_manifest_matches_its_summary(spark, small):
    from arrears.jobs.clean import clean_layer_build
    manifest = {r["output"]: r for r in clean_layer_build(spark, small).collect()}
    counts = {r["entity"]: r["golden_rows"] for r in
              spark.read.parquet(manifest["row_count_summary"]["path"]).collect()}
    for entity, rows in counts.items():
        assert manifest[f"golden_{entity}"]["rows"] == rows


def test_csv_keeps_text_and_order(spark, tmp_path):
    # Texts made up to be hard to write as CSV.
    texts = ['a,b', 'say "hi"', '"', 'back\\slash', '\\"', 'two\nlines', 'cr\r\nlf', 'lone\rcr', '  outer  ', ' NA ', 'na',
             '#x', 'देव 漢字', '\ttab', "'", '""', 'end\\', '\n']
    names = schema_of("agents").names
    rows = [tuple(t if c == "agent_name" else f"G{i}" if c == "agent_id" else None for c in names) for i, t in enumerate(texts)]
    agents = spark.createDataFrame(rows, schema_of("agents")).coalesce(1)
    folder = str(tmp_path / "agents")
    agents.write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", 5).csv(folder)
    back = read_csv_table(spark, folder, "agents", order="n").orderBy("n").collect()
    assert [(r["n"], r["agent_name"]) for r in back] == list(enumerate(texts, 1))
    again = write_and_read(read_csv_table(spark, folder, "agents"), str(tmp_path / "again"), "csv")
    assert sorted(r["agent_name"] for r in again.collect()) == sorted(texts)


def test_csv_blocks_read_by_many_tasks_keep_the_row_order(spark, small, tmp_path):
    """Files without line breaks in fields are cut into blocks; rows are still numbered from front to end."""
    wanted = read_ordered(spark, small, "calls")
    for i, part in enumerate((wanted.filter("source_row_number <= 400"), wanted.filter("source_row_number > 400"))):
        (part.coalesce(1).sortWithinPartitions("source_row_number").drop("source_row_number")
             .write.options(**CSV_WRITE_OPTIONS).csv(str(tmp_path / f"part-{i}")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_csv_table(spark, f"{tmp_path}/part-*", "calls", order="source_row_number", line_breaks=False)
        assert got.rdd.getNumPartitions() > 4
        assert rows_of(got) == rows_of(wanted, got.columns)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
