"""Raw table access with exact source order.

Every raw source is a folder or file of Parquet named ``<table>.parquet`` under a table root.
Cleaning rules keep "the first copy in source order" and break ties by "the later source
row", so rows need a stable 1-based position: files in name order, rows in file order.

The position is built without any global sort or single-partition window. Parquet exposes
each row's index inside its file (``_metadata.row_index``); a per-file row count gives each
file's offset. The offset table has one row per input file; it is broadcast up to ``FEW_FILES``
files, and beyond that the planner chooses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_ROW = "source_row_number"
FEW_FILES = 50_000

# Declared raw schemas of the collection sources (column order as delivered).
RAW_SCHEMAS: dict[str, str] = {
    "borrowers": "borrower_id string, name string, phone string, email string, city string, "
                 "created_at timestamp_ntz, updated_at timestamp_ntz, state string",
    "accounts": "account_id string, borrower_id string, loan_type string, "
                "principal_amount decimal(18,2), outstanding_amount decimal(18,2), dpd int, "
                "risk_segment string, status string, opened_at timestamp_ntz, timezone string, "
                "schema_version string",
    "agents": "agent_id string, employee_code string, agent_name string, vendor_id string, "
              "team string, status string, joined_at timestamp_ntz, updated_at timestamp_ntz",
    "calls": "call_id string, account_id string, borrower_id string, event_at timestamp_ntz, "
             "agent_id string, campaign_id string, direction string, vendor_id string, "
             "call_status string, duration_sec int, timezone string, ingested_at timestamp_ntz",
    "call_attempts": "attempt_id string, account_id string, campaign_id string, vendor_id string, "
                     "attempted_at timestamp_ntz, dialer_result string",
    "payments": "payment_id string, account_id string, borrower_id string, event_at timestamp_ntz, "
                "payment_reference string, amount decimal(18,2), payment_status string, "
                "payment_method string, provider_id string, ingested_at timestamp_ntz",
    "promises_to_pay": "ptp_id string, account_id string, agent_id string, created_at timestamp_ntz, "
                       "promised_at timestamp_ntz, promised_amount decimal(18,2), status string, "
                       "channel string",
    "agent_sessions": "session_id string, agent_id string, login_at string, logout_at string",
    "account_status_history": "account_id string, status string, event_at timestamp_ntz, "
                              "recorded_at timestamp_ntz",
    "message_events": "message_id bigint, channel string, account_id string, template_id string, "
                      "delivery_status string, event_at timestamp_ntz, provider_id string",
    "field_visits": "visit_id string, account_id string, agent_id string, scheduled_at timestamp_ntz, "
                    "visited_at timestamp_ntz, outcome string, visit_notes string",
    "daily_targeting": "target_date date, account_id string, campaign_id string, pilot_arm string, "
                       "priority_score int",
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` as delivered."""
    return spark.read.parquet(table_path(root, name))


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_SCHEMAS[name])


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> None:
    """Fail when a source's columns or types differ from the declared schema."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise ValueError(f"{name}: file schema differs from the declared one; "
                         f"expected but absent {missing}, present but undeclared {extra}")


def _few(offsets: DataFrame, scan: DataFrame) -> DataFrame:
    """``offsets`` marked for broadcast if ``scan`` reads few enough files."""
    return F.broadcast(offsets) if len(scan.inputFiles()) <= FEW_FILES else offsets


def with_source_order(df: DataFrame, column: str = SOURCE_ROW,
                      file_column: str | None = None) -> DataFrame:
    """Append the 1-based source position of each row of a fresh Parquet scan.

    Position = rows of all files whose path sorts before this row's file + index in file + 1.
    ``df`` must still expose the hidden ``_metadata`` column, i.e. be a direct file scan
    (projections are fine, but no joins or aggregations before this call).
    """
    scan = (df.withColumn("__file", F.col("_metadata.file_path"))
              .withColumn("__row", F.col("_metadata.row_index")))
    per_file = scan.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    # One row per input file: the window below runs over the file list, not over data rows.
    ordered = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "__file", F.coalesce(F.sum("__rows").over(ordered), F.lit(0)).alias("__offset"))
    numbered = (scan.join(_few(offsets, df), "__file")
                    .withColumn(column, (F.col("__offset") + F.col("__row") + 1).cast("bigint"))
                    .drop("__offset"))
    if file_column:
        numbered = numbered.withColumn(file_column, F.col("__file"))
    return numbered.drop("__file", "__row")


def read_ordered(spark: SparkSession, root: str, name: str,
                 column: str = SOURCE_ROW) -> DataFrame:
    """Read a raw table and number its rows in source order."""
    return with_source_order(read_table(spark, root, name), column)


# Text tokens read as missing values in CSV extracts, besides empty fields.
CSV_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


# Quotes are doubled inside quoted fields.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def with_csv_order(text: DataFrame, column: str = SOURCE_ROW) -> DataFrame:
    """Append the 1-based source position of each row of a fresh CSV scan: files in name order,
    rows in file order.

    A task reads a file, or a block of it, from front to end, so the rows of a block have consecutive
    ids. A row's place is its distance from the block's first id, after the rows of all blocks before.
    """
    block = ["__file", "__block"]
    scan = text.withColumns({"__file": F.col("_metadata.file_path"), "__block": F.col("_metadata.file_block_start"),
                             "__id": F.monotonically_increasing_id()})
    ordered = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)   # one row per block
    blocks = (scan.groupBy(*block).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__rows"))
                  .select(*block, (F.coalesce(F.sum("__rows").over(ordered), F.lit(0)) - F.col("__first") + 1)
                          .alias("__shift")))
    return (scan.join(_few(blocks, text), block)
                .withColumn(column, (F.col("__id") + F.col("__shift")).cast("bigint"))
                .drop(*block, "__id", "__shift"))


def read_csv_table(spark: SparkSession, path: str, name: str, order: str | None = None,
                   line_breaks: bool = True) -> DataFrame:
    """Read a headered CSV extract of a raw source with its declared types.

    Columns are read as text and bound to the declared schema by name, not position; each
    value is converted with ``try_cast`` so a malformed value becomes null instead of failing
    the load. Empty text and the usual missing-value tokens become null; all other text stays
    as it is. ``order`` names an optional column for the source position.

    ``line_breaks`` says whether fields may hold line breaks. Then each file is read by one task;
    without them, large files are read by many tasks at once.
    """
    declared = schema_of(name)
    text = spark.read.options(**CSV_READ_OPTIONS, multiLine=line_breaks).csv(path)
    missing = [f.name for f in declared.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{name}: CSV header lacks declared columns {missing}")
    cols = []
    for f in declared.fields:
        raw = F.col(f"`{f.name}`")
        cleaned = F.when(~raw.isin("", *CSV_NULL_TOKENS), raw)
        cols.append(cleaned.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                    else cleaned.alias(f.name))
    if order:
        text, cols = with_csv_order(text, order), [*cols, F.col(order)]
    return text.select(*cols)
