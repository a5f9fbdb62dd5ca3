"""Jobs that load valid rows and quarantine invalid ones with their raw line and rejection reason.

Each job writes both of its tables in one pass, as ``verdict=...`` partitions of its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.fields import has_required_fields, null_fields
from slotwise.functions.measures import ELEVATION
from slotwise.functions.slots import SLOTS_PER_BATCH, get_batch_start
from slotwise.operators.completeness import BATCH_KEY
from slotwise.operators.rows import refill
from slotwise.schema import (
    FIELDS,
    FILE_KEY,
    MASTER_STATION_SCHEMA,
    STATION_SCHEMA,
    columns,
)
from slotwise.sinks.file_table import FileTable
from slotwise.sinks.warehouse import Warehouse
from slotwise.sources.drop import Drop, deliveries_hash, open_drop
from slotwise.storage import checkpoint, validate_no_overlap

VALID = "valid"
REPAIRED = "repaired"
QUARANTINE = "quarantine"

BATCH_METRICS_TABLE = "batch_metrics"


def split_rows(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    required: Sequence[str] = FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Check CSV rows for required fields, then write and return the valid and quarantined tables."""
    if unknown := [name for name in required if name not in FIELDS]:
        raise ValueError(f"unknown required columns: {', '.join(unknown)}")
    drop = open_drop(spark, input_folder)
    stored = _write_validated(drop, drop.csv_files, output_folder, required).read()
    valid = stored.where(F.col("verdict") == VALID).drop("line", "null_fields")
    return valid, stored.where(F.col("verdict") == QUARANTINE)


def repair_rows(
    spark: SparkSession, input_folder: str, stations: DataFrame, output_folder: str
) -> DataFrame:
    """Fill nulls in invalid CSV rows from the master table, and write repaired and quarantined rows separately."""
    validate_no_overlap(spark, output_folder, input_folder)
    drop = open_drop(spark, input_folder)
    schema = columns(
        "line_no bigint",
        MASTER_STATION_SCHEMA,
        "fields_filled int, outcome string, line string",
    )
    table = FileTable(spark, output_folder, schema, grain="day", split_by="verdict")
    validation_status = F.when(F.col("outcome") == REPAIRED, REPAIRED).otherwise(
        QUARANTINE
    )
    filled_rows = refill(
        checkpoint(drop.csv_rows().where(~has_required_fields())), stations
    )
    table.replace_files(
        filled_rows.withColumn("verdict", validation_status), drop.csv_files
    )
    return table.read()


def load_complete_batches(
    spark: SparkSession, input_folder: str, output_folder: str, warehouse: Warehouse
) -> DataFrame:
    """Load hourly batches that have all six files, sorted by ID, and skip the rest. Returns a row per feed and hour.

    A loaded batch's metrics are appended once per distinct set of six deliveries. Reruns are therefore idempotent,
    while a redelivery appends a row with a later ``delivered_at``.
    """
    drop = open_drop(spark, input_folder)
    is_complete = F.col("slots_present") == SLOTS_PER_BATCH
    slots_present = F.count("*").over(Window.partitionBy(*BATCH_KEY)).cast("int")
    batch_files = drop.slotted_files.withColumn(
        "batch_start", get_batch_start(F.col("slot"))
    )
    files = checkpoint(batch_files.withColumn("slots_present", slots_present))
    table = _write_validated(
        drop, files.where(is_complete), output_folder, FIELDS, sort_by=["id"]
    )

    is_valid = F.col("verdict") == VALID
    totals = (
        table.read_near(files)
        .withColumn("elevation", F.when(is_valid, F.col("elevation")))
        .groupBy("feed_id", get_batch_start(F.col("slot")).alias("batch_start"))
        .agg(
            F.count_if(is_valid).alias("rows_loaded"),
            F.count_if(~is_valid).alias("rows_rejected"),
            *ELEVATION.metrics(),
        )
    )
    report = (
        files.groupBy(
            *BATCH_KEY,
            "slots_present",
            F.when(is_complete, "loaded").otherwise("held").alias("status"),
        )
        .agg(F.max("modified_at").alias("delivered_at"), deliveries_hash())
        .join(totals, list(BATCH_KEY), "left")
        .fillna(0, ["rows_loaded", "rows_rejected"])
    )
    report = checkpoint(report)
    batch_metrics = report.where(is_complete).drop("slots_present", "status")
    warehouse.append_once(
        BATCH_METRICS_TABLE, batch_metrics, [*BATCH_KEY, "deliveries_hash"]
    )
    return report.drop("delivered_at", "deliveries_hash")


def _write_validated(
    drop: Drop,
    files: DataFrame,
    folder: str,
    required: Sequence[str],
    sort_by: Sequence[str] = (),
) -> FileTable:
    validate_no_overlap(drop.spark, folder, drop.folder)
    schema = columns(
        "line_no bigint", STATION_SCHEMA, "line string, null_fields string"
    )
    table = FileTable(drop.spark, folder, schema, split_by="verdict", sort_by=sort_by)
    is_invalid = ~has_required_fields(required)
    validation_columns = {
        "verdict": F.when(is_invalid, QUARANTINE).otherwise(VALID),
        "line": F.when(is_invalid, F.col("line")),
        "null_fields": F.when(is_invalid, null_fields(required)),
    }
    lines = drop.lines_of(files.select("file_id", *FILE_KEY, "slot"), table.layout)
    table.replace_files(
        lines, files, derive=lambda df: drop.parse(df).withColumns(validation_columns)
    )
    return table
