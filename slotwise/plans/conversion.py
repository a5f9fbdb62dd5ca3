"""Convert CSV files to typed, gzip-compressed Parquet for full loads, incremental loads and redeliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.fields import named
from slotwise.functions.measures import Measure
from slotwise.functions.slots import CONVERTED_PREFIX, LEDGER_FOLDER
from slotwise.operators.stations import combine_formats
from slotwise.operators.store import files_to_backfill
from slotwise.schema import FILE_KEY, STATION_SCHEMA
from slotwise.sinks.file_table import FileLedger, FileTable
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import (
    ARRIVAL_ORDER,
    Drop,
    first_deliveries,
    filter_csv_files,
    open_drop,
    with_slot,
)
from slotwise.sources.files import read_csv
from slotwise.sources.objects import read_store_listing, read_uploads
from slotwise.storage import checkpoint, validate_no_overlap, join_path


def convert_files(drop: Drop, files: DataFrame, table: FileTable) -> None:
    """Overwrite the table's rows for the given files with these deliveries, in one job regardless of file count."""
    validate_no_overlap(drop.spark, table.folder, drop.folder)
    files = files.select("file_id", *FILE_KEY, "slot")
    table.replace_files(drop.scan(files, table.layout), files, derive=drop.typed)


def convert_drop(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    prefix: str = CONVERTED_PREFIX,
    schema: StructType = STATION_SCHEMA,
    grain: str = "hour",
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Convert every CSV file to Parquet under ``output_folder/prefix`` and return the full output table.

    Existing output for the same files is overwritten. Output for other files is preserved.

    :param grain: the output partition granularity: ``day``, ``hour`` or ``slot``.
    :param sort_by: columns by which each output file is sorted.
    """
    validate_no_overlap(spark, join_path(output_folder, prefix), input_folder)
    drop = open_drop(spark, input_folder, schema)
    output = TrackedConversion(spark, output_folder, prefix, schema, grain, sort_by)
    output.load(drop, drop.csv_files)
    return output.rows.read()


def convert_first_deliveries(drop: Drop, table: FileTable) -> None:
    """Load the first delivery of each CSV file into the table, ignoring redeliveries."""
    convert_files(
        drop, with_slot(first_deliveries(filter_csv_files(drop.deliveries))), table
    )


def apply_redeliveries(drop: Drop, table: FileTable) -> DataFrame:
    """Overwrite the rows of redelivered files and return before and after row counts for every CSV file.

    Only partitions with a redelivery are rewritten, so a table partitioned by slot rewrites just the affected slots.
    """
    is_redelivered = F.col("deliveries") > 1
    counts_before = checkpoint(
        table.read().groupBy(*FILE_KEY).agg(F.count("*").alias("rows_before"))
    )
    convert_files(drop, drop.csv_files.where(is_redelivered), table)
    agg_exprs = F.count("*").alias("rows_after"), F.sum("elevation").alias(
        "elevation_sum"
    )
    return (
        drop.csv_files.select(*FILE_KEY, is_redelivered.alias("replaced"))
        .join(counts_before, list(FILE_KEY), "left")
        .join(table.read().groupBy(*FILE_KEY).agg(*agg_exprs), list(FILE_KEY), "left")
        .fillna(0, ["rows_before", "rows_after"])
    )


class TrackedConversion:
    """Converted rows under ``parquet/``, with a ledger under ``loaded/`` that tracks each file's source delivery.

    With a custom prefix, the ledger is stored inside the output, in a folder that Parquet readers ignore. Loads that
    report row counts also store them in the ledger.
    """

    COUNTS = ("rows_converted", "rows_invalid")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = CONVERTED_PREFIX,
        schema: StructType = STATION_SCHEMA,
        grain: str = "hour",
        sort_by: Sequence[str] = (),
    ):
        is_default_prefix = prefix.strip("/") == CONVERTED_PREFIX.strip("/")
        ledger_path = (
            join_path(folder, LEDGER_FOLDER)
            if is_default_prefix
            else join_path(folder, prefix, f"_{LEDGER_FOLDER}", "files")
        )
        self.rows = FileTable(
            spark, join_path(folder, prefix), schema, grain, sort_by=sort_by
        )
        self.ledger = FileLedger(
            spark, ledger_path, ", ".join(f"{name} bigint" for name in self.COUNTS)
        )

    def not_yet_loaded(self, files: DataFrame) -> DataFrame:
        """Return files that were never loaded or are newer than the loaded delivery. ``replaces`` flags the latter."""
        loaded = self.ledger.read_near(files).select(
            *FILE_KEY, F.struct(*ARRIVAL_ORDER).alias("loaded")
        )
        return (
            files.join(loaded, list(FILE_KEY), "left")
            .where(
                F.col("loaded").isNull() | (F.col("loaded") < F.struct(*ARRIVAL_ORDER))
            )
            .select(*files.columns, F.col("loaded").isNotNull().alias("replaces"))
        )

    def load(self, drop: Drop, files: DataFrame) -> None:
        """Convert the given deliveries, then record them in the ledger."""
        convert_files(drop, files, self.rows)
        self.ledger.replace_files(
            files.withColumns(dict.fromkeys(self.COUNTS, F.lit(None))), files
        )


def backfill(
    spark: SparkSession, input_folder: str, store_folder: str, output_folder: str
) -> DataFrame:
    """Convert only the CSV files whose current version is neither in the store nor already backfilled.

    Returns the rows written by this call, each with a ``reason`` of ``new`` or ``changed``.
    """
    drop = open_drop(spark, input_folder)
    output = TrackedConversion(spark, output_folder)
    pending_files = output.not_yet_loaded(
        files_to_backfill(drop.csv_files, read_store_listing(spark, store_folder))
    )
    pending_files = checkpoint(
        pending_files.withColumn(
            "reason", F.when(F.col("replaces"), "changed").otherwise(F.col("reason"))
        )
    )
    output.load(drop, pending_files)
    return output.rows.rows_of(pending_files, "reason")


def convert_mixed_prefix(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load the CSV files and JSON objects under one prefix into a single Parquet table of deduplicated stations."""
    validate_no_overlap(spark, output_folder, input_folder)
    combined = combine_formats(
        open_drop(spark, input_folder), read_uploads(spark, input_folder)
    )
    return SnapshotTable(spark, output_folder).publish(combined)


def convert_and_measure(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    schema: StructType,
    column: str,
    spans: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Convert CSV files with an arbitrary schema to Parquet and return a single-row summary of the output.

    :param column: the numeric column whose minimum, maximum and average are reported.
    :param spans: additional columns, such as timestamps, whose minimum and maximum are reported.
    :param multiline: whether quoted fields may span multiple lines.
    """
    measure = Measure.of(schema, column)
    validate_no_overlap(spark, output_folder, input_folder)
    rows = read_csv(spark, input_folder, schema, line_breaks=multiline)
    min_max_exprs = (
        agg_fn(named(name)).alias(f"{agg_fn.__name__}_{name}")
        for name in spans
        for agg_fn in (F.min, F.max)
    )
    converted = SnapshotTable(spark, output_folder).publish(rows)
    return converted.agg(
        F.count("*").alias("rows_converted"), *min_max_exprs, *measure.metrics()
    )
