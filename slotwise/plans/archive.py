"""Archive rewrite jobs: globally sorted export, time partitioning and compaction."""

import re
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.times import MICROSECOND, time_literal
from slotwise.operators.archive import deduplicate_archive
from slotwise.relational.lookup import lookup_join
from slotwise.schema import TABLES, columns
from slotwise.sinks.formats import ROWS_PER_FILE, sorted_writer
from slotwise.sinks.partitioned import PartitionedTable
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import with_slot
from slotwise.storage import list_dir, validate_no_overlap

STATION_ORDER = ("id", "file_name", "feed_id")

_EXPORT_ENTRY_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_temporary")


def export_sorted(
    table: DataFrame,
    output_folder: str,
    sort_by: Sequence[str] = STATION_ORDER,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the output with a Parquet table's rows, sorted within and across files, and return the written data.

    Ties on the sort key are broken by a hash of the input position, so even heavily skewed keys are sorted and written
    by many tasks. The output is a plain Parquet folder, so it is rejected if it overlaps the input or contains anything
    other than a previous export.
    """
    spark = table.sparkSession
    for source in {unquote(file.rpartition("/")[0]) for file in table.inputFiles()}:
        validate_no_overlap(spark, output_folder, source)
    if unexpected := [
        name
        for name in list_dir(spark, output_folder)
        if not _EXPORT_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"{output_folder} holds {unexpected[0]}, which is no part of an earlier export"
        )
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    sorted_writer(table, sort_by, tiebreaker, rows_per_file).mode("overwrite").save(
        output_folder
    )
    return spark.read.schema(table.schema).parquet(output_folder)


def with_position(table: DataFrame) -> DataFrame:
    """Add each row's 1-based ``position`` across a Parquet folder's files, ordered by file name.

    Only per-file row counts are collected to the driver, which is less data than Spark's own file listing. Each
    position is the file's offset plus the row's index within the file, so the rows need no shuffle.
    """
    rows = table.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    row_counts = rows.groupBy("_file").count().toArrow().sort_by("_file")
    rows_before = compute.subtract(
        compute.cumulative_sum(row_counts["count"]), row_counts["count"]
    )
    offsets = table.sparkSession.createDataFrame(
        row_counts.append_column("_rows_before", rows_before)
    )
    with_offsets = lookup_join(
        rows,
        offsets,
        ["_file"],
        spread_by=["_index"],
        at_most_bytes=2 * row_counts.nbytes,
    )
    return with_offsets.select(
        (F.col("_rows_before") + F.col("_index") + 1).alias("position"), *table.columns
    )


class TimePartitionedArchive:
    """An archive partitioned by day and sorted by slot, so time range queries benefit from partition pruning."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = columns(
            TABLES["station_archive"], "slot timestamp_ntz, slot_date date"
        )
        self._table = PartitionedTable(
            spark, folder, schema, ["slot_date"], sort_by=["slot"]
        )

    def store(self, archive: DataFrame) -> None:
        """Overwrite the daily partitions present in ``archive``. Rows without a slot go to a separate partition."""
        self._table.overwrite_partitions(
            with_slot(archive).withColumn("slot_date", F.col("slot").cast("date"))
        )

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Return the rows with a slot between ``start`` (inclusive) and ``end`` (exclusive)."""
        lower_bound = time_literal(start)
        upper_bound = time_literal(end - MICROSECOND)
        partition_filter = F.col("slot_date").between(
            lower_bound.cast("date"), upper_bound.cast("date")
        )
        return self._table.read().where(
            partition_filter & F.col("slot").between(lower_bound, upper_bound)
        )


def compact_archive(archive: DataFrame, output_folder: str) -> DataFrame:
    """Replace the output with a compacted archive: no header rows or duplicates, partitioned by day, sorted by id."""
    output = SnapshotTable(archive.sparkSession, output_folder)
    return output.publish(
        deduplicate_archive(archive), partition_by=["slot_date"], sort_by=["id"]
    )
