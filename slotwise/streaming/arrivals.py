"""Jobs on the stream of file arrivals, which has the columns of a drop's listing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.measures import ELEVATION
from slotwise.functions.times import SECOND, count_elapsed_units
from slotwise.operators.completeness import BATCH_KEY, batch_arrivals
from slotwise.plans.conversion import TrackedConversion
from slotwise.schema import FILE_KEY, columns
from slotwise.sinks.file_table import DELIVERY_FIELDS
from slotwise.sinks.formats import parquet_writer
from slotwise.sinks.partitioned import PartitionedTable
from slotwise.sources.drop import (
    current_files,
    deliveries_from_listing,
    filter_csv_files,
    open_drop_for_arrivals,
)
from slotwise.sources.files import LOCATED_FILES, PlainFiles
from slotwise.sources.tables import MICRO_BATCH_LIMIT, has_table, stream_table
from slotwise.storage import checkpoint, has_data, join_path
from slotwise.streaming import increments


def record_arrivals(spark: SparkSession, drop_folder: str, log_folder: str) -> None:
    """List a plain-file drop and append new deliveries to the arrival log. Table-backed drops need no separate log.

    Spark's streaming file source would miss empty files, hidden files and files that are overwritten in place.
    """
    if has_table(spark, drop_folder, "drop_files"):
        return
    new_arrivals = PlainFiles(spark, drop_folder).listing()
    if has_data(spark, log_folder):
        new_arrivals = checkpoint(
            new_arrivals.join(
                spark.read.schema(LOCATED_FILES).parquet(log_folder),
                list(DELIVERY_FIELDS),
                "left_anti",
            )
        )
        if new_arrivals.isEmpty():
            return
    parquet_writer(new_arrivals).mode("append").save(log_folder)


def stream_arrivals(
    spark: SparkSession, drop_folder: str, log_folder: str
) -> DataFrame:
    """Stream a drop's listing. Call ``record_arrivals`` while the stream runs to pick up new plain files."""
    if has_table(spark, drop_folder, "drop_files"):
        return stream_table(spark, drop_folder, "drop_files")
    record_arrivals(spark, drop_folder, log_folder)
    return spark.readStream.load(
        log_folder, "parquet", LOCATED_FILES, **MICRO_BATCH_LIMIT
    )


class ContinuousConversion:
    """Converts CSV files to Parquet as they arrive, keeping each file's latest delivery regardless of read order.

    :param drop_folder: the drop to read lines from. A file's lines must be written before its arrival is published.
    """

    def __init__(self, spark: SparkSession, drop_folder: str, output_folder: str):
        self._spark = spark
        self._drop_folder = drop_folder
        self._output = TrackedConversion(spark, output_folder)
        self._state_folder = join_path(output_folder, "state")

    def start(
        self, arrivals: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that converts CSV files that are new or more recent than their loaded version."""
        return increments.start(
            filter_csv_files(deliveries_from_listing(arrivals)),
            self._convert,
            self._state_folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the loaded delivery, stored row count and metrics for each converted file, including empty files."""
        rows = self._output.rows.read()
        totals = rows.groupBy(*FILE_KEY).agg(
            F.count("*").alias("rows_written"), *ELEVATION.metrics()
        )
        files = self._output.ledger.read().select(*FILE_KEY, "file_id")
        return files.join(totals, list(FILE_KEY), "left").fillna(0, ["rows_written"])

    def _convert(self, deliveries: DataFrame, _: int) -> None:
        pending_files = checkpoint(
            self._output.not_yet_loaded(current_files(deliveries))
        )
        if not pending_files.isEmpty():
            self._output.load(
                open_drop_for_arrivals(self._spark, self._drop_folder, pending_files),
                pending_files,
            )


class BatchNotices:
    """Writes one completion notice per feed and hour as soon as all six slots have been delivered.

    The streaming state stores the earliest arrival for each of the hour's six slots, so redeliveries are not counted
    twice and there is no lateness limit. If an earlier arrival is read out of order, the notice is updated in place.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = columns(
            "feed_id bigint, batch_start timestamp_ntz, first_file_at timestamp_ntz, completed_at timestamp_ntz",
            "wait_seconds bigint, batch_date date",
        )
        self._notices = PartitionedTable(
            spark, join_path(folder, "notices"), schema, ["batch_date"]
        )
        self._state_folder = join_path(folder, "state")

    def start(
        self, arrivals: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts notices for the completed hours in each micro-batch."""
        completed_batches = batch_arrivals(deliveries_from_listing(arrivals)).where(
            F.col("completed_at").isNotNull()
        )
        notices = completed_batches.withColumns(
            {
                "first_file_at": F.array_min("arrivals"),
                "wait_seconds": count_elapsed_units(
                    F.col("batch_start"), F.col("completed_at"), SECOND
                ),
                "batch_date": F.col("batch_start").cast("date"),
            }
        )
        return increments.start_upsert_stream(
            notices, self._notices, BATCH_KEY, self._state_folder, every
        )

    def read(self) -> DataFrame:
        """Return all notices written so far."""
        return self._notices.read().drop("batch_date")
