"""Jobs that compute metrics and persist them to tables."""

import logging
import operator
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.fields import named
from slotwise.functions.measures import ELEVATION, Measure
from slotwise.operators.estimates import (
    daily_station_sketches,
    estimate_distinct_stations,
)
from slotwise.operators.metrics import compute_drop_metrics, summarize_files
from slotwise.operators.past_runs import metrics_as_of_runs
from slotwise.operators.rows import PREVIEW_ROWS, first_rows
from slotwise.relational.latest import latest_per_key
from slotwise.schema import FILE_KEY, STATION_SCHEMA, columns
from slotwise.sinks.file_table import slot_partition_values
from slotwise.sinks.metric_tables import AVERAGE_TABLE, MIN_MAX_TABLE, MetricTables
from slotwise.sinks.partitioned import PartitionedTable
from slotwise.sinks.warehouse import Warehouse
from slotwise.sources.drop import (
    ARRIVAL_ORDER,
    Drop,
    deliveries_hash,
    filter_csv_files,
    open_drop,
    with_slot,
)
from slotwise.storage import checkpoint, join_path

log = logging.getLogger(__name__)


def append_metrics(
    spark: SparkSession,
    input_folder: str,
    warehouse: Warehouse,
    run_id: str,
    column: str = "elevation",
    min_max_table: str = MIN_MAX_TABLE,
    average_table: str = AVERAGE_TABLE,
    schema: StructType = STATION_SCHEMA,
) -> DataFrame:
    """Aggregate one column over all CSV rows, append one row to each metric table, and return the run's metrics.

    Idempotent per ``run_id``: a retry appends only the rows that an interrupted attempt did not write.
    """
    measure = Measure.of(schema, column)
    drop = open_drop(spark, input_folder, schema)
    log_preview(drop)
    tables = MetricTables(warehouse, min_max_table, average_table)
    tables.append(compute_drop_metrics(drop, measure), measure, run_id)
    metrics = tables.read(measure, schema[column].dataType)
    return metrics.where((F.col("run_id") == run_id) & F.col("feed_id").isNull()).drop(
        "run_id", "feed_id"
    )


def log_preview(drop: Drop, num_rows: int = PREVIEW_ROWS) -> None:
    """Log up to ``num_rows`` CSV rows from the drop.

    Reads the latest deliveries first and stops once it has enough rows. Any delivery that supersedes one of them is
    also in that set, so deduplication avoids shuffling the listing. Falls back to the whole drop if they have too few
    rows.
    """
    latest_deliveries = (
        filter_csv_files(drop.deliveries)
        .orderBy(*map(F.desc, ARRIVAL_ORDER))
        .limit(num_rows)
    )
    file_ids = [
        file.file_id
        for file in latest_per_key(latest_deliveries, FILE_KEY, ARRIVAL_ORDER).collect()
    ]
    rows = (
        drop.records()
        .where(F.col("file_id").isin(file_ids))
        .drop("file_id")
        .take(num_rows)
    )
    if len(rows) < num_rows:
        rows = (
            first_rows(drop, num_rows).select(*map(named, drop.schema.names)).collect()
        )
    log.info(
        "preview of %d rows in %s:\n%s",
        len(rows),
        drop.folder,
        "\n".join(str(tuple(row)) for row in rows),
    )


def append_run_history(
    requests: DataFrame, drop: Drop, tables: MetricTables
) -> DataFrame:
    """Backfill point-in-time metrics for past runs, skipping runs already present in each table."""
    history = checkpoint(metrics_as_of_runs(requests, drop))
    tables.append(history)
    return history


class DailyMetrics:
    """Overall elevation metrics, updated incrementally from each day's deliveries.

    ``summaries/`` has one row per file and delivery date, valid from that date until the file's next delivery. This
    retracts a superseded file's values, including its minimum and maximum, without rereading earlier data.
    ``totals/`` aggregates the summaries by slot day and validity interval, and the history is derived from those
    totals. Any number of days can be loaded in one scan, and only the affected slot days are re-aggregated.
    """

    def __init__(self, spark: SparkSession, state_folder: str):
        data_type = STATION_SCHEMA["elevation"].dataType
        summary_schema = ELEVATION.summary_columns(data_type)
        delivery_ddl = (
            "feed_id bigint, file_name string, file_id bigint, deliveries bigint"
        )
        totals_ddl = (
            "first_date date, replaced_on date, csv_files bigint, deliveries bigint"
        )
        history_ddl = (
            "deliveries bigint, hash_so_far bigint, csv_files bigint, elevations bigint"
        )

        def build_table(
            name: str, base_ddl: str, value_schema: StructType, partition_ddl: str
        ) -> PartitionedTable:
            schema = columns(base_ddl, value_schema, partition_ddl)
            return PartitionedTable(
                spark,
                join_path(state_folder, name),
                schema,
                columns(partition_ddl).names,
            )

        self._summaries = build_table(
            "summaries", delivery_ddl, summary_schema, "load_date date, slot_day string"
        )
        self._totals = build_table(
            "totals", totals_ddl, summary_schema, "slot_day string"
        )
        self._history = build_table(
            "history",
            history_ddl,
            ELEVATION.metric_columns(data_type),
            "load_date date",
        )

    def history(self) -> DataFrame:
        """Return one row per load date, with the metrics as of that day's load."""
        count_columns = ("deliveries", "csv_files", "elevations")
        return self._history.read().select(
            "load_date", *count_columns, *ELEVATION.metric_names
        )

    def catch_up(self, drop: Drop) -> list[date]:
        """Load every day whose cumulative delivery hash is missing or stale in the history, and return those days."""
        stored_hashes = dict(
            self._history.read().select("load_date", "hash_so_far").collect()
        )
        pending_hashes = {
            day: digest
            for day, digest in _cumulative_daily_hashes(drop).items()
            if stored_hashes.get(day) != digest
        }
        self._load(drop, pending_hashes)
        return list(pending_hashes)

    def load(self, drop: Drop, day: date) -> None:
        """Parse one day's deliveries and record the end-of-day metrics. The load is idempotent."""
        self._load(
            drop,
            {
                load_date: digest
                for load_date, digest in _cumulative_daily_hashes(drop).items()
                if load_date == day
            },
        )

    def _load(self, drop: Drop, hashes: dict[date, int]) -> None:
        if not hashes:
            return
        day = F.col("load_date")
        deliveries = filter_csv_files(drop.deliveries).withColumn(
            "load_date", F.col("modified_at").cast("date")
        )
        delivery_count = F.count("*").alias("deliveries")
        latest = latest_per_key(
            deliveries.where(day.isin(*hashes)),
            [*FILE_KEY, "load_date"],
            ARRIVAL_ORDER,
            delivery_count,
        )
        files = checkpoint(with_slot(latest).withColumns(slot_partition_values("day")))
        records = drop.records_of(files.select("file_id"), ["elevation"])
        self._summaries.overwrite_partitions(summarize_files(records, files))

        next_load_date = F.lead(day).over(Window.partitionBy(*FILE_KEY).orderBy(day))
        self._totals.overwrite_partitions(
            self._summaries.read_partitions_of(files)
            .withColumn("replaced_on", next_load_date)
            .groupBy("slot_day", day.alias("first_date"), "replaced_on")
            .agg(
                F.count("*").alias("csv_files"),
                F.sum("deliveries").alias("deliveries"),
                *ELEVATION.merged_summary(),
            )
        )

        loads = F.arrays_zip(
            F.lit(list(hashes)).alias("load_date"),
            F.lit(list(hashes.values())).alias("hash_so_far"),
        )
        self._history.overwrite_partitions(
            self._totals.read()
            .select("*", F.inline(loads))
            .where(
                (F.col("first_date") <= day)
                & F.coalesce(day < F.col("replaced_on"), F.lit(True))
            )
            .groupBy(day, "hash_so_far")
            .agg(
                F.sum(F.when(F.col("first_date") == day, F.col("deliveries"))).alias(
                    "deliveries"
                ),
                F.sum("csv_files").alias("csv_files"),
                ELEVATION.merged_count().alias("elevations"),
                *ELEVATION.merged_metrics(),
            )
        )


def _cumulative_daily_hashes(drop: Drop) -> dict[date, int]:
    """Return a cumulative hash of all CSV deliveries through each delivery date, in date order."""
    by_day = filter_csv_files(drop.deliveries).groupBy(
        F.col("modified_at").cast("date")
    )
    hashes = dict(sorted(by_day.agg(deliveries_hash()).collect()))
    return dict(zip(hashes, accumulate(hashes.values(), operator.xor)))


def update_station_sketches(archive: DataFrame, folder: str) -> DataFrame:
    """Write one sketch per day in the input, and estimate distinct station counts from all stored sketches."""
    schema = columns("row_count bigint, sketch binary, period string")
    sketches = PartitionedTable(archive.sparkSession, folder, schema, ["period"])
    sketches.overwrite_partitions(daily_station_sketches(archive))
    return estimate_distinct_stations(sketches.read())
