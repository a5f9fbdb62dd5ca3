"""Elevation metrics over the JSON record stream: cumulative, per event-time slot, and over a sliding one-day window."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.json_text import decode_stations
from slotwise.functions.measures import ELEVATION
from slotwise.functions.slots import SLOT
from slotwise.functions.times import (
    DAY,
    HOUR,
    floor_time,
    interval_literal,
    build_time_sequence,
)
from slotwise.schema import STATION_SCHEMA, columns
from slotwise.sinks.merged import MergedTable
from slotwise.sinks.metric_tables import AVERAGE_TABLE, MIN_MAX_TABLE, MetricTables
from slotwise.sinks.partitioned import PartitionedTable
from slotwise.sinks.warehouse import Warehouse
from slotwise.storage import cached, list_dir, join_path, write_text
from slotwise.streaming import increments
from slotwise.streaming.ledger import RecordLedger

PROGRESS_TABLE = "stream_progress"

_SUMMARY_COLUMNS = ELEVATION.summary_columns(STATION_SCHEMA["elevation"].dataType)


def _with_elevation(records_df: DataFrame) -> DataFrame:
    return decode_stations(records_df, "payload", ["elevation"])


class RunningMetrics:
    """Cumulative metrics over all records, appended to the two result tables after each micro-batch.

    The streaming state is a single row. Each micro-batch is a run whose ID combines the stream ID and the batch ID.
    Only the first batch after a start can be a retry, so only that batch checks the tables for its run ID.
    Record counts are written to ``stream_progress``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        state_folder: str,
        min_max_table: str = MIN_MAX_TABLE,
        average_table: str = AVERAGE_TABLE,
    ):
        self._warehouse = warehouse
        self._tables = MetricTables(warehouse, min_max_table, average_table)
        self._progress_folder = join_path(state_folder, "progress")
        self._stream_id = _stream_id(warehouse.spark, join_path(state_folder, "id"))
        self._last_appended: int | None = None

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, appending one row to each table per micro-batch."""
        self._last_appended = None
        totals_df = _with_elevation(records_df).agg(
            F.count("*").alias("records"),
            F.count("elevation").alias("elevations"),
            *ELEVATION.metrics(),
        )
        return increments.start(
            totals_df, self._append, self._progress_folder, every, mode="complete"
        )

    def read(self) -> DataFrame:
        """Return one row with the stored counts and metrics as of the latest micro-batch."""
        progress_df = self._warehouse.read(
            PROGRESS_TABLE, columns("run_id string, records bigint, elevations bigint")
        )
        runs_df = progress_df.where(F.col("run_id").startswith(self._stream_id)).join(
            self._tables.read(), "run_id"
        )
        return runs_df.agg(
            *(
                F.zeroifnull(F.max_by(name, "run_id")).alias(name)
                for name in ("records", "elevations")
            ),
            *(F.max_by(name, "run_id").alias(name) for name in ELEVATION.metric_names),
        )

    def _append(self, totals_df: DataFrame, batch_id: int) -> None:
        run_id = f"{self._stream_id}-{batch_id:012d}"
        is_new_batch, self._last_appended = self._last_appended == batch_id - 1, None
        with cached(totals_df.withColumn("run_id", F.lit(run_id))) as run_df:
            tables = {
                **self._tables.split(run_df),
                PROGRESS_TABLE: run_df.select("run_id", "records", "elevations"),
            }
            for table, df in tables.items():
                if is_new_batch:
                    self._warehouse.append(table, df)
                else:
                    self._warehouse.append_once(table, df, ["run_id"], run_id)
        self._last_appended = batch_id


def _stream_id(spark: SparkSession, path: str) -> str:
    """Get or create a stream ID tied to the state directory, since batch IDs restart at 0 with a new checkpoint."""
    if not list_dir(spark, path):
        write_text(spark, join_path(path, f"stream-{uuid.uuid4().hex}"))
    return list_dir(spark, path)[0]


class SlotMetrics:
    """Metrics over deduplicated records per ten-minute slot of event time (``sent_at``).

    A record is late if it arrives more than ``allowed_lateness`` after its slot ends. Lateness uses the record's own
    timestamps rather than a watermark, which one producer with a fast clock would advance for all producers. Output
    goes to ``slots/`` and ``records/``, where ``late`` and ``untimed`` records are quarantined with their payload.
    """

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness: timedelta = SLOT
    ):
        count_schema = "slot timestamp_ntz, increment bigint, records bigint"
        slot_schema = columns(
            count_schema, _SUMMARY_COLUMNS, "average_elevation double, slot_date date"
        )
        value_schema = "sent_at timestamp_ntz, slot timestamp_ntz, elevation int, payload string, increment bigint"
        self._slots = PartitionedTable(
            spark, join_path(path, "slots"), slot_schema, ["slot_date"]
        )
        self._records = RecordLedger(
            spark, join_path(path, "records"), value_schema, split_by="destination"
        )
        self._state_folder = join_path(path, "state")
        self._patience = allowed_lateness

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, updating the slots affected by each micro-batch."""
        destination = (
            F.when(F.col("slot").isNull(), "untimed")
            .when(
                F.col("arrived_at")
                > F.col("slot") + interval_literal(SLOT + self._patience),
                "late",
            )
            .otherwise("counted")
        )
        routed_df = records_df.withColumn(
            "slot", floor_time(F.col("sent_at"), SLOT)
        ).withColumn("destination", destination)
        return increments.start(routed_df, self._update, self._state_folder, every)

    def read(self) -> DataFrame:
        """Return one row per slot with at least one counted record, including slots that are still open."""
        return self._slots.read().select("slot", "records", *ELEVATION.metric_names)

    def set_aside(self) -> DataFrame:
        """Return the records quarantined for arriving late or having no event time."""
        return self._records.read().where(F.col("destination") != "counted")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new records tagged with the batch ID, then merge them into the per-slot aggregates.

        Each slot stores the last batch ID applied to it, so a retry skips slots that were already updated.
        """
        is_counted = F.col("destination") == "counted"
        derived_cols = {
            "payload": F.when(~is_counted, F.col("payload")),
            "increment": F.lit(batch_id),
        }
        with cached(batch_df):
            self._records.append_unseen(
                batch_df, lambda df: _with_elevation(df).withColumns(derived_cols)
            )
            counted_df = self._records.read_days_of(batch_df).where(
                is_counted & (F.col("increment") == batch_id)
            )
        by_slot = counted_df.groupBy(
            "slot", F.col("slot").cast("date").alias("slot_date")
        )
        with cached(
            by_slot.agg(F.count("*").alias("records"), *ELEVATION.summary())
        ) as updates_df:
            existing_df = self._slots.read_partitions_of(updates_df)
            pending_df = updates_df.join(
                existing_df.where(F.col("increment") == batch_id), "slot", "left_anti"
            )
            combined_df = existing_df.unionByName(
                pending_df.withColumn("increment", F.lit(batch_id)),
                allowMissingColumns=True,
            )
            self._slots.overwrite_partitions(
                combined_df.groupBy("slot", "slot_date").agg(
                    F.max("increment").alias("increment"),
                    F.sum("records").alias("records"),
                    *ELEVATION.merged_summary(),
                    ELEVATION.merged_average().alias("average_elevation"),
                )
            )


class TrailingMetrics:
    """Metrics over sliding arrival-time windows of length ``span``, one ending at every full hour.

    A native sliding window would update 24 entries per record. Instead, records are pre-aggregated by hour and only
    the hourly aggregates are merged into windows. The query is stateless, so late records are never dropped.
    """

    def __init__(self, spark: SparkSession, path: str, span: timedelta = DAY):
        if span <= timedelta() or span % HOUR:
            raise ValueError(f"the span must be a whole number of hours, not {span}")
        schema = columns("window_start timestamp_ntz", _SUMMARY_COLUMNS)
        self._hours = MergedTable(
            spark, join_path(path, "hours"), schema, ["window_start"], self._merge
        )
        self._state_folder = join_path(path, "state")
        self._span = span

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, maintaining the hourly aggregates in ``hours/``."""
        elevations_df = (
            _with_elevation(records_df)
            .where(F.col("elevation").isNotNull())
            .select("arrived_at", "elevation")
        )
        return increments.start(elevations_df, self._add, self._state_folder, every)

    def read(self) -> DataFrame:
        """Return one row per window that contains at least one elevation."""
        window_ends = build_time_sequence(
            F.col("window_start") + interval_literal(HOUR), self._span // HOUR, HOUR
        )
        return (
            self._hours.read()
            .withColumn("window_end", F.explode(window_ends))
            .groupBy("window_end")
            .agg(
                ELEVATION.merged_count().alias("elevations"),
                *ELEVATION.merged_metrics(),
            )
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = floor_time(F.col("arrived_at"), HOUR).alias("window_start")
        self._hours.add(batch_df.groupBy(hour).agg(*ELEVATION.summary()), batch_id)

    @staticmethod
    def _merge(summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("window_start").agg(*ELEVATION.merged_summary())
