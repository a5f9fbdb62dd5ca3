"""Stream monitoring jobs: activity sessions per station, and load and lag metrics per shard.

Both jobs persist the results of each micro-batch and keep no streaming state, so late records are never dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.json_text import decode_stations
from slotwise.functions.measures import ELEVATION
from slotwise.functions.slots import SLOT
from slotwise.functions.times import (
    MILLISECOND,
    count_elapsed_units,
    floor_time,
    interval_literal,
)
from slotwise.schema import columns
from slotwise.sinks.merged import MergedTable
from slotwise.storage import join_path
from slotwise.streaming import increments


class StationSessions:
    """Sessionizes each station's records, starting a new session after inactivity longer than ``gap``.

    Spark's session windows shuffle all of a station's records to one task and, without a watermark, re-emit every
    session in each micro-batch. This job instead pre-aggregates records into tumbling windows of length ``gap``, which
    cannot span two sessions. Each micro-batch stores its own sessions, and a station's sessions within ``gap`` of each
    other are merged, so a late record can bridge two existing sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SLOT):
        schema = columns(
            "id int, session_start timestamp_ntz, last_arrived_at timestamp_ntz, records bigint",
            "min_elevation int, max_elevation int",
        )
        self._sessions = MergedTable(
            spark, join_path(folder, "sessions"), schema, ["id"], self._merge
        )
        self._state_folder = join_path(folder, "state")
        self._gap = gap

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that sessionizes the records and writes the results to ``sessions/``."""
        valid_records = decode_stations(records, "payload", ["id", "elevation"]).where(
            F.col("id").isNotNull()
        )
        events = valid_records.select("id", "arrived_at", "elevation")
        return increments.start(events, self._add, self._state_folder, every)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._sessions.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = batch_df.groupBy(
            "id", floor_time(F.col("arrived_at"), self._gap).alias("window_start")
        ).agg(
            F.min("arrived_at").alias("session_start"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count("*").alias("records"),
            *ELEVATION.summary(),
        )
        self._sessions.add(partial_sessions, batch_id)

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        start = F.col("session_start")
        station_window = Window.partitionBy("id").orderBy("session_start")
        previous_end = F.max("last_arrived_at").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "begun_at",
                F.when(
                    start <= previous_end + interval_literal(self._gap), None
                ).otherwise(start),
            )
            .withColumn("session_start", F.max("begun_at").over(station_window))
            .groupBy("id", "session_start")
            .agg(
                F.max("last_arrived_at").alias("last_arrived_at"),
                F.sum("records").alias("records"),
                *ELEVATION.merged_range(),
            )
        )


class LoadAndLag:
    """Computes volume and lag metrics per shard key and ten-minute arrival window, without parsing payloads.

    Nearly all records share one shard key. This skew is harmless because each task pre-aggregates its own rows.
    """

    _KEYS = ("shard_key", "window_start")
    _SUMS = (
        "records",
        "payload_bytes",
        "delayed_records",
        "ahead_records",
        "untimed_records",
    )

    def __init__(
        self, spark: SparkSession, folder: str, delay_threshold: timedelta = SLOT
    ):
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*self._SUMS, "max_lag_ms")
        )
        schema = columns("shard_key string, window_start timestamp_ntz", metrics_ddl)
        self._windows = MergedTable(
            spark, join_path(folder, "windows"), schema, self._KEYS, self._merge
        )
        self._state_folder = join_path(folder, "state")
        self._delayed_after = delay_threshold

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that aggregates the records and writes the metrics to ``windows/``."""
        lag = F.col("max_lag_ms")
        lag_conditions = {
            "delayed": lag > self._delayed_after // MILLISECOND,
            "ahead": lag < 0,
            "untimed": lag.isNull(),
        }
        metrics = records.withColumn(
            "max_lag_ms",
            count_elapsed_units(F.col("sent_at"), F.col("arrived_at"), MILLISECOND),
        ).select(
            "shard_key",
            floor_time(F.col("arrived_at"), SLOT).alias("window_start"),
            F.lit(1).alias("records"),
            F.zeroifnull(F.octet_length("payload")).alias("payload_bytes"),
            *(
                F.when(condition, 1).otherwise(0).alias(f"{category}_records")
                for category, condition in lag_conditions.items()
            ),
            lag,
        )
        return increments.start(metrics, self._windows.add, self._state_folder, every)

    def read(self) -> DataFrame:
        """Return one row of metrics per shard key and non-empty window."""
        return self._windows.read()

    def _merge(self, metrics: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._SUMS)
        return metrics.groupBy(*self._KEYS).agg(
            *sums, F.max("max_lag_ms").alias("max_lag_ms")
        )
