"""Streaming queries. Each job runs until it has processed all available data in its input table."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.queries.terms import (
    METRIC_AGGREGATES,
    STATION_COLUMNS,
    VALID_PREDICATE,
    with_ctes,
)
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.objects import stream_records, stream_source
from slotwise.sources.tables import read_table, stream_options
from slotwise.storage import join_path, new_work_folder
from slotwise.streaming.activity import LoadAndLag, StationSessions
from slotwise.streaming.arrivals import (
    BatchNotices,
    ContinuousConversion,
    stream_arrivals,
)
from slotwise.streaming.increments import catch_up
from slotwise.streaming.metrics import RunningMetrics, SlotMetrics, TrailingMetrics
from slotwise.streaming.tables import (
    DistinctRecords,
    LiveMasterList,
    RawRecords,
    RecordTables,
)


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running elevation metrics over the stream, and return the last values appended to the result tables."""
    output_dir = new_work_folder(spark, "running-metrics")
    job = RunningMetrics(
        FolderWarehouse(spark, join_path(output_dir, "warehouse")),
        join_path(output_dir, "state"),
    )
    return catch_up(job, stream_records(spark, data_dir))


STREAM_METRICS_JOB_SQL = with_ctes(
    f"""
    SELECT count(*) AS records, count(elevation) AS elevations, {METRIC_AGGREGATES} FROM stream"""
)


def stream_raw_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each raw stream record exactly once, and summarize the stored data by shard key and hour."""
    output_dir = new_work_folder(spark, "raw-records")
    records = stream_source(
        spark, "parquet", stream_options(spark, data_dir, "stream_records")
    )
    return catch_up(
        RawRecords(
            spark, join_path(output_dir, "landed"), join_path(output_dir, "state")
        ),
        records,
    )


STREAM_RAW_LANDING_JOB_SQL = """
    SELECT shard_key, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
        count(*) FILTER (payload IS NULL) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        min(sequence_no) AS first_sequence_no, max(sequence_no) AS last_sequence_no
    FROM (SELECT DISTINCT * FROM stream_records) GROUP BY ALL"""


def stream_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each record exactly once to the typed table or the quarantine table, and return the rows of both."""
    return catch_up(
        RecordTables(spark, new_work_folder(spark, "record-tables")),
        stream_records(spark, data_dir),
    )


STREAM_TABLE_APPEND_SQL = with_ctes(f"""
    SELECT DISTINCT sequence_no, arrived_at, {STATION_COLUMNS}, CASE WHEN {VALID_PREDICATE} THEN 'table' ELSE 'quarantine' END AS destination,
        CASE WHEN NOT ({VALID_PREDICATE}) THEN payload END AS raw_payload
    FROM stream""")


def stream_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elevation metrics per ten-minute event-time window, with ten minutes of allowed lateness."""
    return catch_up(
        SlotMetrics(spark, new_work_folder(spark, "slot-metrics")),
        stream_records(spark, data_dir),
    )


STREAM_SLOT_METRICS_SQL = with_ctes(f"""
    SELECT slot, count(*) AS records, {METRIC_AGGREGATES}
    FROM (
        SELECT DISTINCT sequence_no, arrived_at, time_bucket(INTERVAL 10 MINUTE, sent_at) AS slot, elevation
        FROM stream)
    WHERE arrived_at <= slot + INTERVAL 20 MINUTE GROUP BY slot""")


def stream_dedup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replayed stream, and return its distinct valid station records."""
    return catch_up(
        DistinctRecords(spark, new_work_folder(spark, "first-sightings")),
        stream_records(spark, data_dir),
    )


STREAM_DEDUP_REPLAY_SQL = with_ctes(
    f"SELECT DISTINCT {STATION_COLUMNS} FROM stream WHERE {VALID_PREDICATE}"
)


def stream_station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into the master list and return it. A late-arriving record never overwrites a newer one."""
    job = LiveMasterList(spark, new_work_folder(spark, "live-master-list"))
    job.add_listed(read_table(spark, data_dir, "stations"))
    return catch_up(job, stream_records(spark, data_dir))


STREAM_STATION_UPSERT_SQL = with_ctes(
    f"""
    WITH newest AS (
        SELECT {STATION_COLUMNS}, CASE WHEN sent_at < arrived_at THEN sent_at ELSE arrived_at END AS as_of, sequence_no
        FROM stream WHERE {VALID_PREDICATE} QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC, sequence_no DESC) = 1)
    SELECT * FROM newest UNION ALL SELECT {STATION_COLUMNS}, NULL, NULL FROM stations ANTI JOIN newest USING (id)"""
)


def stream_csv_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CSV files as they arrive, and return each file's latest delivery with the number of rows written."""
    job = ContinuousConversion(
        spark, data_dir, new_work_folder(spark, "continuous-conversion")
    )
    return catch_up(
        job, stream_arrivals(spark, data_dir, new_work_folder(spark, "arrivals"))
    )


STREAM_CSV_CONVERSION_SQL = with_ctes(f"""
    SELECT feed_id, file_name, file_id, count(line_no) AS rows_written, {METRIC_AGGREGATES}
    FROM csv_files LEFT JOIN delivered_rows USING (file_id) GROUP BY ALL""")


def stream_batch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one completion notification per feed and hourly batch once all six files have arrived."""
    job = BatchNotices(spark, new_work_folder(spark, "notices"))
    return catch_up(
        job, stream_arrivals(spark, data_dir, new_work_folder(spark, "arrivals"))
    )


STREAM_BATCH_COMPLETION_SQL = with_ctes("""
    WITH slots AS (
        SELECT feed_id, date_trunc('hour', slot) AS batch_start, min(modified_at) AS arrival
        FROM deliveries WHERE slot IS NOT NULL GROUP BY feed_id, slot)
    SELECT feed_id, batch_start, min(arrival) AS first_file_at, max(arrival) AS completed_at,
        floor((epoch_us(max(arrival)) - epoch_us(batch_start)) / 1e6)::BIGINT AS wait_seconds
    FROM slots GROUP BY feed_id, batch_start HAVING count(*) = 6""")


def stream_trailing_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elevation metrics over 24-hour sliding windows that end on each hour."""
    return catch_up(
        TrailingMetrics(spark, new_work_folder(spark, "trailing-metrics")),
        stream_records(spark, data_dir),
    )


STREAM_TRAILING_DAY_METRICS_SQL = with_ctes(f"""
    SELECT date_trunc('hour', arrived_at) + to_hours(ahead) AS window_end, count(*) AS elevations, {METRIC_AGGREGATES}
    FROM (SELECT arrived_at, elevation, unnest(range(1, 25)) AS ahead FROM stream WHERE elevation IS NOT NULL)
    GROUP BY ALL""")


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's records, starting a new session after a gap of more than ten minutes."""
    return catch_up(
        StationSessions(spark, new_work_folder(spark, "sessions")),
        stream_records(spark, data_dir),
    )


STREAM_STATION_SESSIONS_SQL = with_ctes("""
    WITH marked AS (
        SELECT id, arrived_at, elevation,
            arrived_at > lag(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at) + INTERVAL 10 MINUTE AS after_pause
        FROM stream WHERE id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY arrived_at) AS pauses FROM marked)
    SELECT id, min(arrived_at) AS session_start, max(arrived_at) AS last_arrived_at, count(*) AS records,
        min(elevation) AS min_elevation, max(elevation) AS max_elevation
    FROM numbered GROUP BY id, pauses""")


def stream_load_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stream volume and lag per shard key and ten-minute window."""
    return catch_up(
        LoadAndLag(spark, new_work_folder(spark, "load-and-lag")),
        stream_records(spark, data_dir),
    )


STREAM_LOAD_AND_LAG_SQL = """
    SELECT shard_key, time_bucket(INTERVAL 10 MINUTE, arrived_at) AS window_start, count(*) AS records,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        count(*) FILTER (lag_ms > 600000) AS delayed_records, count(*) FILTER (lag_ms < 0) AS ahead_records,
        count(*) FILTER (sent_at IS NULL) AS untimed_records, max(lag_ms) AS max_lag_ms
    FROM (SELECT *, floor((epoch_us(arrived_at) - epoch_us(sent_at)) / 1000)::BIGINT AS lag_ms FROM stream_records)
    GROUP BY ALL"""
