"""Exact and approximate metrics by slot, period, run, day and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.estimates import daily_percentiles, find_heavy_hitters
from slotwise.operators.metrics import (
    cell_metrics,
    compute_column_metrics,
    period_metrics,
    slot_metrics,
    stations_at_extremes,
)
from slotwise.operators.records import daily_station_metrics
from slotwise.plans.metrics import (
    DailyMetrics,
    append_run_history,
    update_station_sketches,
)
from slotwise.queries.terms import METRIC_AGGREGATES, VALID_PREDICATE, with_ctes
from slotwise.sinks.metric_tables import MetricTables
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.drop import open_drop
from slotwise.sources.tables import read_table
from slotwise.storage import new_work_folder


def column_metrics(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("lon", "lat", "elevation"),
) -> DataFrame:
    """Compute the min, max and mean of the archive's numeric columns in a single pass."""
    return compute_column_metrics(read_table(spark, folder, "station_archive"), columns)


COLUMN_METRICS_SQL = f"""
    SELECT min(lon) AS min_lon, max(lon) AS max_lon, avg(lon) AS average_lon,
        min(lat) AS min_lat, max(lat) AS max_lat, avg(lat) AS average_lat, {METRIC_AGGREGATES}
    FROM station_archive"""


def metrics_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute elevation metrics for each ten-minute slot across all feeds."""
    return slot_metrics(open_drop(spark, folder))


METRICS_PER_SLOT_SQL = with_ctes(
    f"""
    SELECT slot, count(DISTINCT file_id) AS csv_files, count(line_no) AS csv_rows, {METRIC_AGGREGATES}
    FROM csv_files LEFT JOIN delivered_rows USING (file_id) WHERE slot IS NOT NULL GROUP BY slot"""
)


def metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each feed's archived elevation metrics by hour, by day and overall."""
    return period_metrics(read_table(spark, folder, "station_archive"))


METRICS_ROLLUP_SQL = with_ctes(f"""
    SELECT feed_id, period, grain, count(*) AS elevations, {METRIC_AGGREGATES}
    FROM (
        SELECT *, unnest([strftime(slot, '%Y%m%d%H'), strftime(slot, '%Y%m%d'), 'all']) AS period,
            unnest(['hour', 'day', 'all']) AS grain
        FROM archive)
    WHERE elevation IS NOT NULL AND period IS NOT NULL GROUP BY ALL""")


def metrics_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return point-in-time metrics for each past run, using the files delivered by its trigger time."""
    tables = MetricTables(FolderWarehouse(spark, new_work_folder(spark, "run-history")))
    return append_run_history(
        read_table(spark, folder, "batch_requests"), open_drop(spark, folder), tables
    )


METRICS_RUN_HISTORY_SQL = with_ctes(f"""
    WITH seen AS (
        SELECT run_id, r.feed_id, file_id
        FROM batch_requests r LEFT JOIN csv_deliveries d ON d.feed_id = r.feed_id AND modified_at <= requested_at
        QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY modified_at DESC, file_id DESC) = 1)
    SELECT run_id, feed_id, count(DISTINCT file_id) AS csv_files, count(elevation) AS elevations, {METRIC_AGGREGATES}
    FROM seen LEFT JOIN delivered_rows USING (file_id) GROUP BY ALL""")


def metrics_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries incrementally by day, and return the overall metrics after each daily load."""
    metrics = DailyMetrics(spark, new_work_folder(spark, "daily-metrics"))
    metrics.catch_up(open_drop(spark, folder))
    return metrics.history()


METRICS_INCREMENTAL_REFRESH_SQL = with_ctes(f"""
    WITH days AS (SELECT modified_at::DATE AS load_date, count(*) AS arrivals FROM csv_deliveries GROUP BY ALL),
    seen AS (
        SELECT load_date, arrivals, file_id FROM days JOIN csv_deliveries ON modified_at::DATE <= load_date
        QUALIFY row_number() OVER (
            PARTITION BY load_date, feed_id, file_name ORDER BY modified_at DESC, file_id DESC) = 1)
    SELECT load_date, arrivals AS deliveries, count(DISTINCT file_id) AS csv_files, count(elevation) AS elevations,
        {METRIC_AGGREGATES}
    FROM seen LEFT JOIN delivered_rows USING (file_id) GROUP BY ALL""")


def replay_free_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily stream metrics deduplicated by station, alongside the raw mean that includes replayed records."""
    return daily_station_metrics(read_table(spark, folder, "stream_records"))


REPLAY_FREE_METRICS_SQL = with_ctes(f"""
    WITH latest AS (
        SELECT arrived_at::DATE AS arrival_date, elevation, count(*) OVER same_day AS records,
            avg(elevation) OVER same_day AS raw_average_elevation
        FROM stream WHERE {VALID_PREDICATE} WINDOW same_day AS (PARTITION BY arrived_at::DATE)
        QUALIFY row_number() OVER (PARTITION BY arrived_at::DATE, id ORDER BY arrived_at DESC, sequence_no DESC) = 1)
    SELECT arrival_date, records, raw_average_elevation, count(*) AS station_count, {METRIC_AGGREGATES}
    FROM latest GROUP BY ALL""")


def extreme_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations with the minimum and maximum archived elevation in each feed."""
    return stations_at_extremes(read_table(spark, folder, "station_archive"))


EXTREME_STATIONS_SQL = """
    WITH known AS (
        SELECT *, min(elevation) OVER feed AS lowest, max(elevation) OVER feed AS highest
        FROM station_archive WHERE id IS NOT NULL AND elevation IS NOT NULL WINDOW feed AS (PARTITION BY feed_id))
    SELECT feed_id, extreme, id, elevation, count(*) AS row_count, min(file_name) AS first_file_name
    FROM (SELECT *, 'min' AS extreme FROM known WHERE elevation = lowest
        UNION ALL SELECT *, 'max' FROM known WHERE elevation = highest)
    GROUP BY ALL"""


def grid_cell_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute elevation metrics for the station master list by one-degree grid cell."""
    return cell_metrics(read_table(spark, folder, "stations"))


GRID_CELL_METRICS_SQL = with_ctes(f"""
    SELECT floor(lon)::INTEGER AS cell_lon, floor(lat)::INTEGER AS cell_lat, count(*) AS station_count,
        count(elevation) AS elevations, {METRIC_AGGREGATES}
    FROM placed GROUP BY ALL""")


def approx_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reporting stations per day and overall from persisted daily sketches."""
    return update_station_sketches(
        read_table(spark, folder, "station_archive"), new_work_folder(spark, "sketches")
    )


def approx_elevation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate elevation percentiles per day."""
    return daily_percentiles(open_drop(spark, folder))


def approx_most_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy hitters: stations that account for at least one in 500 stream records."""
    return find_heavy_hitters(read_table(spark, folder, "stream_records"))


APPROX_MOST_REPLAYED_SQL = with_ctes(
    """
    SELECT id, count(*) AS records_estimate, (sum(count(*)) OVER ())::BIGINT AS total_records
    FROM stream WHERE id IS NOT NULL GROUP BY id QUALIFY records_estimate >= total_records / 500"""
)
