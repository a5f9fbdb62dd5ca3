"""Maintain the station master table and its version history."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.changes import build_station_versions
from slotwise.operators.stations import latest_station_rows, upsert_stations
from slotwise.relational.chunks import PREPARTITIONED, mark_prepartitioned
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import open_drop
from slotwise.storage import validate_no_overlap


def merge_deliveries(
    spark: SparkSession, input_folder: str, stations: DataFrame, table_folder: str
) -> DataFrame:
    """Upsert each station's latest delivered values into the master table, seeded from ``stations`` on first run."""
    validate_no_overlap(spark, table_folder, input_folder)
    table = SnapshotTable(spark, table_folder)
    existing = table.read() if table.current() else stations
    merged = upsert_stations(
        existing, latest_station_rows(open_drop(spark, input_folder), id_type="bigint")
    )
    # The join produces one row per station, evenly partitioned by ID, so the writer can skip repartitioning.
    return table.publish(mark_prepartitioned(merged)).drop(PREPARTITIONED)


def write_history(archive: DataFrame, table_folder: str) -> DataFrame:
    """Rebuild the station version history from the archive, replacing the stored history."""
    return SnapshotTable(archive.sparkSession, table_folder).publish(
        build_station_versions(archive)
    )
