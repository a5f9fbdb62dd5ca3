"""Queries that read and write station data as CSV, JSON and Parquet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.records import current_objects, find_overwritten_records
from slotwise.operators.rows import first_rows, headerless_rows, sample_per_feed
from slotwise.plans.archive import (
    TimePartitionedArchive,
    compact_archive,
    export_sorted,
    with_position,
)
from slotwise.plans.exports import export_json_records, export_slot_csv
from slotwise.queries.terms import STATION_COLUMNS, VALID_PREDICATE, with_ctes
from slotwise.schema import FIELDS
from slotwise.sources.drop import open_drop
from slotwise.sources.objects import read_uploads
from slotwise.sources.tables import read_table
from slotwise.storage import new_work_folder

DEFAULT_RANGE = (datetime(2024, 2, 26, 6), datetime(2024, 2, 27, 6))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 CSV rows, ordered by feed, file name and line number."""
    return first_rows(open_drop(spark, folder))


PREVIEW_ROWS_SQL = with_ctes(f"""
    SELECT (row_number() OVER (ORDER BY feed_id, file_name, line_no))::INTEGER AS position,
        feed_id, file_name, line_no, {STATION_COLUMNS}
    FROM csv_rows QUALIFY position <= 50""")


def sampled_feed_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of 50 CSV rows per feed."""
    return sample_per_feed(open_drop(spark, folder))


def csv_headerless_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of headerless CSV files, treating the first line as data."""
    return headerless_rows(open_drop(spark, folder))


CSV_HEADERLESS_READ_SQL = with_ctes(
    f"""
    SELECT feed_id, file_name, {STATION_COLUMNS} FROM csv_files JOIN typed_lines USING (file_id)
    WHERE file_id IN (SELECT file_id FROM typed_lines WHERE line_no = 1 AND id IS NOT NULL)"""
)


def json_objects_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest upload of each JSON object as typed columns, with the producers' extra quotes stripped."""
    return current_objects(read_uploads(spark, folder))


JSON_OBJECTS_LOAD_SQL = with_ctes(
    f"SELECT feed_id, object_key, put_id, uploads, {STATION_COLUMNS} FROM objects"
)


def overwritten_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid records missing from the JSON load because later uploads overwrote the same object keys."""
    return find_overwritten_records(read_uploads(spark, folder))


OVERWRITTEN_JSON_RECORDS_SQL = with_ctes(
    f"""
    SELECT feed_id, {STATION_COLUMNS}, count(*) AS uploads, max(put_at) AS last_put_at
    FROM uploaded ANTI JOIN objects USING (feed_id, {STATION_COLUMNS}) WHERE {VALID_PREDICATE} GROUP BY ALL"""
)


def json_record_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the master list as JSON Lines in the producers' format, and return each line with its decoded values."""
    return export_json_records(
        read_table(spark, folder, "stations"), new_work_folder(spark, "json-export")
    )


def slot_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive as CSV files by slot, and return the exported rows."""
    return export_slot_csv(
        read_table(spark, folder, "station_archive"),
        new_work_folder(spark, "csv-export"),
    )


SLOT_CSV_EXPORT_SQL = with_ctes("""
    SELECT slot, file_name, id, nullif(name, '') AS name, nullif(address, '') AS address, lon, lat, elevation
    FROM archive WHERE id IS NOT NULL AND slot IS NOT NULL""")


def sorted_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive sorted by station, and return its rows with their position in the files."""
    archive_df = read_table(spark, folder, "station_archive")
    return with_position(
        export_sorted(archive_df, new_work_folder(spark, "sorted-export"))
    )


def archive_range_read(
    spark: SparkSession,
    folder: str,
    slot_range: tuple[datetime, datetime] = DEFAULT_RANGE,
) -> DataFrame:
    """Write the archive partitioned by time, and read back a range of slots using partition pruning."""
    archive = TimePartitionedArchive(spark, new_work_folder(spark, "timed-archive"))
    archive.store(read_table(spark, folder, "station_archive"))
    return archive.read_range(*slot_range).select("slot", "feed_id", *FIELDS)


ARCHIVE_RANGE_READ_SQL = with_ctes(
    f"""
    SELECT slot, feed_id, {STATION_COLUMNS} FROM archive WHERE slot >= '{DEFAULT_RANGE[0]}' AND slot < '{DEFAULT_RANGE[1]}'"""
)


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive into a few sorted files per day, dropping header rows and exact duplicates."""
    return compact_archive(
        read_table(spark, folder, "station_archive"),
        new_work_folder(spark, "compaction"),
    )


ARCHIVE_COMPACTION_SQL = with_ctes(f"""
    SELECT feed_id, file_name, {STATION_COLUMNS}, slot::DATE AS slot_date, count(*) AS copies FROM archive
    WHERE (id IS NULL AND lon IS NULL AND lat IS NULL AND elevation IS NULL
        AND (name IS NULL AND address IS NULL OR name = 'name' AND address = 'address')) IS NOT TRUE
    GROUP BY ALL""")
