"""Batch load jobs, from raw landing to the result tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.measures import Measure
from slotwise.functions.times import time_literal
from slotwise.operators.audit import reconcile_converted_files
from slotwise.plans.batch_etl import NoInputError, run_batch_etl, summarize_feeds
from slotwise.plans.conversion import (
    TrackedConversion,
    apply_redeliveries,
    backfill,
    convert_drop,
    convert_first_deliveries,
    convert_mixed_prefix,
)
from slotwise.plans.landing import LandingZone, land_drop, refetch_batches
from slotwise.plans.metrics import append_metrics
from slotwise.plans.quarantine import load_complete_batches
from slotwise.plans.restart_drill import simulate_restart
from slotwise.plans.store_check import check_store
from slotwise.queries.terms import (
    METRIC_AGGREGATES,
    STATION_COLUMNS,
    SLOT_FILE_NAME_EXPR,
    VALID_PREDICATE,
    with_ctes,
)
from slotwise.schema import FIELDS, FILE_KEY, STATION_SCHEMA, columns
from slotwise.sinks.file_table import FileTable
from slotwise.sinks.warehouse import FolderWarehouse
from slotwise.sources.drop import open_drop
from slotwise.sources.tables import read_table
from slotwise.storage import no_rows, join_path, new_work_folder

log = logging.getLogger(__name__)

FIRST_RUN = "1"
GLOB_RUNS = (
    ("csv/*.csv", "elevation"),
    ("*/stations.{20240229,20240301}[01]??0.csv", "lat"),
)
STORE_LOADS = (datetime(2024, 2, 29, 12), datetime(2024, 3, 1, 12))


def elevation_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the min, max and mean elevation of all CSV rows to the two result tables."""
    return append_metrics(
        spark,
        folder,
        FolderWarehouse(spark, new_work_folder(spark, "metrics")),
        FIRST_RUN,
    )


ELEVATION_METRICS_JOB_SQL = with_ctes(f"SELECT {METRIC_AGGREGATES} FROM csv_rows")


def csv_to_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every CSV file to typed, compressed Parquet, and return the converted rows."""
    return convert_drop(spark, folder, new_work_folder(spark, "conversion")).select(
        *FILE_KEY, *FIELDS
    )


CSV_TO_PARQUET_JOB_SQL = with_ctes(
    f"SELECT feed_id, file_name, {STATION_COLUMNS} FROM csv_rows"
)


def conversion_audit(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Reconcile each CSV file with its Parquet output, running a new conversion if no output folder is given."""
    if output_folder is None:
        convert_drop(spark, folder, output_folder := new_work_folder(spark, "audit"))
    return reconcile_converted_files(
        open_drop(spark, folder), TrackedConversion(spark, output_folder).rows.read()
    )


CONVERSION_AUDIT_SQL = with_ctes("""
    SELECT feed_id, file_name, count(line_no) AS csv_rows, count(line_no) AS stored_rows, 'agrees' AS verdict
    FROM csv_files LEFT JOIN delivered_rows USING (file_id) GROUP BY ALL""")


def raw_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every current file to the landing zone unchanged, and return the manifest."""
    return land_drop(spark, folder, new_work_folder(spark, "landing"))


RAW_LANDING_JOB_SQL = with_ctes("""
    SELECT feed_id, 'data/' || file_name AS object_key, file_id, modified_at, times_delivered AS deliveries,
        count(line_no) AS line_count, coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes
    FROM current_files LEFT JOIN drop_lines USING (file_id) GROUP BY ALL""")


def validate_and_refetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the store has all six files for each requested hour, and fetch missing files from the drop."""
    requests_df = read_table(spark, folder, "batch_requests")
    return refetch_batches(
        spark, folder, folder, new_work_folder(spark, "refetch"), requests_df
    )


VALIDATE_AND_REFETCH_JOB_SQL = with_ctes(f"""
    WITH checked AS (
        SELECT e.feed_id, batch_start, e.slot, e.file_name, c.file_id AS delivery,
            CASE WHEN stored_at IS NOT NULL THEN 'present' WHEN c.file_id IS NOT NULL THEN 'fetched' ELSE 'missing' END
                AS status
        FROM (SELECT *, {SLOT_FILE_NAME_EXPR} AS file_name FROM requested_slots) e
        LEFT JOIN landed USING (feed_id, file_name) LEFT JOIN current_files c USING (feed_id, file_name))
    SELECT feed_id, slot, file_name, status, CASE WHEN status = 'fetched' THEN delivery END AS file_id,
        CASE WHEN status = 'fetched' THEN (SELECT count(*) FROM drop_lines l WHERE l.file_id = delivery) END
            AS fetched_lines,
        bool_and(status <> 'missing') OVER (PARTITION BY feed_id, batch_start) AS batch_complete
    FROM checked""")


def batch_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full batch ETL and return its summary. If the input check fails, report every feed as ``no_input``."""
    requests_df = read_table(spark, folder, "batch_requests")
    output_folder = new_work_folder(spark, "batch-etl")
    warehouse = FolderWarehouse(spark, join_path(output_folder, "warehouse"))
    try:
        return run_batch_etl(
            spark, folder, requests_df, output_folder, warehouse, FIRST_RUN
        )
    except NoInputError as error:
        log.warning("nothing was loaded: %s", error)
        return summarize_feeds(open_drop(spark, folder), requests_df)


BATCH_ETL_JOB_SQL = with_ctes(
    f"""
    WITH passing AS (SELECT DISTINCT feed_id FROM csv_files WHERE size_bytes > 0)
    SELECT feed_id, 'complete' AS status,
        (SELECT count(*) FROM current_files c WHERE c.feed_id = p.feed_id) AS files_landed,
        count(line_no) AS rows_converted, count(line_no) FILTER (NOT ({VALID_PREDICATE})) AS rows_invalid,
        (SELECT count(*) FROM requested_slots r ANTI JOIN current_files USING (feed_id, slot)
            WHERE r.feed_id = p.feed_id) AS slots_missing,
        {METRIC_AGGREGATES}
    FROM passing p LEFT JOIN csv_rows USING (feed_id) GROUP BY p.feed_id
    UNION ALL
    SELECT feed_id, 'no_input', 0, 0, 0, 0, NULL, NULL, NULL
    FROM (SELECT feed_id FROM drop_files UNION SELECT feed_id FROM batch_requests) ANTI JOIN passing USING (feed_id)"""
)


def glob_etl_job(
    spark: SparkSession, folder: str, runs: tuple[tuple[str, str], ...] = GLOB_RUNS
) -> DataFrame:
    """Run the full batch ETL for each (glob, column) pair in a separate output folder, and report the loaded feeds."""
    counts_ddl = "run_no int, feed_id bigint, measured_column string, csv_files bigint, rows_converted bigint"
    report_df = no_rows(
        spark,
        columns(counts_ddl, "min_value double, max_value double, average_value double"),
    )
    for run_no, (glob, column) in enumerate(runs, start=1):
        run_folder = new_work_folder(spark, "glob-etl")
        warehouse = FolderWarehouse(spark, join_path(run_folder, "warehouse"))
        tables = (f"{column}_range", f"{column}_mean")
        try:
            summary_df = run_batch_etl(
                spark,
                folder,
                None,
                run_folder,
                warehouse,
                str(run_no),
                glob,
                column,
                *tables,
            )
        except NoInputError as error:
            log.warning("nothing was loaded: %s", error)
            continue
        loaded_df = summary_df.join(
            TrackedConversion(spark, run_folder)
            .ledger.read()
            .groupBy("feed_id")
            .count(),
            "feed_id",
        )
        metric_columns = ("count", "rows_converted", *Measure(column).metric_names)
        report_df = report_df.union(
            loaded_df.select(F.lit(run_no), "feed_id", F.lit(column), *metric_columns)
        )
    return report_df


GLOB_ETL_JOB_SQL = with_ctes(r"""
    WITH chosen AS (
        SELECT * FROM csv_deliveries JOIN (VALUES
            (1, 'elevation', 'csv/[^/]*\.csv'), (2, 'lat', '[^/]*/stations\.(20240229|20240301)[01][^/][^/]0\.csv'))
            runs(run_no, measured_column, pattern) ON regexp_full_match(path, pattern)
        QUALIFY row_number() OVER (PARTITION BY run_no, feed_id, file_name ORDER BY modified_at DESC, file_id DESC) = 1)
    SELECT run_no, feed_id, measured_column, count(DISTINCT file_id) AS csv_files, count(line_no) AS rows_converted,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS average_value
    FROM (SELECT *, if(run_no = 1, elevation, lat) AS value FROM chosen LEFT JOIN delivered_rows USING (file_id))
    GROUP BY ALL HAVING max(size_bytes) > 0""")


def own_store_check_job(
    spark: SparkSession, folder: str, cutoffs: tuple[datetime, datetime] = STORE_LOADS
) -> DataFrame:
    """Land and convert up to the first cutoff, only land up to the second, and reconcile the store with the drop."""
    drop = open_drop(spark, folder)
    store_folder = new_work_folder(spark, "own-store")
    first_drop, second_drop = (
        drop.where(F.col("modified_at") < time_literal(cutoff)) for cutoff in cutoffs
    )
    LandingZone(spark, store_folder).land(first_drop, first_drop.current_files)
    TrackedConversion(spark, store_folder).load(first_drop, first_drop.csv_files)
    LandingZone(spark, store_folder).land(second_drop, second_drop.current_files)
    return check_store(spark, folder, store_folder, store_folder)


OWN_STORE_CHECK_JOB_SQL = with_ctes(f"""
    WITH held AS (
        SELECT feed_id, file_name, last(file_id ORDER BY modified_at, file_id) AS current_id,
            last(file_id ORDER BY modified_at, file_id) FILTER (modified_at < '{STORE_LOADS[1]}') AS landed_file_id,
            last(file_id ORDER BY modified_at, file_id)
                FILTER (modified_at < '{STORE_LOADS[0]}' AND ends_with(file_name, '.csv')) AS converted_file_id
        FROM deliveries WHERE file_name <> '' GROUP BY ALL)
    SELECT feed_id, file_name, landed_file_id, converted_file_id,
        CASE WHEN landed_file_id IS NULL THEN 'not_landed' WHEN landed_file_id = current_id THEN 'ok' ELSE 'outdated'
        END AS landing,
        CASE WHEN landed_file_id IS NULL OR NOT ends_with(file_name, '.csv') THEN NULL
            WHEN converted_file_id IS NULL THEN 'unconverted' WHEN converted_file_id = landed_file_id THEN 'ok'
            ELSE 'outdated' END AS conversion,
        (SELECT count(*) FROM delivered_rows WHERE file_id = converted_file_id) AS rows_converted
    FROM held""")


def batch_etl_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Fail a run between its two metric appends, resume it, start a new run, and report outputs after each attempt."""
    return simulate_restart(spark, folder, new_work_folder(spark, "restart-drill"))


BATCH_ETL_RESTART_SQL = with_ctes("""
    SELECT attempt, run_no, metrics_status, convert_status, min_max::BIGINT AS min_max_rows,
        averages::BIGINT AS average_rows, (SELECT count(*) FROM csv_rows) AS parquet_rows,
        CASE WHEN attempt > 1 THEN (SELECT avg(elevation) FROM csv_rows) END AS average_elevation
    FROM (VALUES (1, 1, 'failed', 'done', 1, 0), (2, 1, 'done', 'skipped', 1, 1), (3, 2, 'done', 'done', 2, 2))
        attempts(attempt, run_no, metrics_status, convert_status, min_max, averages)""")


def validated_sorted_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid rows from complete hourly batches as sorted Parquet, and report every batch with at least one file."""
    output_folder = new_work_folder(spark, "validated-load")
    warehouse = FolderWarehouse(spark, join_path(output_folder, "warehouse"))
    return load_complete_batches(
        spark, folder, join_path(output_folder, "rows"), warehouse
    )


VALIDATED_SORTED_LOAD_JOB_SQL = with_ctes(
    f"""
    WITH hours AS (
        SELECT feed_id, date_trunc('hour', slot) AS batch_start, count(*)::INTEGER AS slots_present
        FROM csv_files WHERE slot IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT feed_id, date_trunc('hour', slot) AS batch_start, 6 AS slots_present, {VALID_PREDICATE} AS valid,
            CASE WHEN {VALID_PREDICATE} THEN elevation END AS elevation
        FROM csv_rows)
    SELECT feed_id, batch_start, slots_present, CASE WHEN slots_present = 6 THEN 'loaded' ELSE 'held' END AS status,
        count(*) FILTER (valid) AS rows_loaded, count(*) FILTER (NOT valid) AS rows_rejected, {METRIC_AGGREGATES}
    FROM hours LEFT JOIN judged USING (feed_id, batch_start, slots_present) GROUP BY ALL"""
)


def incremental_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the CSV files that are missing or outdated in the store, and return their rows."""
    return backfill(spark, folder, folder, new_work_folder(spark, "backfill")).select(
        *FILE_KEY, "reason", *FIELDS
    )


INCREMENTAL_BACKFILL_SQL = with_ctes(
    f"""
    SELECT feed_id, file_name, CASE WHEN stored_at IS NULL THEN 'new' ELSE 'changed' END AS reason, {STATION_COLUMNS}
    FROM csv_rows LEFT JOIN landed USING (feed_id, file_name) WHERE stored_at IS NULL OR stored_at < modified_at"""
)


def redelivery_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each file's first delivery, apply redeliveries by slot, and report row counts before and after."""
    drop = open_drop(spark, folder)
    table = FileTable(
        spark, new_work_folder(spark, "redelivery"), STATION_SCHEMA, grain="slot"
    )
    convert_first_deliveries(drop, table)
    return apply_redeliveries(drop, table)


REDELIVERY_OVERWRITE_SQL = with_ctes("""
    WITH firsts AS (
        SELECT feed_id, file_name, first(file_id ORDER BY modified_at, file_id) AS first_id
        FROM csv_deliveries GROUP BY ALL)
    SELECT feed_id, file_name, first_id <> c.file_id AS replaced,
        (SELECT count(*) FROM delivered_rows r WHERE r.file_id = first_id) AS rows_before,
        (SELECT count(*) FROM delivered_rows r WHERE r.file_id = c.file_id) AS rows_after,
        (SELECT sum(elevation)::BIGINT FROM delivered_rows r WHERE r.file_id = c.file_id) AS elevation_sum
    FROM csv_files c JOIN firsts USING (feed_id, file_name)""")


def mixed_prefix_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV files and JSON objects into one table of distinct stations, with a count per format."""
    return convert_mixed_prefix(spark, folder, new_work_folder(spark, "mixed-prefix"))


MIXED_PREFIX_LOAD_SQL = with_ctes(f"""
    SELECT {STATION_COLUMNS}, count(*) FILTER (is_csv) AS csv_rows, count(*) FILTER (NOT is_csv) AS json_rows
    FROM (SELECT {STATION_COLUMNS}, true AS is_csv FROM csv_rows UNION ALL SELECT {STATION_COLUMNS}, false FROM objects)
    WHERE {VALID_PREDICATE} GROUP BY ALL""")
