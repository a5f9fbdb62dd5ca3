"""Completeness and reconciliation checks that expected files were delivered and reached the store."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.completeness import (
    check_batches,
    daily_lateness,
    find_unexpected_files,
    find_delivery_gaps,
    check_request_timing,
    find_missing_slots,
)
from slotwise.operators.copies import find_duplicate_deliveries
from slotwise.operators.file_checks import find_size_mismatches
from slotwise.operators.past_runs import evaluate_input_gate
from slotwise.operators.store import (
    reconcile_conversion,
    data_manifest,
    reconcile_landing,
)
from slotwise.queries.terms import SLOT_EXPR, SLOT_FILE_NAME_EXPR, with_ctes
from slotwise.sources.drop import open_drop
from slotwise.sources.objects import read_store_listing
from slotwise.sources.tables import read_table


def store_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects under ``data/`` with their file name, format and slot."""
    return data_manifest(read_store_listing(spark, folder))


STORE_MANIFEST_SQL = f"""
    SELECT DISTINCT feed_id, object_key, file_name,
        CASE WHEN file_name = '' THEN 'folder' WHEN file_name LIKE '%.csv' THEN 'csv'
            WHEN file_name LIKE '%.json' THEN 'json' ELSE 'other' END AS kind,
        object_key LIKE '%/%/%' AS is_nested, {SLOT_EXPR} AS slot, size_bytes, stored_at
    FROM (SELECT *, regexp_extract(object_key, '[^/]*$') AS file_name FROM store_objects)
    WHERE starts_with(object_key, 'data/')"""


def input_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run's feed had usable input at trigger time."""
    return evaluate_input_gate(
        read_table(spark, folder, "batch_requests"), open_drop(spark, folder).listing
    )


INPUT_GATE_SQL = with_ctes("""
    WITH seen AS (
        SELECT run_id, r.feed_id, file_name, size_bytes
        FROM batch_requests r LEFT JOIN deliveries d ON d.feed_id = r.feed_id AND modified_at <= requested_at
        QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY modified_at DESC, file_id DESC) = 1)
    SELECT run_id, feed_id, count(*) FILTER (file_name LIKE '%.csv') AS csv_files,
        count(*) FILTER (file_name LIKE '%.csv' AND size_bytes > 0) AS filled_files,
        CASE WHEN count(file_name) = 0 THEN 'absent' WHEN filled_files > 0 THEN 'open' ELSE 'empty' END AS gate
    FROM seen GROUP BY run_id, feed_id""")


def missing_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected ten-minute files that each feed never delivered."""
    return find_missing_slots(
        read_table(spark, folder, "batch_requests"), open_drop(spark, folder)
    )


MISSING_SLOTS_SQL = with_ctes(
    f"""
    WITH owed AS (
        SELECT feed_id, unnest(range(min(batch_start), max(batch_start) + INTERVAL 1 HOUR, INTERVAL 10 MINUTE)) AS slot
        FROM batches GROUP BY feed_id)
    SELECT feed_id, slot, {SLOT_FILE_NAME_EXPR} AS file_name FROM owed ANTI JOIN deliveries USING (feed_id, slot)"""
)


def incomplete_batches(
    spark: SparkSession, folder: str, on_incomplete: str = "warn"
) -> DataFrame:
    """Return hourly batches missing any of their six files. Warn about them, or raise if ``on_incomplete="fail"``."""
    return check_batches(
        read_table(spark, folder, "batch_requests"),
        open_drop(spark, folder),
        on_incomplete,
    )


INCOMPLETE_BATCHES_SQL = with_ctes("""
    WITH hours AS (
        SELECT * FROM batches UNION SELECT feed_id, date_trunc('hour', slot) FROM current_files WHERE slot IS NOT NULL),
    slots AS (
        SELECT *, unnest(range(batch_start, batch_start + INTERVAL 1 HOUR, INTERVAL 10 MINUTE)) AS slot FROM hours)
    SELECT feed_id, batch_start, count(file_id)::INTEGER AS slots_present,
        (count(*) FILTER (size_bytes = 0))::INTEGER AS empty_files,
        string_agg(strftime(slot, '%M'), ',' ORDER BY slot) FILTER (file_id IS NULL) AS missing_minutes,
        EXISTS (SELECT 1 FROM batches b WHERE b.feed_id = s.feed_id AND b.batch_start = s.batch_start) AS requested
    FROM slots s LEFT JOIN current_files USING (feed_id, slot) GROUP BY s.feed_id, s.batch_start
    HAVING slots_present < 6""")


def unexpected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered files that do not belong to any requested batch, with the reason."""
    return find_unexpected_files(
        read_table(spark, folder, "batch_requests"), open_drop(spark, folder)
    )


UNEXPECTED_FILES_SQL = with_ctes("""
    SELECT feed_id, file_name, file_id, slot,
        CASE WHEN file_name NOT LIKE '%.csv' THEN 'not_csv' WHEN slot IS NULL THEN 'bad_name' ELSE 'not_requested' END
            AS reason
    FROM current_files ANTI JOIN requested_slots USING (feed_id, slot)""")


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that differ between the drop and the store."""
    return reconcile_landing(
        open_drop(spark, folder).current_files, read_store_listing(spark, folder)
    )


LANDING_RECONCILIATION_SQL = with_ctes(
    """
    SELECT feed_id, file_name,
        CASE WHEN store_bytes IS NULL THEN 'not_landed' WHEN file_id IS NULL THEN 'store_only'
            WHEN stored_at < modified_at THEN 'outdated' WHEN size_bytes <> store_bytes THEN 'size_differs' END
            AS finding,
        size_bytes AS drop_bytes, store_bytes
    FROM current_files FULL JOIN landed USING (feed_id, file_name) WHERE finding IS NOT NULL"""
)


def conversion_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored files pending conversion, and orphaned outputs whose source file is missing."""
    return reconcile_conversion(read_store_listing(spark, folder))


CONVERSION_BACKLOG_SQL = with_ctes(
    """
    WITH outputs AS (
        SELECT feed_id, file_name, count(*) AS objects, sum(size_bytes) AS bytes,
            max(stored_at) FILTER (object_key = 'parquet/' || file_name || '/_SUCCESS') AS finished_at
        FROM (SELECT DISTINCT *, regexp_extract(object_key, '^parquet/([^/]*)/', 1) AS file_name FROM store_objects)
        GROUP BY ALL)
    SELECT feed_id, file_name,
        CASE WHEN stored_at IS NULL THEN 'orphaned' WHEN objects IS NULL THEN 'unconverted'
            WHEN finished_at IS NULL THEN 'unfinished' WHEN finished_at < stored_at THEN 'outdated' END AS finding,
        coalesce(objects, 0) AS output_objects, coalesce(bytes, 0)::BIGINT AS output_bytes
    FROM landed FULL JOIN outputs USING (feed_id, file_name) WHERE file_name LIKE '%.csv' AND finding IS NOT NULL"""
)


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's outages as ranges of consecutive slots without data."""
    return find_delivery_gaps(open_drop(spark, folder))


DELIVERY_GAPS_SQL = with_ctes("""
    WITH gaps AS (
        SELECT feed_id, slot + INTERVAL 10 MINUTE AS gap_start,
            lead(slot) OVER (PARTITION BY feed_id ORDER BY slot) - INTERVAL 10 MINUTE AS gap_end
        FROM current_files WHERE slot IS NOT NULL AND size_bytes > 0)
    SELECT *, date_diff('minute', gap_start, gap_end) // 10 + 1 AS gap_slots,
        (SELECT count(*) FROM current_files c WHERE c.feed_id = g.feed_id AND slot BETWEEN gap_start AND gap_end)
            AS empty_files
    FROM gaps g WHERE gap_start <= gap_end""")


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays relative to slot time, and redelivery counts, per feed and day."""
    return daily_lateness(open_drop(spark, folder))


DELIVERY_LATENESS_SQL = with_ctes("""
    WITH slots AS (
        SELECT feed_id, slot, count(*) AS times,
            floor((epoch_us(min(modified_at)) - epoch_us(slot)) / 1e6)::BIGINT AS delay
        FROM deliveries WHERE slot IS NOT NULL GROUP BY feed_id, slot)
    SELECT feed_id, slot::DATE AS slot_date, count(*) AS slots_delivered, count(*) FILTER (delay > 600) AS late_slots,
        count(*) FILTER (delay < 0) AS early_slots, count(*) FILTER (times > 1) AS redelivered_slots,
        max(delay) AS max_delay_seconds, avg(delay) AS average_delay_seconds
    FROM slots GROUP BY ALL""")


def identical_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries that are line-for-line duplicates of an earlier delivery from the same feed."""
    return find_duplicate_deliveries(open_drop(spark, folder))


IDENTICAL_FILES_SQL = """
    WITH texts AS (SELECT file_id, list(line ORDER BY line_no) AS all_lines FROM drop_lines GROUP BY file_id)
    SELECT file_id, feed_id, first(file_id) OVER (same ORDER BY modified_at, file_id) AS original_file_id,
        len(all_lines) AS line_count, count(*) OVER same AS group_size
    FROM drop_files JOIN texts USING (file_id)
    WINDOW same AS (PARTITION BY feed_id, all_lines) QUALIFY file_id <> original_file_id"""


def request_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run's hourly batch was complete at trigger time, or the remaining wait if it ran early."""
    return check_request_timing(
        read_table(spark, folder, "batch_requests"), open_drop(spark, folder)
    )


REQUEST_TIMING_SQL = with_ctes(
    """
    WITH slots AS (
        SELECT feed_id, date_trunc('hour', slot) AS batch_start, min(modified_at) AS arrival
        FROM deliveries WHERE slot IS NOT NULL GROUP BY feed_id, slot)
    SELECT run_id, feed_id, batch_start, (count(*) FILTER (arrival <= requested_at))::INTEGER AS slots_arrived,
        CASE WHEN batch_start IS NULL THEN 'malformed' WHEN slots_arrived = 6 THEN 'ready'
            WHEN count(arrival) = 6 THEN 'too_early' ELSE 'incomplete' END AS finding,
        CASE WHEN finding = 'too_early' THEN ceil((epoch_us(max(arrival)) - epoch_us(requested_at)) / 1e6)::BIGINT END
            AS wait_seconds
    FROM requests LEFT JOIN slots USING (feed_id, batch_start) GROUP BY run_id, feed_id, batch_start, requested_at"""
)


def listed_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries whose content length is inconsistent with their listed file size."""
    return find_size_mismatches(open_drop(spark, folder))


LISTED_SIZE_CHECK_SQL = with_ctes("""
    WITH measured AS (
        SELECT file_id, feed_id, file_name, size_bytes, count(line_no) AS line_count,
            coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes, count(line) AS readable
        FROM deliveries LEFT JOIN drop_lines USING (file_id) WHERE file_name <> '' GROUP BY ALL)
    SELECT * EXCLUDE (readable),
        CASE WHEN size_bytes < text_bytes + line_count - 1 THEN 'longer_than_listed'
            WHEN readable = line_count AND size_bytes > text_bytes + 2 * line_count THEN 'shorter_than_listed'
        END AS finding
    FROM measured WHERE finding IS NOT NULL""")
