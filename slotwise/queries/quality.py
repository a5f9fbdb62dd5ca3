"""Data quality queries: schema conformance of rows, files and records, and reconciliation between sources."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.archive import find_conflicts_within_files, profile_columns
from slotwise.operators.file_checks import (
    detect_header_drift,
    summarize_file_quality,
    check_strict_parsing,
)
from slotwise.operators.records import profile_json_fields
from slotwise.operators.stations import reconcile_csv_and_stream, check_station_coverage
from slotwise.plans.quarantine import repair_rows, split_rows
from slotwise.queries.terms import (
    DECIMAL_REGEX,
    INTEGER,
    STATION_COLUMNS,
    VALID_PREDICATE,
    with_ctes,
)
from slotwise.schema import FIELDS, FILE_KEY, HEADER, TEXT_FIELDS, VALUE_FIELDS
from slotwise.sources.drop import open_drop
from slotwise.sources.tables import read_table
from slotwise.storage import new_work_folder


def _names_where_sql(condition: str, columns: tuple[str, ...]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END" for name in columns
    )
    return f"concat_ws(',', {cases})"


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the CSV rows into a typed table and a quarantine table, and return the quarantined rows."""
    _, quarantine_df = split_rows(spark, data_dir, new_work_folder(spark, "quarantine"))
    return quarantine_df.select(*FILE_KEY, "line_no", "line", "id", "null_fields")


QUARANTINE_SPLIT_SQL = with_ctes(f"""
    SELECT feed_id, file_name, line_no, line, id, {_names_where_sql("{0} IS NULL", FIELDS)} AS null_fields
    FROM csv_rows WHERE NOT ({VALID_PREDICATE})""")


def quarantine_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null fields in invalid CSV rows from the master list, and return each row with its repair outcome."""
    repaired_df = repair_rows(
        spark,
        data_dir,
        read_table(spark, data_dir, "stations"),
        new_work_folder(spark, "refill"),
    )
    return repaired_df.select(*FILE_KEY, "line_no", *FIELDS, "fields_filled", "outcome")


QUARANTINE_REFILL_SQL = with_ctes(f"""
    WITH filled AS (
        SELECT feed_id, file_name, line_no, r.id::BIGINT AS id, s.id IS NOT NULL AS listed,
            {", ".join(f"coalesce(r.{name}, s.{name}) AS {name}" for name in VALUE_FIELDS)},
            {" + ".join(f"(r.{name} IS NULL AND s.{name} IS NOT NULL)::INTEGER" for name in VALUE_FIELDS)}
                AS fields_filled
        FROM (SELECT * FROM csv_rows WHERE NOT ({VALID_PREDICATE})) r LEFT JOIN stations s ON r.id = s.id)
    SELECT feed_id, file_name, line_no, {STATION_COLUMNS}, fields_filled,
        CASE WHEN id IS NULL THEN 'no_id' WHEN NOT listed THEN 'unlisted' WHEN {VALID_PREDICATE} THEN 'repaired'
            ELSE 'incomplete' END AS outcome
    FROM filled""")


def strict_cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first line in each CSV file that fails strict parsing, if any."""
    return check_strict_parsing(open_drop(spark, data_dir))


STRICT_CAST_CHECK_SQL = with_ctes(
    f"""
    WITH judged AS (
        SELECT file_id, line_no, CASE
            WHEN line IS NULL OR len(cells) < 6 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(cells[1], ' *{INTEGER} *') THEN 'id'
            WHEN NOT regexp_full_match(cells[4], ' *{DECIMAL_REGEX} *') THEN 'lon'
            WHEN NOT regexp_full_match(cells[5], ' *{DECIMAL_REGEX} *') THEN 'lat'
            WHEN NOT regexp_full_match(cells[6], ' *{INTEGER} *') THEN 'elevation' END AS fault
        FROM split_lines WHERE line_no <> 1),
    stops AS (
        SELECT file_id, min(line_no) AS first_bad_line, arg_min(fault, line_no) AS problem
        FROM judged WHERE fault IS NOT NULL GROUP BY ALL)
    SELECT feed_id, file_name, problem IS NULL AS passed, first_bad_line, problem,
        count(line_no) FILTER (problem IS NULL OR line_no < first_bad_line) AS rows_accepted
    FROM csv_files LEFT JOIN stops USING (file_id) LEFT JOIN judged USING (file_id) GROUP BY ALL"""
)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files whose header differs from the declared schema, with the type of drift."""
    return detect_header_drift(open_drop(spark, data_dir))


HEADER_DRIFT_REPORT_SQL = with_ctes(rf"""
    WITH headers AS (
        SELECT feed_id, file_name, line AS header, string_split('{HEADER}', ',') AS declared, coalesce(list_transform(
            string_split(regexp_replace(line, '^\x{{FEFF}}', ''), ','),
            lambda part: translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), [])
            AS found
        FROM csv_files JOIN drop_lines USING (file_id) WHERE line_no = 1 AND line IS DISTINCT FROM '{HEADER}')
    SELECT feed_id, file_name, header,
        CASE WHEN found = declared THEN 'cosmetic' WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
            WHEN found[1:6] = declared THEN 'extended' ELSE 'unrecognized' END AS drift,
        len(list_filter(declared, lambda field: NOT list_contains(found, field)))::INTEGER AS names_missing
    FROM headers""")


def json_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the stream's JSON payloads."""
    return profile_json_fields(read_table(spark, data_dir, "stream_records"))


JSON_MEMBER_DRIFT_SQL = with_ctes("""
    WITH members AS (
        SELECT arrived_at, member.key AS member_name,
            CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'number' ELSE lower(member.type) END AS json_type
        FROM (SELECT DISTINCT sequence_no, arrived_at, doc FROM stream WHERE doc IS NOT NULL), json_each(doc) member)
    SELECT member_name, json_type, count(*) AS records, min(arrived_at) AS first_arrived_at,
        max(arrived_at) AS last_arrived_at,
        member_name IN ('name', 'address') AND json_type = 'string'
            OR member_name IN ('id', 'lon', 'lat', 'elevation') AND json_type = 'number' AS as_declared
    FROM members GROUP BY member_name, json_type""")


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line and row counts for each CSV file, and classify it as empty, header-only, clean or dirty."""
    return summarize_file_quality(open_drop(spark, data_dir))


FILE_QUALITY_REPORT_SQL = with_ctes(f"""
    WITH counted AS (
        SELECT feed_id, file_name, (SELECT count(*) FROM drop_lines l WHERE l.file_id = f.file_id) AS line_count,
            count(line_no) AS csv_rows, count(line_no) FILTER (NOT ({VALID_PREDICATE})) AS invalid_rows,
            count(DISTINCT id) AS distinct_ids,
            count(*) FILTER ({VALID_PREDICATE}) - count(DISTINCT ({STATION_COLUMNS})) FILTER ({VALID_PREDICATE}) AS repeated_rows
        FROM csv_files f LEFT JOIN delivered_rows USING (file_id) GROUP BY feed_id, file_name, f.file_id)
    SELECT *, CASE WHEN line_count = 0 THEN 'empty' WHEN csv_rows = 0 THEN 'no_rows'
        WHEN invalid_rows = 0 AND repeated_rows = 0 THEN 'clean' ELSE 'dirty' END AS state
    FROM counted""")


def conflicting_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that have conflicting values within a single archived file."""
    return find_conflicts_within_files(read_table(spark, data_dir, "station_archive"))


CONFLICTING_STATION_ROWS_SQL = f"""
    SELECT feed_id, file_name, id, count(*) AS row_count,
        {_names_where_sql("count(DISTINCT {0}) > 1", VALUE_FIELDS)} AS conflicting_fields
    FROM station_archive WHERE id IS NOT NULL GROUP BY ALL HAVING conflicting_fields <> ''"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each declared archive column: null, distinct, NaN and space-padded counts, and maximum length."""
    return profile_columns(read_table(spark, data_dir, "station_archive"), FIELDS)


def _profile_sql(name: str) -> str:
    nan_count_sql = (
        f"count(*) FILTER (isnan({name}))" if name in ("lon", "lat") else "NULL"
    )
    padded_count_sql = (
        f"count(*) FILTER ({name} <> trim({name}, ' '))"
        if name in TEXT_FIELDS
        else "NULL"
    )
    max_length_sql = f"max(length({name}))" if name in TEXT_FIELDS else "NULL"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, ({nan_count_sql})::BIGINT AS nan_count, ({padded_count_sql})::BIGINT AS padded_count,
        ({max_length_sql})::INTEGER AS max_length
    FROM station_archive"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, FIELDS))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master list stations that were never delivered, and delivered stations missing from the master list."""
    stations_df, records_df = (
        read_table(spark, data_dir, name) for name in ("stations", "stream_records")
    )
    return check_station_coverage(stations_df, open_drop(spark, data_dir), records_df)


STATION_COVERAGE_SQL = with_ctes("""
    WITH delivered AS (
        SELECT id::BIGINT AS id, coalesce(in_files, 0) AS csv_rows, coalesce(in_stream, 0) AS stream_count
        FROM (SELECT id, count(*) AS in_files FROM csv_rows WHERE id IS NOT NULL GROUP BY id)
        FULL JOIN (SELECT id, count(DISTINCT sequence_no) AS in_stream FROM stream WHERE id IS NOT NULL GROUP BY id)
            USING (id))
    SELECT id, 'unlisted' AS finding, csv_rows, stream_count FROM delivered ANTI JOIN stations USING (id)
    UNION ALL
    SELECT id, 'silent', 0, 0 FROM stations ANTI JOIN delivered USING (id)""")


def csv_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's latest values between the CSV files and the stream."""
    return reconcile_csv_and_stream(
        open_drop(spark, data_dir), read_table(spark, data_dir, "stream_records")
    )


CSV_STREAM_RECONCILIATION_SQL = with_ctes(f"""
    WITH c AS (
        SELECT * FROM csv_rows WHERE {VALID_PREDICATE} AND slot IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY slot DESC, file_id DESC, line_no DESC) = 1),
    s AS (
        SELECT * FROM stream WHERE {VALID_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, sequence_no DESC) = 1),
    compared AS (
        SELECT id, nullif({_names_where_sql("c.{0} <> s.{0}", VALUE_FIELDS)}, '') AS differing_fields,
            c.elevation AS csv_elevation, s.elevation AS stream_elevation
        FROM c FULL JOIN s USING (id))
    SELECT id, CASE WHEN stream_elevation IS NULL THEN 'csv_only' WHEN csv_elevation IS NULL THEN 'stream_only'
            WHEN differing_fields IS NULL THEN 'equal' ELSE 'different' END AS status,
        differing_fields, csv_elevation, stream_elevation
    FROM compared""")
