"""Shared DuckDB common table expressions (CTEs) for library concepts such as slot, current file and CSV row."""

STATION_COLUMNS = "id, name, address, lon, lat, elevation"
VALID_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL" for name in STATION_COLUMNS.split(", ")
)
METRIC_AGGREGATES = "min(elevation) AS min_elevation, max(elevation) AS max_elevation, avg(elevation) AS average_elevation"
SLOT_FILE_NAME_EXPR = "'stations.' || strftime(slot, '%Y%m%d%H%M') || '.csv'"

SLOT_EXPR = r"""CASE WHEN regexp_full_match(file_name, 'stations\.[0-9]{11}0\.csv') AND substr(file_name, 10, 4) >= '1970'
    THEN try_strptime(substr(file_name, 10, 12), '%Y%m%d%H%M') END"""

DECIMAL_REGEX = r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"
INTEGER = "[+-]?[0-9]+"


def _csv_number_sql(position: int, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(cells[{position}], '{pattern}') THEN try_cast(cells[{position}] AS {sql_type}) END"


def _json_records_sql(table: str, json_col: str) -> str:
    def extract_field(name: str, sql_type: str, *json_types: str) -> str:
        allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
        return f"CASE WHEN json_type(doc, '$.{name}') IN ({allowed_types}) THEN try_cast(doc ->> '$.{name}' AS {sql_type}) END"

    def extract_unquoted(name: str) -> str:
        return rf"""nullif(regexp_replace({extract_field(name, "VARCHAR", "VARCHAR")}, '(?s)^"(.*)"$', '\1'), '')"""

    return f"""
    SELECT *, {extract_field("id", "INTEGER", "BIGINT", "UBIGINT")} AS id,
        {extract_unquoted("name")} AS name, {extract_unquoted("address")} AS address,
        {extract_field("lon", "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")} AS lon,
        {extract_field("lat", "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")} AS lat,
        {extract_field("elevation", "INTEGER", "BIGINT", "UBIGINT")} AS elevation
    FROM (
        SELECT *, CASE WHEN json_valid({json_col}) THEN CASE WHEN json_type({json_col}) = 'OBJECT' THEN {json_col} END END AS doc
        FROM {table})"""


_SHARED_CTES = f"""
deliveries AS (SELECT *, {SLOT_EXPR} AS slot FROM (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM drop_files)),
csv_deliveries AS (SELECT * FROM deliveries WHERE ends_with(file_name, '.csv')),
current_files AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, file_name) AS times_delivered FROM deliveries WHERE file_name <> ''
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_name ORDER BY modified_at DESC, file_id DESC) = 1),
csv_files AS (SELECT * FROM current_files WHERE ends_with(file_name, '.csv')),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM drop_lines),
typed_lines AS (
    SELECT file_id, line_no, line, {_csv_number_sql(1, INTEGER, "INTEGER")} AS id,
        nullif(cells[2], '') AS name, nullif(cells[3], '') AS address,
        {_csv_number_sql(4, DECIMAL_REGEX, "DOUBLE")} AS lon, {_csv_number_sql(5, DECIMAL_REGEX, "DOUBLE")} AS lat,
        {_csv_number_sql(6, INTEGER, "INTEGER")} AS elevation
    FROM split_lines WHERE trim(line, ' ') <> ''),
delivered_rows AS (SELECT * FROM typed_lines WHERE line_no <> 1),
csv_rows AS (SELECT * FROM csv_files JOIN delivered_rows USING (file_id)),
requests AS (
    SELECT *, CASE WHEN regexp_full_match(batch_date, '[0-9]{{8}}') AND batch_date >= '1970'
            AND regexp_full_match(batch_hour, '[01]?[0-9]|2[0-3]')
        THEN try_strptime(batch_date || lpad(batch_hour, 2, '0'), '%Y%m%d%H') END AS batch_start
    FROM batch_requests),
batches AS (SELECT DISTINCT feed_id, batch_start FROM requests WHERE batch_start IS NOT NULL),
requested_slots AS (
    SELECT *, unnest(range(batch_start, batch_start + INTERVAL 1 HOUR, INTERVAL 10 MINUTE)) AS slot FROM batches),
landed AS (
    SELECT DISTINCT feed_id, substr(object_key, 6) AS file_name, size_bytes AS store_bytes, stored_at
    FROM store_objects WHERE regexp_full_match(object_key, 'data/[^/]+')),
archive AS (SELECT *, {SLOT_EXPR} AS slot FROM station_archive),
placed AS (SELECT * FROM stations WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0)),
stream AS ({_json_records_sql("stream_records", "payload")}),
uploaded AS ({_json_records_sql("json_objects", "body")} WHERE ends_with(object_key, '.json')),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, object_key) AS uploads FROM uploaded
    QUALIFY row_number() OVER (PARTITION BY feed_id, object_key ORDER BY put_at DESC, put_id DESC) = 1)"""


def with_ctes(query: str) -> str:
    """Wrap a query in a complete statement that defines the shared CTEs it may reference."""
    return f"WITH {_SHARED_CTES}\nSELECT * FROM ({query})"
