"""Explicit schemas for station records and input tables. The library never infers station column types."""

from functools import cache

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The six station fields, in CSV column order.
_FIELD_TYPES = {
    "id": IntegerType(),
    "name": StringType(),
    "address": StringType(),
    "lon": DoubleType(),
    "lat": DoubleType(),
    "elevation": IntegerType(),
}

FIELDS = tuple(_FIELD_TYPES)
VALUE_FIELDS = FIELDS[1:]
TEXT_FIELDS = ("name", "address")
HEADER = ",".join(FIELDS)

# Deliveries use 32-bit IDs; the master list and the archive use 64-bit IDs.
STATION_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _FIELD_TYPES.items()]
)
MASTER_STATION_SCHEMA = StructType(
    [StructField("id", LongType()), *STATION_SCHEMA.fields[1:]]
)

# Sentinel value that senders use for an unknown elevation.
UNKNOWN_ELEVATION = -9999

# A file is identified by its feed and name, regardless of the directory it was delivered to.
FILE_KEY = ("feed_id", "file_name")

_MASTER_STATION_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in MASTER_STATION_SCHEMA
)
_DELIVERY_COLUMNS = "file_id bigint, feed_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz"
_LINE_COLUMNS = "file_id bigint, line_no bigint, line string"

TABLES = {
    "drop_files": _DELIVERY_COLUMNS,
    "drop_lines": _LINE_COLUMNS,
    "manual_files": _DELIVERY_COLUMNS,
    "manual_lines": _LINE_COLUMNS,
    "store_objects": "feed_id bigint, object_key string, size_bytes bigint, stored_at timestamp_ntz",
    "batch_requests": "run_id bigint, feed_id bigint, batch_date string, batch_hour string, requested_at timestamp_ntz",
    "stream_records": (
        "sequence_no bigint, shard_key string, sent_at timestamp_ntz, arrived_at timestamp_ntz, payload string"
    ),
    "json_objects": "put_id bigint, feed_id bigint, object_key string, put_at timestamp_ntz, body string",
    "station_archive": f"feed_id bigint, file_name string, {_MASTER_STATION_COLUMNS}",
    "stations": _MASTER_STATION_COLUMNS,
}


def columns(*parts: str | StructType) -> StructType:
    """Concatenate schemas, each given as a ``StructType`` or a DDL string."""
    return StructType(
        [
            field
            for part in parts
            for field in (_parse_ddl(part) if isinstance(part, str) else part)
        ]
    )


@cache
def _parse_ddl(text: str) -> tuple[StructField, ...]:
    return tuple(StructType.fromDDL(text))
