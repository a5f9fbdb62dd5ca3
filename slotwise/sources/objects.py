"""Readers for object store listings and JSON records. They use a folder's tables, falling back to its plain files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from slotwise.functions.fields import conform_to_schema
from slotwise.functions.slots import (
    CONVERTED_PREFIX,
    SUCCESS_MARKER,
    LEDGER_FOLDER,
    MANIFEST_FOLDER,
    build_landing_key,
)
from slotwise.functions.times import as_wall_clock
from slotwise.schema import TABLES, columns
from slotwise.sources.files import PlainFiles, list_files, stream_json_files
from slotwise.sources.tables import has_table, read_table, stream_table
from slotwise.storage import has_data, join_path

_FILE_FORMATS = ("csv", "json", "orc", "parquet")

# Record column expressions for sources with their own schema. Kafka offsets are only unique within a partition.
_DEFAULT_FIELD_MAPPINGS = {
    "kafka": {
        "sequence_no": "shiftleft(bigint(`partition`), 48) + `offset`",
        "shard_key": "coalesce(string(key), string(`partition`))",
        "sent_at": "if(timestampType = 0, `timestamp`, null)",
        "arrived_at": "`timestamp`",
        "payload": "value",
    }
}


def read_store_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed_id, object_key, size_bytes and stored_at for every object. An object may appear more than once.

    This library's jobs compact many source files into each Parquet file. For such a store, the listing is derived from
    the manifest and ledger, as if each file had its own landed copy and completed output, stored at its delivery time.
    """
    if has_table(spark, folder, "store_objects"):
        return read_table(spark, folder, "store_objects")
    if not has_data(spark, join_path(folder, MANIFEST_FOLDER)):
        listing = list_files(spark, folder).drop("file_id")
        return listing.withColumnsRenamed(
            {"path": "object_key", "modified_at": "stored_at"}
        )

    def read_objects(
        metadata_folder: str, object_key: Column, size_bytes: Column
    ) -> DataFrame:
        entries = spark.read.parquet(join_path(folder, metadata_folder)).select(
            "feed_id", object_key, size_bytes, "modified_at"
        )
        return entries.toDF(*columns(TABLES["store_objects"]).names)

    landed_objects = read_objects(
        MANIFEST_FOLDER, build_landing_key(F.col("file_name")), F.col("size_bytes")
    )
    if not has_data(spark, join_path(folder, LEDGER_FOLDER)):
        return landed_objects
    marker_key = F.concat(
        F.lit(CONVERTED_PREFIX), "file_name", F.lit(f"/{SUCCESS_MARKER}")
    )
    return landed_objects.union(read_objects(LEDGER_FOLDER, marker_key, F.lit(0)))


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return put_id, feed_id, object_key, put_at and body for every upload of a single-record JSON object."""
    if has_table(spark, folder, "json_objects"):
        return read_table(spark, folder, "json_objects")
    files = PlainFiles(spark, folder).json_bodies().drop("size_bytes")
    return files.withColumnsRenamed(
        {"file_id": "put_id", "path": "object_key", "modified_at": "put_at"}
    )


def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sequence_no, shard_key, sent_at, arrived_at and payload from a table or a folder of landed records.

    Each plain JSON file is one record with a null sent_at. Use ``stream_source`` for other sources.
    """
    if has_table(spark, folder, "stream_records"):
        return stream_table(spark, folder, "stream_records")
    return stream_json_files(spark, folder).select(
        F.col("file_id").alias("sequence_no"),
        F.col("feed_id").cast("string").alias("shard_key"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.col("modified_at").alias("arrived_at"),
        F.col("body").alias("payload"),
    )


def stream_source(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, object],
    field_mappings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Open any Spark streaming source by format and options, and map it to the ``stream_records`` schema.

    File sources are read with the declared schema. Kafka columns are mapped by default.

    :param field_mappings: SQL expressions over the source columns, for record columns that the source lacks.
    """
    schema = columns(TABLES["stream_records"])
    expressions = {
        **_DEFAULT_FIELD_MAPPINGS.get(source_format, {}),
        **(field_mappings or {}),
    }
    if unknown_fields := [name for name in expressions if name not in schema.names]:
        raise ValueError(
            f"a record has no {', '.join(unknown_fields)}; its columns are {', '.join(schema.names)}"
        )
    reader = spark.readStream.format(source_format).options(**options)
    source_df = (
        reader.schema(schema) if source_format in _FILE_FORMATS else reader
    ).load()
    records = source_df.select(
        [F.expr(expressions.get(name, name)).alias(name) for name in schema.names]
    )
    timestamp_columns = (
        field.name for field in records.schema if field.dataType == TimestampType()
    )
    return conform_to_schema(
        records.withColumns(
            {name: as_wall_clock(F.col(name)) for name in timestamp_columns}
        ),
        schema,
    )
