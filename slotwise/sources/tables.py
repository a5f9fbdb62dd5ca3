"""Readers for input tables, each stored at ``<folder>/<name>.parquet`` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.schema import TABLES
from slotwise.storage import exists, join_path

# Streams process a backlog in micro-batches of at most this size, checkpointing progress after each one.
MICRO_BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder."""
    return join_path(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in a folder."""
    return exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its schema from ``TABLES``, or infer the schema if none is declared."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(folder, name))


def stream_options(
    spark: SparkSession, folder: str, name: str, files_per_increment: int | None = None
) -> dict:
    """Build the Parquet source options to stream files as they are added to a table, including in subfolders."""
    if not has_table(spark, folder, name):
        raise FileNotFoundError(f"{folder} has no table {name}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_increment}
        if files_per_increment
        else MICRO_BATCH_LIMIT
    )
    # Use a glob, because the streaming file source rejects a direct path to a single file.
    return {
        "path": table_path(folder, f"{{{name}}}"),
        "recursiveFileLookup": True,
        **rate_limit,
    }


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_increment: int | None = None
) -> DataFrame:
    """Read a table declared in ``TABLES`` as a stream that picks up newly added files."""
    options = stream_options(spark, folder, name, files_per_increment)
    return spark.readStream.load(format="parquet", schema=TABLES[name], **options)
