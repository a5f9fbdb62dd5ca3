"""Audit previous loads from the object store listing, without reading any objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.slots import (
    CONVERTED_PREFIX,
    SUCCESS_MARKER,
    LANDED_PREFIX,
    extract_file_name,
    is_csv,
    is_json,
    parse_slot,
)
from slotwise.schema import FILE_KEY


def data_manifest(listing: DataFrame) -> DataFrame:
    """Return one row per object under ``data/``, with its file name, kind and slot."""
    key = F.col("object_key")
    name = extract_file_name(key)
    kind = (
        F.when(name == "", "folder")
        .when(is_csv(name), "csv")
        .when(is_json(name), "json")
        .otherwise("other")
    )
    return (
        listing.where(key.startswith(LANDED_PREFIX))
        .distinct()
        .select(
            "feed_id",
            "object_key",
            name.alias("file_name"),
            kind.alias("kind"),
            (F.substring_index(key, "/", 2) != key).alias("is_nested"),
            parse_slot(name).alias("slot"),
            "size_bytes",
            "stored_at",
        )
    )


def landed_files(listing: DataFrame) -> DataFrame:
    """Return the files directly under ``data/``."""
    top_level_files = data_manifest(listing).where(
        ~F.col("is_nested") & (F.col("kind") != "folder")
    )
    return top_level_files.select(
        *FILE_KEY, F.col("size_bytes").alias("store_bytes"), "stored_at"
    )


def reconcile_landing(current_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return files whose stored copy is missing, outdated or a different size, and files found only in the store."""
    source_files = current_files.select(
        *FILE_KEY, F.col("size_bytes").alias("drop_bytes"), "modified_at"
    )
    finding = (
        F.when(F.col("stored_at").isNull(), "not_landed")
        .when(F.col("modified_at").isNull(), "store_only")
        .when(F.col("stored_at") < F.col("modified_at"), "outdated")
        .when(F.col("drop_bytes") != F.col("store_bytes"), "size_differs")
    )
    return (
        source_files.join(landed_files(listing), list(FILE_KEY), "full")
        .select(*FILE_KEY, finding.alias("finding"), "drop_bytes", "store_bytes")
        .where(F.col("finding").isNotNull())
    )


def reconcile_conversion(listing: DataFrame) -> DataFrame:
    """Return CSV files whose output under ``parquet/NAME/`` is missing, incomplete, outdated or orphaned.

    Inputs and outputs share their second path segment, so a single aggregation matches them without a join.
    """
    key = F.col("object_key")
    segments = F.split(key, "/", 3)
    name = F.get(segments, 1)
    subpath = F.get(segments, 2)
    is_input = key.startswith(LANDED_PREFIX) & subpath.isNull()
    is_output = key.startswith(CONVERTED_PREFIX) & subpath.isNotNull()
    per_file = (
        listing.where((is_input | is_output) & is_csv(name))
        .distinct()
        .groupBy("feed_id", name.alias("file_name"))
        .agg(
            F.max(F.when(is_input, F.col("stored_at"))).alias("landed_at"),
            F.max(F.when(subpath == SUCCESS_MARKER, F.col("stored_at"))).alias(
                "finished_at"
            ),
            F.count_if(is_output).alias("output_objects"),
            F.sum(F.when(is_output, F.col("size_bytes")).otherwise(0)).alias(
                "output_bytes"
            ),
        )
    )
    finding = (
        F.when(F.col("landed_at").isNull(), "orphaned")
        .when(F.col("output_objects") == 0, "unconverted")
        .when(F.col("finished_at").isNull(), "unfinished")
        .when(F.col("finished_at") < F.col("landed_at"), "outdated")
    )
    findings = per_file.select(
        *FILE_KEY, finding.alias("finding"), "output_objects", "output_bytes"
    )
    return findings.where(F.col("finding").isNotNull())


def files_to_backfill(csv_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return CSV files that are missing from the store (``reason`` is ``new``) or outdated there (``changed``)."""
    reason = F.when(F.col("stored_at").isNull(), "new").when(
        F.col("stored_at") < F.col("modified_at"), "changed"
    )
    joined = csv_files.join(landed_files(listing), list(FILE_KEY), "left")
    return joined.select(*csv_files.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
