"""Copy raw files to the landing zone, either in full or only those missing from requested batches."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.slots import LANDED_PREFIX, MANIFEST_FOLDER, build_landing_key
from slotwise.operators.completeness import (
    BATCH_KEY,
    expected_files,
    malformed_requests,
    build_batch_requests,
)
from slotwise.operators.store import landed_files
from slotwise.schema import FILE_KEY
from slotwise.sinks.file_table import DELIVERY_FIELDS, FileLedger, FileTable
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.sources.drop import Drop, FolderDrop, open_drop
from slotwise.sources.objects import read_store_listing
from slotwise.storage import checkpoint, is_within, validate_no_overlap, join_path

log = logging.getLogger(__name__)

_DELIVERY_MATCH_KEYS = [*FILE_KEY, *DELIVERY_FIELDS, "deliveries"]


class LandingZone:
    """Raw lines under ``data/`` and a ``manifest/`` with one row per file. Empty files appear only in the manifest.

    Keys are flattened: a file's ``object_key`` is ``data/`` plus its name, regardless of its source folder. Lines are
    sorted by feed and file name, because text in arrival order compresses worse as the number of feeds grows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        lines_ddl = "object_key string, modified_at timestamp_ntz, line_no bigint, line string, line_bytes int"
        manifest_ddl = (
            "object_key string, deliveries bigint, line_count bigint, text_bytes bigint"
        )
        self.folder = folder
        self.lines = FileTable(
            spark,
            join_path(folder, LANDED_PREFIX),
            lines_ddl,
            sort_by=(*FILE_KEY, "line_no"),
        )
        self.manifest = FileLedger(
            spark, join_path(folder, MANIFEST_FOLDER), manifest_ddl
        )

    def land(self, drop: Drop, files: DataFrame) -> None:
        """Upsert current files by file key, skipping deliveries that have already been landed.

        The manifest is updated after the lines are written. Its totals come from the stored rows and their
        ``line_bytes`` column.
        """
        validate_no_overlap(drop.spark, self.folder, drop.folder)
        if isinstance(drop, FolderDrop) and is_within(
            drop.spark, self.folder, drop.folder
        ):
            raise ValueError(
                f"{self.folder} lies in the drop, so its files would be landed by the next run"
            )
        if self.manifest.exists():
            files = checkpoint(
                files.join(
                    self.manifest.read_near(files), _DELIVERY_MATCH_KEYS, "left_anti"
                )
            )
            if files.isEmpty():
                return
        has_existing_data = self.lines.exists()
        object_key = build_landing_key(F.col("file_name"))
        derived_columns = {
            "object_key": object_key,
            "line_bytes": F.octet_length("line"),
        }
        lines = drop.raw_lines_of(
            files.select("file_id", *FILE_KEY, "slot", "modified_at"), self.lines.layout
        )
        self.lines.replace_files(
            lines, files, derive=lambda df: df.withColumns(derived_columns)
        )

        by_file = (
            self.lines.rows_of(files) if has_existing_data else self.lines.read()
        ).groupBy(*FILE_KEY)
        totals = by_file.agg(
            F.count("*").alias("line_count"), F.sum("line_bytes").alias("text_bytes")
        )
        entries = files.join(totals, list(FILE_KEY), "left").fillna(
            0, ["line_count", "text_bytes"]
        )
        self.manifest.replace_files(entries.withColumn("object_key", object_key), files)


def land_drop(spark: SparkSession, drop_folder: str, landing_folder: str) -> DataFrame:
    """Land every current file, regardless of extension, and return the manifest rows for this drop."""
    drop = open_drop(spark, drop_folder)
    zone = LandingZone(spark, landing_folder)
    zone.land(drop, checkpoint(drop.current_files))
    landed = zone.manifest.read().join(drop.listing, "file_id", "left_semi")
    return landed.select(
        "feed_id",
        "object_key",
        "file_id",
        "modified_at",
        "deliveries",
        "line_count",
        "text_bytes",
    )


def refetch_batches(
    spark: SparkSession,
    drop_folder: str,
    store_folder: str,
    landing_folder: str,
    requests: DataFrame | tuple[str, str],
) -> DataFrame:
    """Check that each requested batch has all six files, and fetch only the missing ones from the drop.

    A file is ``present`` if it is in the store or was already landed, and otherwise ``fetched`` or ``missing``.
    Requests that do not identify a batch are logged and written to ``malformed_requests`` in the landing folder.

    :param requests: rows with feed_id, batch_date and batch_hour, or a (date, hour) tuple to check for every feed.
    """
    validate_no_overlap(spark, landing_folder, drop_folder)
    drop = open_drop(spark, drop_folder)
    zone = LandingZone(spark, landing_folder)
    store = read_store_listing(spark, store_folder)
    if isinstance(requests, tuple):
        requests = build_batch_requests(
            drop.listing.select("feed_id").union(store.select("feed_id")), *requests
        )
    _report_malformed(requests, join_path(landing_folder, "malformed_requests"))

    stored_keys = (
        landed_files(store)
        .select(*FILE_KEY)
        .union(zone.manifest.read().select(*FILE_KEY))
        .distinct()
    )
    status = (
        F.when(F.col("stored"), "present")
        .when(F.col("file_id").isNotNull(), "fetched")
        .otherwise("missing")
    )
    file_statuses = checkpoint(
        expected_files(requests)
        .join(stored_keys.withColumn("stored", F.lit(True)), list(FILE_KEY), "left")
        .join(drop.current_files.drop("slot"), list(FILE_KEY), "left")
        .withColumn("status", status)
        .withColumn("file_id", F.when(F.col("status") == "fetched", F.col("file_id")))
    )
    zone.land(drop, file_statuses.where(F.col("status") == "fetched"))

    line_counts = zone.manifest.read().select(
        *FILE_KEY, "file_id", F.col("line_count").alias("fetched_lines")
    )
    is_complete = F.bool_and(F.col("status") != "missing").over(
        Window.partitionBy(*BATCH_KEY)
    )
    return file_statuses.join(line_counts, [*FILE_KEY, "file_id"], "left").select(
        "feed_id",
        "slot",
        "file_name",
        "status",
        "file_id",
        "fetched_lines",
        is_complete.alias("batch_complete"),
    )


def _report_malformed(requests: DataFrame, folder: str) -> None:
    if (
        count := SnapshotTable(requests.sparkSession, folder)
        .publish(malformed_requests(requests))
        .count()
    ):
        log.warning("%d requests name no batch; they are listed in %s", count, folder)
