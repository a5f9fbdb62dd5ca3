"""List folders of plain files and read them as text lines, or as CSV or JSON records with an explicit schema.

Files under a ``feed_id=<number>/`` subfolder belong to that feed, and all others to feed 0. A file's ``file_id`` is a
hash of its ``location``, the path relative to the root folder.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.csv_text import QUOTING
from slotwise.functions.globs import escape_glob, matches_glob, split_glob
from slotwise.functions.slots import CSV_SUFFIX, JSON_SUFFIX
from slotwise.functions.times import as_instant, as_wall_clock, time_literal
from slotwise.schema import TABLES, columns
from slotwise.session import get_size_setting_bytes
from slotwise.sources.tables import MICRO_BATCH_LIMIT
from slotwise.storage import (
    checkpoint,
    copy_file,
    exists,
    no_rows,
    qualify_path,
    join_path,
    walk,
    new_work_folder,
)

LOCATED_FILES = f"{TABLES['drop_files']}, location string"
DEFAULT_FEED = 0

_FEED_FOLDER = r"\Afeed_id=([0-9]+)/"
# Paths that Spark's readers skip, even when they are passed explicitly.
_HIDDEN = r"(?:\A|/)[._]|\._COPYING_(?:/|\z)"
_ENTRY = "location string, size_bytes bigint, modified_millis bigint"
_TEXT = "file_id bigint, file_bytes bigint, split_start bigint, line string"
_FILES_PER_PAGE = 200_000
# Spark lists up to this many paths on the driver. Above that, it launches a listing job.
_FILES_BY_NAME = 32


class PlainFiles:
    """Reader for all files under a folder, recursively, or for those matching a glob such as ``drop/*.csv``.

    Listing and reading both use the Hadoop FileSystem API, so they share the session's endpoints and credentials.
    Unlike Spark's built-in scans, this includes empty files and names that start with a dot or an underscore.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder, self._glob = (
            (path, None) if exists(spark, path) else split_glob(path)
        )

    def listing(self) -> DataFrame:
        """List each file's file_id, feed_id, path, size_bytes, modified_at and location without opening it.

        The listing is checkpointed to the shared folder one page at a time, so it is never fully held in memory.
        Folders deeper than the glob can match are not listed.
        """
        max_depth = None if self._glob is None else self._glob.count("/")
        entries = no_rows(self.spark, columns(_ENTRY))
        for page in batched(walk(self.spark, self.folder, max_depth), _FILES_PER_PAGE):
            table = pa.table(list(map(list, zip(*page))), names=entries.columns)
            entries = entries.union(
                checkpoint(self.spark.createDataFrame(table, _ENTRY))
            )
        location = F.col("location")
        if self._glob is not None:
            entries = entries.where(matches_glob(location, self._glob))
        modified_at = F.timestamp_millis("modified_millis")
        return entries.select(
            *_file_metadata_columns(location, F.col("size_bytes"), modified_at),
            location,
        )

    def lines(self, listing: DataFrame) -> DataFrame:
        """Read file_id, 1-based line_no and line for the listed files. The result may include other files.

        Files too small to be split are numbered without a shuffle. In larger files, lines are numbered within each
        split and offset by the line counts of the preceding splits, so no single task processes the whole file.
        """
        size_limits = (
            get_size_setting_bytes(self.spark, f"spark.sql.files.{name}Bytes")
            for name in ("maxPartition", "openCostIn")
        )
        text_df = self._text(listing)
        is_single_split = F.col("file_bytes") <= min(size_limits)
        split_key = ["file_id", "split_start"]
        large_file_lines = text_df.where(~is_single_split).withColumn(
            "read_order", F.monotonically_increasing_id()
        )
        preceding_splits = (
            Window.partitionBy("file_id")
            .orderBy("split_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        lines_before = F.coalesce(F.sum("count").over(preceding_splits), F.lit(0))
        offsets = (
            large_file_lines.groupBy(*split_key)
            .count()
            .select(*split_key, lines_before.alias("lines_before"))
        )
        line_no = F.col("lines_before") + F.row_number().over(
            Window.partitionBy(*split_key).orderBy("read_order")
        )
        numbered_lines = large_file_lines.join(offsets, split_key).select(
            "file_id", line_no.alias("line_no"), "line"
        )
        return _with_line_numbers(text_df.where(is_single_split)).union(numbered_lines)

    def csv_lines(self, listing: DataFrame) -> DataFrame:
        """Read ``*.csv`` lines without a shuffle. Line numbers increase from 1 but may have gaps in large files."""
        return _with_line_numbers(self._text(listing, CSV_SUFFIX))

    def json_bodies(self) -> DataFrame:
        """Return the listing columns of each ``*.json`` file and its full text as ``body`` (null for empty files)."""
        json_files = self.listing().where(F.col("path").endswith(JSON_SUFFIX))
        bodies = self._text(json_files, JSON_SUFFIX, whole=True).select(
            "file_id", F.col("line").alias("body")
        )
        return json_files.drop("location").join(bodies, "file_id", "left")

    def _text(
        self, listing: DataFrame, suffix: str = "", whole: bool = False
    ) -> DataFrame:
        """Read small listings by path. Otherwise scan the folder or glob, skipping files older than all listed ones."""
        non_empty_files = listing.where(
            (F.col("size_bytes") > 0) & F.col("location").endswith(suffix)
        )
        is_hidden = F.col("location").rlike(_HIDDEN)
        file_stats = non_empty_files.agg(
            F.count_if(~is_hidden), F.count_if(is_hidden), F.min("modified_at")
        )
        visible_count, hidden_count, min_modified_at = file_stats.first()
        read_text = partial(_recursive_reader(self.spark, suffix).text, wholetext=whole)
        source_path = _source_path(self.spark, self.folder)
        text_columns = ("_metadata.file_size", "_metadata.file_block_start", "value")

        text_df = no_rows(self.spark, columns(_TEXT))
        if visible_count > _FILES_BY_NAME:
            is_recent = F.col("_metadata.file_modification_time") >= as_instant(
                time_literal(min_modified_at)
            )
            is_selected = (
                F.lit(True)
                if self._glob is None
                else matches_glob(source_path, self._glob)
            )
            scanned_df = read_text(self.folder).where(
                is_recent & is_selected & ~source_path.rlike(_HIDDEN)
            )
            text_df = text_df.union(
                scanned_df.select(F.xxhash64(source_path), *text_columns)
            )
        elif visible_count:
            paths = [
                escape_glob(join_path(self.folder, file.location))
                for file in non_empty_files.where(~is_hidden).collect()
            ]
            text_df = text_df.union(
                read_text(paths).select(F.xxhash64(source_path), *text_columns)
            )
        if hidden_count:
            for file in non_empty_files.where(is_hidden).toLocalIterator():
                self._copy_to_visible_name(file.file_id, file.location)
            file_id = F.substring_index("_metadata.file_name", ".", 1).cast("bigint")
            text_df = text_df.union(
                read_text(self._copies).select(file_id, *text_columns)
            )
        return text_df

    @cached_property
    def _copies(self) -> str:
        return new_work_folder(self.spark, "hidden-files")

    def _copy_to_visible_name(self, file_id: int, location: str) -> None:
        extension = location.rpartition(".")[2]
        target_path = join_path(
            self._copies, f"{file_id}.{extension if extension.isalnum() else 'txt'}"
        )
        if not exists(self.spark, target_path):
            copy_file(self.spark, join_path(self.folder, location), target_path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List file_id, feed_id, path, size_bytes and modified_at for each file in a folder or matching a glob."""
    return PlainFiles(spark, path).listing().drop("location")


def _with_line_numbers(text: DataFrame) -> DataFrame:
    """Number each split's lines, counting from its byte offset. Avoids the shuffle a window function would need."""

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split, last_row_number = None, 0
        for batch in batches:
            file_ids = batch["file_id"].to_numpy()
            split_starts = batch["split_start"].to_numpy()
            split_changed = (file_ids[1:] != file_ids[:-1]) | (
                split_starts[1:] != split_starts[:-1]
            )
            is_new_split = np.append(
                (file_ids[0], split_starts[0]) != last_split, split_changed
            )
            indices = np.arange(len(batch))
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(
                    np.where(is_new_split, indices, -last_row_number)
                )
            )
            last_split = (file_ids[-1], split_starts[-1])
            last_row_number = row_numbers[-1]
            yield pa.record_batch(
                {
                    "file_id": file_ids,
                    "line_no": split_starts + row_numbers,
                    "line": batch["line"],
                }
            )

    return text.drop("file_bytes").mapInArrow(add_line_numbers, TABLES["drop_lines"])


def _file_metadata_columns(
    path: Column, size: Column, modified_at: Column
) -> list[Column]:
    feed_id = F.regexp_extract(path, _FEED_FOLDER, 1).try_cast("bigint")
    return [
        F.xxhash64(path).alias("file_id"),
        F.coalesce(feed_id, F.lit(DEFAULT_FEED)).alias("feed_id"),
        F.regexp_replace(path, _FEED_FOLDER, "").alias("path"),
        size.alias("size_bytes"),
        as_wall_clock(modified_at).alias("modified_at"),
    ]


def _source_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to the folder.

    Spark reports the path as a percent-encoded URI in which a plus sign is literal, not an encoded space.
    """
    root = qualify_path(spark, folder).partition(":")[2].rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.substr(path, F.instr(path, root) + len(root))


def _recursive_reader(spark: SparkSession, suffix: str = "") -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    header: bool = True,
    line_breaks: bool = False,
    partitioned: bool = False,
) -> DataFrame:
    """Read a table of machine-generated ``*.csv`` files with Spark's CSV reader. Use ``Drop`` to read deliveries.

    :param line_breaks: whether quoted values may span multiple lines. Such files are not splittable.
    :param partitioned: whether the schema's trailing columns are partition columns from ``column=value`` subfolders.
    """
    options = {
        "header": header,
        "multiLine": line_breaks,
        "recursiveFileLookup": not partitioned,
        **QUOTING,
    }
    return (
        _recursive_reader(spark, CSV_SUFFIX)
        .schema(schema)
        .options(**options)
        .csv(folder)
    )


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table of machine-generated ``*.json`` files with one record per line."""
    return _recursive_reader(spark, JSON_SUFFIX).schema(schema).json(folder)


def stream_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing columns and full text (``body``) of each ``*.json`` file that Spark's file source finds."""
    reader = spark.readStream.options(**MICRO_BATCH_LIMIT)
    bodies = reader.text(
        folder,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{JSON_SUFFIX}",
    )
    size = F.col("_metadata.file_size")
    modified_at = F.col("_metadata.file_modification_time")
    return bodies.select(
        *_file_metadata_columns(_source_path(spark, folder), size, modified_at),
        F.col("value").alias("body"),
    )
