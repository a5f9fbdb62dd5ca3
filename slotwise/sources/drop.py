"""Access to a file drop: all file deliveries from the feeds, along with their raw lines.

The same file name can be delivered more than once. The latest delivery per feed and file name, regardless of folder,
is the *current file* and supersedes earlier deliveries even if it is empty. *CSV files* are the current files with a
``.csv`` suffix, and *CSV rows* are their non-blank lines after the header.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.csv_text import decode_lines, is_data_row
from slotwise.functions.fields import with_column_evaluated_once
from slotwise.functions.globs import matches_glob
from slotwise.functions.slots import extract_file_name, is_csv, parse_slot
from slotwise.relational.latest import earliest_per_key, latest_per_key
from slotwise.relational.lookup import (
    HotKeyCache,
    key_pushdown_filter,
    lookup_join,
    measure_size_bytes,
)
from slotwise.relational.routes import PartitionLayout, PartitionRouter
from slotwise.schema import FILE_KEY, STATION_SCHEMA
from slotwise.sources.files import PlainFiles
from slotwise.sources.tables import has_table, read_table

ARRIVAL_ORDER = ("modified_at", "file_id")

_LINEAGE_NAMES = {"file_id", *FILE_KEY, "slot", "line_no", "line"}
_LINE_OVERHEAD_BYTES = 32


def deliveries_from_listing(listing: DataFrame) -> DataFrame:
    """Convert a listing to deliveries by replacing ``path`` with ``file_name`` and filtering out folder markers."""
    with_file_name = listing.withColumn(
        "file_name", extract_file_name(F.col("path"))
    ).drop("path")
    return with_file_name.where(F.col("file_name") != "")


def current_files(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, with its ``slot`` and a ``deliveries`` count."""
    latest = latest_per_key(
        deliveries, FILE_KEY, ARRIVAL_ORDER, F.count("*").alias("deliveries")
    )
    return with_slot(latest)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each file."""
    return earliest_per_key(deliveries, FILE_KEY, ARRIVAL_ORDER)


def deliveries_hash() -> Column:
    """Return an order-independent aggregate hash of a set of deliveries. Partial hashes can be combined with XOR."""
    return F.bit_xor(F.xxhash64(*ARRIVAL_ORDER)).alias("deliveries_hash")


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose file name ends in ``.csv``."""
    return files.where(is_csv(F.col("file_name")))


def with_slot(files: DataFrame) -> DataFrame:
    """Add a ``slot`` column parsed from the file name, or null if the name has no slot."""
    return files.withColumn("slot", parse_slot(F.col("file_name")))


def filter_slotted_files(files: DataFrame) -> DataFrame:
    """Parse ``slot`` from the file name and keep the rows where it is not null."""
    return with_column_evaluated_once(
        files, "slot", parse_slot(F.col("file_name"))
    ).where(F.col("slot").isNotNull())


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out each file's header line and any blank lines."""
    return lines.where(is_data_row(F.col("line_no"), F.col("line")))


class Drop:
    """A drop backed by two tables: a listing of deliveries and their numbered lines.

    Common method parameters:

    - ``files`` must have at most one row per ``file_id`` in the listing. All of its columns are passed through.
    - ``fields`` selects the schema fields to parse and return. Defaults to all fields.
    - ``layout`` is the target table's partition layout. The result takes only one shuffle if it is written unchanged.
    """

    def __init__(
        self,
        folder: str,
        listing: DataFrame,
        lines: DataFrame | None,
        schema: StructType = STATION_SCHEMA,
    ):
        if conflicts := [
            name for name in schema.names if name.lower() in _LINEAGE_NAMES
        ]:
            raise ValueError(
                f"rename the fields {', '.join(conflicts)}; these names say where a row came from"
            )
        self.spark = listing.sparkSession
        self.folder = folder
        self.listing = listing
        self.schema = schema
        self._lines = lines

    def where(self, condition: Column) -> "Drop":
        """Return a drop containing only the deliveries whose listing row matches the condition."""
        return Drop(self.folder, self.listing.where(condition), self.lines, self.schema)

    @cached_property
    def lines(self) -> DataFrame:
        """The lines (file_id, line_no, line) of all deliveries. May include deliveries that are not in the listing."""
        return self._lines_near(None)

    @cached_property
    def deliveries(self) -> DataFrame:
        """All file deliveries, including superseded ones."""
        return deliveries_from_listing(self.listing)

    @cached_property
    def current_files(self) -> DataFrame:
        """The latest delivery of each file, regardless of suffix."""
        return current_files(self.deliveries)

    @cached_property
    def csv_files(self) -> DataFrame:
        """The current files whose name ends in ``.csv``."""
        return filter_csv_files(self.current_files)

    @cached_property
    def slotted_files(self) -> DataFrame:
        """The CSV files whose name contains a slot. There is at most one per feed and slot."""
        return filter_slotted_files(self.csv_files)

    @cached_property
    def per_file_bytes(self) -> int:
        """An upper size bound for tables with one row per delivery: twice the listing, to allow for derived columns."""
        return 2 * measure_size_bytes(self.listing)

    def attach(
        self, lines: DataFrame, files: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Inner join lines to files on ``file_id``. Handles skew, since one file may contain most of the lines."""
        join_hints = {
            "at_most_bytes": self.per_file_bytes,
            "census": self._census,
            "all_keys": self.listing,
        }
        router = (
            None
            if layout is None
            else PartitionRouter("file_id", "line_no", layout, self._sizes)
        )
        return lookup_join(
            lines,
            files,
            ["file_id"],
            spread_by=["line_no"],
            router=router,
            **join_hints,
        )

    def parse(self, lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
        """Parse the ``line`` column and add its fields as typed columns."""
        return decode_lines(lines, self.schema, fields)

    def csv_rows(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return all CSV rows, with file_id, feed_id, file_name, slot, line_no and the raw line.

        Lines are parsed before the join to their files, so filters on parsed fields can be pushed below the join.
        """
        files = self.csv_files.select("file_id", *FILE_KEY, "slot")
        return self.attach(self.parse(filter_data_lines(self.lines), fields), files)

    def records(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return file_id and typed fields for the data rows of all deliveries, to aggregate by file before a join."""
        return self.typed(filter_data_lines(self._csv_lines_near(None)), fields)

    def raw_lines_of(
        self, files: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Return every line of the given deliveries, with its line_no."""
        return self.attach(self._lines_near(files), files, layout)

    def lines_of(
        self, files: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Return line_no and the raw line for the data rows of the given deliveries."""
        return self.attach(filter_data_lines(self._lines_near(files)), files, layout)

    def records_of(
        self, files: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the typed records of the given CSV deliveries. Lines from other deliveries are not parsed."""
        return self.typed(self.scan(files), fields)

    def scan(
        self, files: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Read raw rows for a writer to shuffle (first step of ``records_of``). line_no is only valid for ordering."""
        return self.attach(
            filter_data_lines(self._csv_lines_near(files)), files, layout
        )

    def typed(
        self, raw_rows: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse raw rows into typed fields and drop line_no and line (second step of ``records_of``)."""
        return self.parse(raw_rows, fields).drop("line_no", "line")

    @cached_property
    def _census(self) -> HotKeyCache:
        return HotKeyCache(self.lines, ["file_id"])

    def _sizes(self) -> DataFrame:
        """Compute each delivery's ``bytes`` from its lines, since the size in the listing may be wrong."""
        line_bytes = F.zeroifnull(F.octet_length("line")) + _LINE_OVERHEAD_BYTES
        return self.lines.groupBy("file_id").agg(F.sum(line_bytes).alias("bytes"))

    def _lines_near(self, files: DataFrame | None) -> DataFrame:
        """Return a superset of the given deliveries' lines, or all lines if ``files`` is None."""
        return self._lines

    def _csv_lines_near(self, files: DataFrame | None) -> DataFrame:
        """Like ``_lines_near``, but for CSV deliveries. Line numbers increase from 1 and may have gaps."""
        return self._lines


class FolderDrop(Drop):
    """A drop backed by plain files, which are read as text lines and processed like those of a table-backed drop."""

    def __init__(
        self, files: PlainFiles, listing: DataFrame, schema: StructType = STATION_SCHEMA
    ):
        super().__init__(files.folder, listing.drop("location"), None, schema)
        self._files = files
        self._located = listing

    def where(self, condition: Column) -> Drop:
        return FolderDrop(self._files, self._located.where(condition), self.schema)

    @cached_property
    def _census(self) -> HotKeyCache:
        # Generate one row per megabyte of listed size to detect hot keys without reading any files.
        megabytes = F.explode(
            F.sequence(F.lit(0), F.floor(F.col("size_bytes") / 2**20))
        )
        return HotKeyCache(self.listing.select("file_id", megabytes), ["file_id"])

    def _sizes(self) -> DataFrame:
        return self.listing.groupBy("file_id").agg(F.max("size_bytes").alias("bytes"))

    def _lines_near(self, files: DataFrame | None) -> DataFrame:
        return self._files.lines(self._locate(files))

    def _csv_lines_near(self, files: DataFrame | None) -> DataFrame:
        return self._files.csv_lines(self._locate(files))

    def _locate(self, files: DataFrame | None) -> DataFrame:
        return (
            self._located
            if files is None
            else self._located.join(files.select("file_id"), "file_id", "left_semi")
        )


def open_drop(
    spark: SparkSession,
    folder: str,
    schema: StructType = STATION_SCHEMA,
    glob: str | None = None,
) -> Drop:
    """Open a drop from a folder's ``drop_files`` and ``drop_lines`` tables, falling back to its plain files.

    :param folder: the drop folder. For plain files it may end in a glob, such as ``drop/*.csv``.
    :param glob: only include deliveries whose path, relative to their feed, matches this pattern.
    """
    if has_table(spark, folder, "drop_files"):
        drop = Drop(
            folder,
            read_table(spark, folder, "drop_files"),
            read_table(spark, folder, "drop_lines"),
            schema,
        )
    else:
        files = PlainFiles(spark, folder)
        drop = FolderDrop(files, files.listing(), schema)
    return drop if glob is None else drop.where(matches_glob(F.col("path"), glob))


def open_drop_for_arrivals(
    spark: SparkSession, folder: str, arrivals: DataFrame
) -> Drop:
    """Open a drop for the given arrivals without listing files. Other deliveries' lines are pruned where possible."""
    if has_table(spark, folder, "drop_files"):
        return Drop(
            folder,
            arrivals,
            read_table(spark, folder, "drop_lines").where(
                key_pushdown_filter(arrivals, "file_id")
            ),
        )
    return FolderDrop(PlainFiles(spark, folder), arrivals)


def open_manual_drop(spark: SparkSession, folder: str) -> Drop:
    """Open the manually exported lists from the ``manual_files`` and ``manual_lines`` tables."""
    return Drop(
        folder,
        read_table(spark, folder, "manual_files"),
        read_table(spark, folder, "manual_lines"),
    )
