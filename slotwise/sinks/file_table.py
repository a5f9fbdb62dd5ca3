"""Tables whose rows are loaded from delivered files and replaced per source file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.slots import extract_stamp
from slotwise.relational.chunks import with_chunk
from slotwise.relational.lookup import key_pushdown_filter, lookup_join
from slotwise.relational.routes import PartitionLayout
from slotwise.schema import FILE_KEY, columns
from slotwise.sinks.formats import Derive, as_given
from slotwise.sinks.partitioned import PartitionedTable, with_row_index
from slotwise.storage import no_rows

# Columns that distinguish deliveries of the same file. A plain file overwritten in place keeps its ID.
DELIVERY_FIELDS = ("file_id", "modified_at", "size_bytes")
LINEAGE_DDL = "feed_id bigint, file_name string, file_id bigint, slot timestamp_ntz"
NO_SLOT = "none"

_PARTITION_COLUMN_BY_GRAIN = {
    "day": "slot_day",
    "hour": "slot_hour",
    "slot": "slot_stamp",
}


def slot_partition_columns(grain: str) -> list[str]:
    """Return the partition columns down to ``grain``. Nested partitions keep directory listings small."""
    if grain not in _PARTITION_COLUMN_BY_GRAIN:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(_PARTITION_COLUMN_BY_GRAIN)}"
        )
    return list(_PARTITION_COLUMN_BY_GRAIN.values())[
        : list(_PARTITION_COLUMN_BY_GRAIN).index(grain) + 1
    ]


def slot_partition_values(grain: str) -> dict[str, Column]:
    """The values of those columns, from ``file_name`` and ``slot``, as in slot_day=20240228/slot_hour=2024022812."""
    has_slot = F.col("slot").isNotNull()
    return {
        name: F.when(has_slot, extract_stamp(F.col("file_name"), level)).otherwise(
            NO_SLOT
        )
        for level, name in zip(
            _PARTITION_COLUMN_BY_GRAIN, slot_partition_columns(grain)
        )
    }


class FileTable(PartitionedTable):
    """A table with source file lineage, partitioned by the day, hour or slot in the file name.

    Partitioning by input file would create billions of small files, so files share partitions and are tracked in a
    column instead.

    :param grain: ``day``, ``hour`` or ``slot``. Replacing a file rewrites one partition at this grain.
    :param split_by: a string column to use as the top-level partition. Each of its partitions can be read as a
        separate table, although all are written in a single pass over the input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_schema: str | StructType,
        grain: str = "hour",
        split_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.grain = grain
        partition_by = [
            *([split_by] if split_by else []),
            *slot_partition_columns(grain),
        ]
        schema = columns(
            LINEAGE_DDL,
            value_schema,
            ", ".join(f"{name} string" for name in partition_by),
        )
        super().__init__(spark, path, schema, partition_by, sort_by)

    @property
    def layout(self) -> PartitionLayout:
        """The partition layout. Co-locates a feed's files for each hour (at most six) for better compression."""
        hour = F.when(
            F.col("slot").isNotNull(), extract_stamp(F.col("file_name"), "hour")
        )
        partition_value = slot_partition_values(self.grain)[self.partition_by[-1]]
        return PartitionLayout(
            partition_value, F.struct("feed_id", F.coalesce(hour, "file_name"))
        )

    def replace_files(
        self, df: DataFrame, files_df: DataFrame, derive: Derive = as_given
    ) -> None:
        """Replace all stored rows of the given files with ``df``. Files without new rows have their rows deleted."""
        if "line_no" in df.columns:
            df = with_chunk(df, "line_no")
        self.replace(self._placed(df), self._placed(files_df), FILE_KEY, derive)

    def remove_files(self, files_df: DataFrame) -> None:
        """Delete all rows loaded from the given files."""
        if self.exists():
            self.replace_files(no_rows(self.spark, self.schema), files_df)

    def read_near(self, files_df: DataFrame) -> DataFrame:
        """Read the partitions that the given files belong to."""
        return self.read_partitions_of(self._placed(files_df))

    def rows_of(self, files_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return only the stored rows of the given deliveries, joined with ``extra_cols`` from ``files_df``."""
        join_keys = [*FILE_KEY, "file_id"]
        lookup_df = files_df.select(*join_keys, *extra_cols)
        stored_df = self._scan_partitions_of(self._placed(files_df))
        if stored_df is None:
            return no_rows(self.spark, self.schema).join(lookup_df, join_keys)
        filtered_df = with_row_index(stored_df).where(
            key_pushdown_filter(files_df, "file_id")
        )
        return lookup_join(
            filtered_df, lookup_df, join_keys, spread_by=["_place"]
        ).drop("_place")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(slot_partition_values(self.grain))


class FileLedger(FileTable):
    """A ledger of the deliveries a step has processed and their results, with one row per file, even if empty.

    A step records a delivery only after its other writes, so an interrupted delivery is reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str, result_schema: str | StructType):
        super().__init__(
            spark,
            path,
            columns("modified_at timestamp_ntz, size_bytes bigint", result_schema),
            grain="day",
        )

    def lacking(self, files_df: DataFrame, result_col: str) -> DataFrame:
        """Return the deliveries that have no ledger entry with a value in ``result_col``."""
        return files_df.join(
            self.read_near(files_df).dropna(subset=result_col),
            [*FILE_KEY, *DELIVERY_FIELDS],
            "left_anti",
        )

    def outdated(self, files_df: DataFrame) -> DataFrame:
        """Return the files whose ledger entry refers to a different delivery."""
        ledger_df = self.read_near(files_df)
        return files_df.join(ledger_df, list(FILE_KEY), "left_semi").join(
            ledger_df, [*FILE_KEY, *DELIVERY_FIELDS], "left_anti"
        )
