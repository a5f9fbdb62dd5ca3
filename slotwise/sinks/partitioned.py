"""A plain partitioned Parquet table with partition-level updates."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.fields import conform_to_schema
from slotwise.relational.chunks import PREPARTITIONED, mark_prepartitioned, with_chunk
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.session import with_settings
from slotwise.sinks.formats import Derive, as_given, parquet_writer
from slotwise.storage import (
    cached,
    exists,
    find_data_entry,
    has_data,
    matching,
    no_rows,
    join_path,
)

# Up to this many partitions are read directly by path, which avoids listing the whole table.
_MAX_PARTITIONS_BY_NAME = 32
_PLAIN_VALUE_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_MAX_CONCURRENT_WRITES = 16
# Only Spark's DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class IncompleteOverwriteError(RuntimeError):
    """Raised when a previous write left a table partially overwritten. Continuing would cause silent data loss."""


class PartitionedTable:
    """A partitioned table compatible with any Parquet reader. Updates read and rewrite only affected partitions.

    Rewrites use Spark's dynamic partition overwrite, which stages new files and commits them once every task has
    succeeded. A failed job or a lost executor therefore leaves existing data intact. If the process dies during the
    commit itself, further writes are rejected until the staged partitions have been moved into place. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._check_layout()

    def exists(self) -> bool:
        """Return whether any data has been written to the table."""
        return has_data(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def count(self) -> int:
        """Return the current row count, computed from the Parquet footers."""
        session = with_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        return (
            PartitionedTable(session, self.folder, self.schema, self.partition_by)
            .read()
            .count()
        )

    def read_as_written(self) -> DataFrame:
        """Read with one task per file, so the rows can be written to a similarly partitioned table without a shuffle.

        Each file is one write task's output for one partition. By default, Spark would pack many files into a task
        based on their compressed size.
        """
        if not self.exists():
            return no_rows(self.spark, self.schema)
        scan_settings = {
            "spark.sql.files.openCostInBytes": self.spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        }
        return mark_prepartitioned(
            with_settings(self.spark, scan_settings)
            .read.schema(self.schema)
            .parquet(self.folder)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the leaf partitions whose values appear in ``df``. Leaf partition values must not be null."""
        stored_df = self._scan_partitions_of(df)
        return no_rows(self.spark, self.schema) if stored_df is None else stored_df

    def append(self, df: DataFrame, derive: Derive = as_given) -> None:
        """Append rows without checking for duplicates. See ``parquet_writer`` for ``derive``."""
        self._write(df, "append", derive)

    def overwrite_partitions(self, df: DataFrame, derive: Derive = as_given) -> None:
        """Overwrite the partitions present in ``df``."""
        self._write(df, "overwrite", derive)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. A key must always map to the same partition."""
        if not self.exists():
            self.append(df)
            return
        with cached(df):
            self.replace(df, df, keys)

    def replace(
        self,
        df: DataFrame,
        scope_df: DataFrame,
        keys: Sequence[str],
        derive: Derive = as_given,
    ) -> None:
        """Replace all stored rows whose keys are in ``scope_df`` with ``df``. Keys without new rows are deleted.

        :param scope_df: one row per key, including the leaf partition column.
        """
        if not self.exists():
            self.append(df, derive)
            return
        leaf_col = self.partition_by[-1]
        with cached(scope_df.select(*dict.fromkeys([*keys, leaf_col]))) as scope_df:
            stored_df = self._scan_partitions_of(scope_df)
            partitions = (
                [] if stored_df is None else self._contents(stored_df, scope_df, keys)
            )
            if not any(partition.has_stale for partition in partitions):
                self.append(df, derive)
                return

            if shared_partitions := [
                partition[leaf_col] for partition in partitions if partition.has_others
            ]:
                retained_df = _rows_outside_scope(
                    stored_df.where(F.col(leaf_col).isin(shared_partitions)),
                    scope_df,
                    keys,
                )
                self.overwrite_partitions(
                    derive(df.drop(PREPARTITIONED)).unionByName(
                        retained_df, allowMissingColumns=True
                    )
                )
            else:
                self.overwrite_partitions(df, derive)
        self._empty_skipped(
            [partition for partition in partitions if not partition.has_others]
        )

    def _scan_partitions_of(self, df: DataFrame) -> DataFrame | None:
        """Return the file scan for ``read_partitions_of``, or None if no matching partition exists."""
        if not self.exists():
            return None
        *parent_cols, leaf_col = self.partition_by
        values = [row[0] for row in df.select(leaf_col).distinct().collect()]
        names = list(map(str, values))
        if len(names) > _MAX_PARTITIONS_BY_NAME or not all(
            map(_PLAIN_VALUE_PATTERN.fullmatch, names)
        ):
            return self.read().where(F.col(leaf_col).isin(values))
        path_glob = join_path(
            self.folder,
            *(f"{name}=*" for name in parent_cols),
            f"{leaf_col}={{{','.join(names)}}}",
        )
        paths = matching(self.spark, path_glob) if names else []
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*paths) if paths else None

    def _refuse_unfinished_swap(self) -> None:
        """Raise if a previous overwrite was interrupted during its commit.

        Spark collects new partitions in a staging directory, deletes ``_temporary``, then moves them one at a time.
        """
        for staging_dir in matching(
            self.spark, join_path(self.folder, ".spark-staging-*")
        ):
            staged_paths = matching(
                self.spark,
                join_path(staging_dir, *(f"{name}=*" for name in self.partition_by)),
            )
            if staged_paths and not exists(
                self.spark, join_path(staging_dir, "_temporary")
            ):
                raise IncompleteOverwriteError(
                    f"a write stopped while it replaced partitions, and {staging_dir} may hold the only copy of some rows; "
                    f"put its {len(staged_paths)} partition folders in place of those in {self.folder}, then run again"
                )

    def _check_layout(self) -> None:
        """Reject a directory with a different partition layout, since writing to it would corrupt both datasets."""
        actual_cols, path = [], self.folder
        while "=" in (entry := find_data_entry(self.spark, path) or ""):
            actual_cols.append(entry.partition("=")[0])
            path = join_path(path, entry)
        if actual_cols != (
            self.partition_by if entry else self.partition_by[: len(actual_cols)]
        ):
            raise ValueError(
                f"{self.folder} is partitioned by {actual_cols}, not by {self.partition_by}"
            )

    def _contents(
        self, stored_df: DataFrame, scope_df: DataFrame, keys: Sequence[str]
    ) -> list[Row]:
        """Summarize each partition: whether it has rows to replace, whether it has rows to keep, and a sample file."""
        file_col = F.col("_metadata.file_name").alias("_file")
        stored_keys_df = stored_df.select(
            *dict.fromkeys([*keys, *self.partition_by]), file_col
        ).distinct()
        flagged_df = stored_keys_df.join(
            scope_df.select(*keys, F.lit(True).alias("_stale")), list(keys), "left"
        )
        is_stale = F.col("_stale").isNotNull()
        flags = {"has_stale": is_stale, "has_others": ~is_stale}
        # min() on strings requires a sort-based aggregation, so pre-aggregate the keys to one row per file.
        files_df = flagged_df.groupBy(*self.partition_by, "_file").agg(
            *(F.bool_or(flags[name]).alias(name) for name in flags)
        )
        summary_df = files_df.groupBy(*self.partition_by).agg(
            *(F.bool_or(name).alias(name) for name in flags),
            F.min("_file").alias("one_file"),
        )
        return summary_df.collect()

    def _empty_skipped(self, stale_partitions: list[Row]) -> None:
        """Replace leftover stale partitions with an empty file. Dynamic overwrite skips those that receive no rows."""
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

        def truncate_if_skipped(partition: Row) -> None:
            path = join_path(
                self.folder,
                *(f"{name}={partition[name]}" for name in self.partition_by),
            )
            if exists(self.spark, join_path(path, partition.one_file)):
                parquet_writer(no_rows(self.spark, data_schema)).mode("overwrite").save(
                    path
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            list(pool.map(truncate_if_skipped, stale_partitions))

    def _write(self, df: DataFrame, mode: str, derive: Derive) -> None:
        self._refuse_unfinished_swap()
        writer = parquet_writer(
            df,
            self.partition_by,
            self.sort_by,
            lambda balanced_df: conform_to_schema(derive(balanced_df), self.schema),
        )
        writer.mode(mode).save(self.folder)


def with_row_index(stored_df: DataFrame) -> DataFrame:
    """Add ``_place``, the row index within the Parquet file, so that even identical rows get different salts."""
    return stored_df.withColumn("_place", F.col("_metadata.row_index"))


def _rows_outside_scope(
    stored_df: DataFrame, scope_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    scope_keys_df = scope_df.select(*keys)
    size_bytes = measure_size_bytes(scope_keys_df)
    retained_df = lookup_join(
        with_row_index(stored_df),
        scope_keys_df,
        keys,
        spread_by=["_place"],
        how="left_anti",
        at_most_bytes=size_bytes,
    )
    return with_chunk(retained_df, "_place")
