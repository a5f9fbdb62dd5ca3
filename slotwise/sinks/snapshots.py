"""Snapshot tables that are fully replaced on each write."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slotwise.functions.fields import quoted
from slotwise.sinks.formats import parquet_writer
from slotwise.storage import list_dir, exists, has_data, no_rows, join_path, write_text

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_COMMIT_MARKER = "_PUBLISHED"


class SnapshotTable:
    """A table stored as numbered versions. Readers see the latest committed version.

    Each version is written to its own directory and becomes visible only once its commit marker exists. A failed write
    therefore leaves the previous version readable, and a new version can be computed from the old one. Old versions
    are not deleted; use ``superseded`` to list them for a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        newest_first = (
            join_path(self.folder, name) for name in reversed(self._versions())
        )
        return next(
            (
                path
                for path in newest_first
                if exists(self.spark, join_path(path, _COMMIT_MARKER))
            ),
            None,
        )

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        current_path = self.current() or ""
        return [
            path
            for name in self._versions()
            if (path := join_path(self.folder, name)) < current_path
        ]

    def read(self) -> DataFrame:
        """Read the current version."""
        current_path = self.current()
        if current_path is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return self.spark.read.parquet(current_path)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        version = max((int(name[1:]) for name in self._versions()), default=0) + 1
        path = join_path(self.folder, f"v{version:08d}")
        yield path
        write_text(self.spark, join_path(path, _COMMIT_MARKER))

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish ``df`` as a new gzip Parquet version and return the written data."""
        with self.next_version() as path:
            parquet_writer(df, partition_by, sort_by).save(path)
            if not has_data(self.spark, path):
                # An empty partitioned write produces no files, so readers would be unable to infer the schema.
                parquet_writer(no_rows(self.spark, df.schema)).mode("append").save(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(quoted, df.columns))
        )

    def _versions(self) -> list[str]:
        return [
            name
            for name in list_dir(self.spark, self.folder)
            if _VERSION_PATTERN.fullmatch(name)
        ]
