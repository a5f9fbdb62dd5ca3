"""A merge-on-read table that a stream updates by appending small runs of rows, with periodic compaction."""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.fields import conform_to_schema
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.sinks.formats import parquet_writer
from slotwise.storage import (
    list_dir,
    exists,
    no_rows,
    get_size_bytes,
    join_path,
    write_text,
)

_COMMIT_MARKER = "_PUBLISHED"
_RUNS_PER_COMPACTION = 4
_COMPACTION_SIZE_RATIO = 2


class _Run(NamedTuple):
    """A directory holding the rows for an inclusive range of batch IDs."""

    first: int
    last: int
    folder: str


class MergedTable:
    """A merge-on-read table in which each batch writes only its own rows, with no need for a state store.

    The newest runs are compacted once several accumulate and none is much larger than all newer runs combined. This
    keeps the run count low and write amplification logarithmic. Runs are immutable. A run is live from the time its
    commit marker is written until another run covers its batches. Concurrent writers are not supported.

    :param merge: reduces rows of ``schema``, combining only those with equal ``keys``. Its result
        must not depend on how the rows were grouped in earlier merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.folder = path
        self.schema = schema
        self._keys = list(keys)
        self._merge = merge

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless a previous attempt already committed it, then compact if needed."""
        runs = self._written_runs
        if runs and batch_id < runs[-1].last:
            raise ValueError(
                f"{self.folder} already has increment {runs[-1].last}; it belongs to another stream"
            )
        if not runs or runs[-1].last < batch_id:
            runs.append(self._write(df, batch_id, batch_id))

        num_runs = 1
        newer_bytes = get_size_bytes(self.spark, runs[-1].folder)
        while (
            num_runs < len(runs)
            and (run_bytes := get_size_bytes(self.spark, runs[-num_runs - 1].folder))
            <= _COMPACTION_SIZE_RATIO * newer_bytes
        ):
            num_runs = num_runs + 1
            newer_bytes = newer_bytes + run_bytes
        if num_runs >= _RUNS_PER_COMPACTION:
            runs[-num_runs:] = [
                self._write(
                    self._rows(runs[-num_runs:]), runs[-num_runs].first, runs[-1].last
                )
            ]

    def read(self) -> DataFrame:
        """Return the merged rows. From the oldest and largest run, only keys present in newer runs are re-merged."""
        runs = self._live_runs()
        if len(runs) < 2:
            return self._rows(runs) if runs else no_rows(self.spark, self.schema)
        # Wrap the keys in a struct to make the join null-safe.
        join_key = F.struct(*self._keys).alias("_key")
        base_df = self._rows(runs[:1]).select("*", join_key)
        updates_df = self._rows(runs[1:])
        updated_keys_df = updates_df.select(join_key).distinct()
        size_bytes = measure_size_bytes(updated_keys_df)
        changed_df, unchanged_df = (
            lookup_join(
                base_df,
                updated_keys_df,
                ["_key"],
                spread_by=self.schema.names,
                how=how,
                at_most_bytes=size_bytes,
            ).drop("_key")
            for how in ("left_semi", "left_anti")
        )
        return self._merged(changed_df.unionByName(updates_df)).unionByName(
            unchanged_df
        )

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction or never committed, for the caller's retention policy."""
        live_runs = self._live_runs()
        return [
            run.folder
            for run in self._begun_runs()
            if live_runs and run.last < live_runs[-1].last and run not in live_runs
        ]

    @cached_property
    def _written_runs(self) -> list[_Run]:
        """The live runs, listed from storage once and then tracked in memory by the writer."""
        return self._live_runs()

    def _begun_runs(self) -> list[_Run]:
        names = list_dir(self.spark, self.folder)
        return [
            _Run(*map(int, name.split("-")[:2]), join_path(self.folder, name))
            for name in names
        ]

    def _live_runs(self) -> list[_Run]:
        live_runs, min_covered_id = [], math.inf
        for run in sorted(self._begun_runs(), key=lambda run: (-run.last, run.first)):
            if run.last < min_covered_id and exists(
                self.spark, join_path(run.folder, _COMMIT_MARKER)
            ):
                live_runs.append(run)
                min_covered_id = run.first
        return live_runs[::-1]

    def _rows(self, runs: Sequence[_Run]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(run.folder for run in runs)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(self._merge(df), self.schema)

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> _Run:
        run_path = join_path(
            self.folder,
            f"{first_batch_id:012d}-{last_batch_id:012d}-{uuid.uuid4().hex[:8]}",
        )
        parquet_writer(self._merged(df)).save(run_path)
        write_text(self.spark, join_path(run_path, _COMMIT_MARKER))
        return _Run(first_batch_id, last_batch_id, run_path)
