"""Preconfigured Parquet and CSV writers."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from slotwise.functions.csv_text import QUOTING
from slotwise.functions.fields import named
from slotwise.relational.chunks import CHUNK, PREPARTITIONED
from slotwise.session import shuffle_partitions

COMPRESSION_SETTING = "spark.slotwise.compression"
DEFAULT_COMPRESSION = "gzip"
ROWS_PER_FILE = 10_000_000
# Part file names pad the task number to five digits. With a sixth, names would no longer sort in task order.
MOST_SORTING_TASKS = 100_000

# Spark's defaults would trim whitespace, quote empty strings and truncate timestamps to milliseconds.
_LOSSLESS_CSV = {
    **QUOTING,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

Derive = Callable[[DataFrame], DataFrame]


def as_given(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Used as the ``derive`` transform when all output columns are already present."""
    return rows


def _partitioned_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    derive: Derive = as_given,
) -> DataFrameWriter:
    """Build a writer that splits large partitions and coalesces small ones, so file counts scale with data size."""
    rebalance_cols = [name for name in (*partition_by, CHUNK) if name in rows.columns]
    balanced_df = (
        rows
        if PREPARTITIONED in rows.columns
        else rows.hint("rebalance", *rebalance_cols)
    )
    output_df = derive(balanced_df.drop(CHUNK, PREPARTITIONED))
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    # Hadoop commits everything under _temporary/<attempt>. If every write used the default attempt ID of 0, the
    # completed tasks of a killed write would be committed with the next write, duplicating their rows.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    return output_df.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="dynamic", **attempt_options
    )


def parquet_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    derive: Derive = as_given,
) -> DataFrameWriter:
    """Build a gzip Parquet writer. With ``partition_by``, an overwrite replaces only partitions that receive rows.

    :param derive: an expensive per-row transform, such as parsing, that produces the output columns. It runs in the
        write tasks, which get equal shares of the rows. Read tasks are split by compressed size, so running it there
        would skew the work toward any task that reads a long run of repeated lines.
    """
    return _as_parquet(
        _partitioned_writer(rows, partition_by, sort_by, derive),
        rows.sparkSession,
        ROWS_PER_FILE,
    )


def csv_writer(
    rows: DataFrame, partition_by: Sequence[str] = (), *, header: bool = True
) -> DataFrameWriter:
    """Build a CSV writer whose values round-trip losslessly, except that empty strings are read back as null."""
    writer = _partitioned_writer(rows, partition_by)
    return writer.format("csv").options(
        header=header, maxRecordsPerFile=ROWS_PER_FILE, **_LOSSLESS_CSV
    )


def sorted_writer(
    rows: DataFrame,
    sort_by: Sequence[str],
    tiebreaker: Column,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrameWriter:
    """Build a gzip Parquet writer whose output, read in file name order, is sorted ascending with nulls last.

    :param tiebreaker: a deterministic expression that distinguishes rows with equal sort keys. A range partitioner
        never splits equal keys, so without it a hot key would be sorted and written by a single task.
    """
    sort_cols = [*(named(name).asc_nulls_last() for name in sort_by), "_tie_break"]
    keyed_df = rows.withColumn("_tie_break", tiebreaker)
    if shuffle_partitions(rows.sparkSession) > MOST_SORTING_TASKS:
        sorted_df = keyed_df.repartitionByRange(
            MOST_SORTING_TASKS, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    else:
        sorted_df = keyed_df.orderBy(*sort_cols)
    return _as_parquet(
        sorted_df.drop("_tie_break").write, rows.sparkSession, rows_per_file
    )


def _as_parquet(
    writer: DataFrameWriter, spark: SparkSession, rows_per_file: int
) -> DataFrameWriter:
    compression = spark.conf.get(COMPRESSION_SETTING, DEFAULT_COMPRESSION)
    return writer.format("parquet").options(
        compression=compression, maxRecordsPerFile=rows_per_file
    )
