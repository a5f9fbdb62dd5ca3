"""Exactly-once storage of stream records, regardless of duplicate or late delivery."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.times import time_literal
from slotwise.schema import columns
from slotwise.sinks.formats import Derive, as_given
from slotwise.sinks.partitioned import PartitionedTable

_MAX_DAILY_RANGES = 32


class RecordLedger(PartitionedTable):
    """A table of deduplicated records, partitioned by ``arrival_date``.

    Records are deduplicated against the table itself. Tracking every sequence number in streaming state would make
    the state unbounded, and a watermark would miss some duplicates. Since duplicates share an arrival time, each
    micro-batch is checked only against stored rows in its time range, using partition pruning and file statistics.

    :param split_by: a string column to use as the top-level partition. Each value can be read as a separate table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_schema: str | StructType,
        split_by: str | None = None,
    ):
        partition_schema = columns(
            f"{split_by} string, arrival_date date" if split_by else "arrival_date date"
        )
        schema = columns(
            "sequence_no bigint, arrived_at timestamp_ntz",
            value_schema,
            partition_schema,
        )
        super().__init__(
            spark, path, schema, partition_schema.names, sort_by=["arrived_at"]
        )

    def read_days_of(self, records_df: DataFrame) -> DataFrame:
        """Read the partitions for the arrival dates present in ``records_df``."""
        return self.read_partitions_of(_with_arrival_date(records_df))

    def append_unseen(self, batch_df: DataFrame, transform: Derive = as_given) -> None:
        """Append records that are not already stored. ``transform`` adds any remaining value columns."""
        new_df = batch_df.distinct()
        if self.exists():
            existing_df = (
                self.read_days_of(batch_df)
                .where(_daily_range_filter(batch_df))
                .select("sequence_no")
            )
            # An anti join would be pushed below the distinct, shuffling all duplicates of a record to one task.
            joined_df = new_df.join(
                existing_df.withColumn("_seen", F.lit(True)), "sequence_no", "left"
            )
            new_df = joined_df.where(F.col("_seen").isNull())
        self.append(_with_arrival_date(transform(new_df)))


def _with_arrival_date(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("arrival_date", F.col("arrived_at").cast("date"))


def _daily_range_filter(records_df: DataFrame) -> Column:
    """Build a predicate covering at least the min-to-max arrival time range of each date in ``records_df``.

    A batch with more than ``_MAX_DAILY_RANGES`` dates is treated as a backlog and checked against those dates in full.
    """
    ts = F.col("arrived_at")
    ranges = (
        _with_arrival_date(records_df)
        .groupBy("arrival_date")
        .agg(F.min(ts), F.max(ts))
        .take(_MAX_DAILY_RANGES + 1)
    )
    conditions = (
        ts.between(time_literal(min_ts), time_literal(max_ts))
        for _, min_ts, max_ts in ranges
    )
    return reduce(operator.or_, conditions, F.lit(len(ranges) > _MAX_DAILY_RANGES))
