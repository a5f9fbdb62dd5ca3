"""Time-ordered window functions per key that avoid shuffling all rows of a key to a single task.

Rows are range-partitioned by key and time into buckets of roughly equal size, one per shuffle partition. One window
runs within each bucket, and a second propagates values across buckets using at most two rows from each. This prevents
skew from both long histories and bursts of events within a single second.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.storage import checkpoint


def _with_time_buckets(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``_stretch``, a bucket ID that increases with time. A checkpoint pins the sampled range boundaries."""
    return checkpoint(
        df.repartitionByRange(*keys, time_col).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )


def running_sums(
    events_df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Sum each value column by key and time, adding its cumulative sum (``running_``) and key total (``total_``)."""
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_cols]
    bucketed_df = _with_time_buckets(
        events_df.groupBy(*keys, time_col).agg(*sum_exprs), keys, time_col
    )
    bucket_keys = [*keys, "_stretch"]

    key_window = Window.partitionBy(*keys)
    prior_window = key_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*sum_exprs)
        .select(
            *bucket_keys,
            *(
                F.coalesce(F.sum(name).over(prior_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in value_cols
            ),
            *(
                F.sum(name).over(key_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bucketed_df.join(offsets_df, bucket_keys).select(
        *keys,
        time_col,
        *value_cols,
        *(
            (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, alias: str
) -> DataFrame:
    """Add the next row's ``value_col`` per key, or null for the last row. Timestamps must be unique within a key."""
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(time_col)
    lead_df = _with_time_buckets(df, keys, time_col).withColumns(
        {
            alias: F.lead(value_col).over(bucket_window),
            "_opens": F.lag(time_col).over(bucket_window).isNull(),
            "_closes": F.lead(time_col).over(bucket_window).isNull(),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_df = lead_df.where(F.col("_opens") | F.col("_closes")).withColumn(
        alias, F.lead(value_col).over(key_window)
    )
    return (
        lead_df.where(~F.col("_closes"))
        .unionByName(boundary_df.where("_closes"))
        .drop("_stretch", "_opens", "_closes")
    )
