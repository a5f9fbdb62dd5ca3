"""Deduplicate to one row per key using an aggregate, so partial aggregation reduces duplicates before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, plus ``extra_aggs`` over all of the key's rows."""
    return _select_one_per_key(F.max, df, keys, order_by, extra_aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key, plus ``extra_aggs`` over all of the key's rows."""
    return _select_one_per_key(F.min, df, keys, order_by, extra_aggs)


def _select_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_chosen"), *extra_aggs
    )
    return aggregated_df.select("*", "_chosen.*").drop("_chosen")
