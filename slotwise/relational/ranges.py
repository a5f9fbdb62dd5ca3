"""Range join helpers for aggregating the ranges that cover each position without a cross join.

As in a segment tree, positions form aligned blocks of size 1, 2, 4 and so on. A range is the disjoint union of at most
two blocks per size, and a position belongs to one block per size. An equi-join on ``level`` and ``block`` therefore
matches each position exactly once with every range that covers it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = ("level", "block")


def _explode_levels(size: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))


def _block_at(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))


def explode_range_blocks(
    ranges_df: DataFrame, start_col: str, stop_col: str
) -> DataFrame:
    """Explode each half-open range ``[start_col, stop_col)`` into one row per constituent block."""
    start_block = _block_at(F.col(start_col) - 1) + 1
    stop_block = _block_at(F.col(stop_col))
    boundary_blocks = F.array(
        F.when(start_block.bitwiseAND(1) == 1, start_block),
        F.when(stop_block.bitwiseAND(1) == 1, stop_block - 1),
    )
    return (
        ranges_df.withColumn("level", _explode_levels(F.col(stop_col)))
        .where(start_block < stop_block)
        .withColumn("block", F.explode(boundary_blocks))
        .where(F.col("block").isNotNull())
    )


def explode_position_blocks(
    df: DataFrame, position_col: str, size_col: str
) -> DataFrame:
    """Explode each row into one row per block containing its position, which must be in ``[0, size_col)``."""
    return df.withColumn("level", _explode_levels(F.col(size_col))).withColumn(
        "block", _block_at(F.col(position_col))
    )
