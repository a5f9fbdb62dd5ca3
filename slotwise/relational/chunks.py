"""Split very large files into chunks, so that multiple tasks can write the rows of one file.

Rebalancing alone uses compressed sizes and never splits the rows read by a single task, so a long run of duplicate
lines stays in one partition. The library's writers therefore also repartition by the ``CHUNK`` column when present, and
omit it from the output. Small files all map to chunk 0, so they stay together and do not produce small output files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = "_chunk"
PREPARTITIONED = "_dealt"

_ROWS_PER_CHUNK = 100_000


def with_chunk(df: DataFrame, position_col: str) -> DataFrame:
    """Add a chunk index derived from each row's position in its file."""
    return df.withColumn(CHUNK, F.floor(F.col(position_col) / _ROWS_PER_CHUNK))


def mark_prepartitioned(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as balanced, with few output directories per partition, so writers skip repartitioning."""
    return df.withColumn(PREPARTITIONED, F.lit(True))
