"""Reconcile converted rows against their source drop.

Each side is aggregated map-side to a row count and checksum per file, so no data rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.fields import named
from slotwise.schema import FILE_KEY
from slotwise.sources.drop import Drop

VERDICT_AGREES = "agrees"


def reconcile_converted_files(drop: Drop, converted: DataFrame) -> DataFrame:
    """Check, for each file on either side, that the output contains exactly its CSV rows, ignoring order.

    The ``verdict`` is ``agrees``, ``absent`` (not in the output), ``differs`` or ``orphaned`` (not in the drop).
    """
    fields = drop.schema.names
    source_stats = (
        drop.records().groupBy("file_id").agg(*_checksum_aggregates("csv", fields))
    )
    expected = drop.csv_files.select("file_id", *FILE_KEY).join(
        source_stats, "file_id", "left"
    )
    actual = converted.groupBy(*FILE_KEY).agg(*_checksum_aggregates("stored", fields))
    is_match = (F.col("csv_rows") == F.col("stored_rows")) & F.col(
        "csv_checksum"
    ).eqNullSafe(F.col("stored_checksum"))
    verdict = (
        F.when(F.col("file_id").isNull(), "orphaned")
        .when(is_match, VERDICT_AGREES)
        .when(F.col("stored_rows") == 0, "absent")
        .otherwise("differs")
    )
    joined = expected.join(actual, list(FILE_KEY), "full").fillna(
        0, ["csv_rows", "stored_rows"]
    )
    return joined.select(*FILE_KEY, "csv_rows", "stored_rows", verdict.alias("verdict"))


def _checksum_aggregates(prefix: str, fields: Sequence[str]) -> list[Column]:
    """Build the row count and order-independent checksum aggregates.

    Hashes are summed because XOR would cancel out duplicate rows. Spark's hash skips nulls, so a null flag is hashed
    with each field.
    """
    row_hash = F.xxhash64(
        *(part for name in fields for part in (named(name).isNull(), named(name)))
    )
    return [
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(row_hash.cast("decimal(28, 0)")).alias(f"{prefix}_checksum"),
    ]
