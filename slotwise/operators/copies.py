"""Detect duplicate deliveries by content digest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.relational.latest import earliest_per_key
from slotwise.relational.lookup import lookup_join
from slotwise.sources.drop import ARRIVAL_ORDER, Drop
from slotwise.storage import checkpoint

_DIGEST_PARTS = ("digest_1", "digest_2", "digest_3")
_HEX_DIGITS_PER_PART = 21
_CHUNK_BITS = 16


def find_duplicate_deliveries(drop: Drop) -> DataFrame:
    """Find deliveries with the same lines as an earlier one from the same feed. The earliest is the original."""
    content_key = ["feed_id", "line_count", *_DIGEST_PARTS]
    deliveries = checkpoint(
        drop.listing.join(content_digests(drop), "file_id").select(
            *content_key, *ARRIVAL_ORDER
        )
    )
    duplicate_groups = (
        earliest_per_key(
            deliveries, content_key, ARRIVAL_ORDER, F.count("*").alias("group_size")
        )
        .where(F.col("group_size") > 1)
        .select(*content_key, F.col("file_id").alias("original_file_id"), "group_size")
    )
    return (
        lookup_join(
            deliveries,
            duplicate_groups,
            content_key,
            spread_by=["file_id"],
            at_most_bytes=drop.per_file_bytes,
        )
        .where(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "feed_id", "original_file_id", "line_count", "group_size")
    )


def content_digests(drop: Drop) -> DataFrame:
    """Compute the line count and an order-sensitive 192-bit content digest for each non-empty delivery.

    Each line is hashed with its position and the hashes are combined with XOR, which allows partial aggregation
    within each task. Only files with gaps in their line numbers need to be renumbered.
    """
    digests = checkpoint(_compute_digests(drop.lines))
    is_contiguous = (F.col("first_line") == 1) & (
        F.col("last_line") == F.col("line_count")
    )
    files_with_gaps = digests.where(~is_contiguous).select("file_id")
    if files_with_gaps.isEmpty():
        return digests
    lines = lookup_join(
        drop.lines,
        files_with_gaps,
        ["file_id"],
        spread_by=["line_no"],
        how="left_semi",
        selective=True,
    )
    return digests.where(is_contiguous).unionByName(
        _compute_digests(_renumber_lines(lines))
    )


def _compute_digests(lines: DataFrame) -> DataFrame:
    # concat_ws skips nulls, so a null line is hashed as just its line number, unlike any non-null line.
    line_hash = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    # Hash each third of the digest to a bigint, which is much faster than parsing it as hexadecimal.
    digest_parts = (
        F.xxhash64(
            F.col("hash").substr(1 + index * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART)
        )
        for index in range(len(_DIGEST_PARTS))
    )
    return (
        lines.withColumn("hash", line_hash)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            *(
                F.bit_xor(part).alias(name)
                for name, part in zip(_DIGEST_PARTS, digest_parts)
            ),
        )
    )


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively from 1 by ranking within bounded chunks and adding chunk offsets."""
    chunk_key = ["file_id", "chunk"]
    chunked = lines.withColumn("chunk", F.shiftright("line_no", _CHUNK_BITS))
    preceding_chunks = (
        Window.partitionBy("file_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunked.groupBy(*chunk_key)
        .count()
        .select(
            *chunk_key,
            F.zeroifnull(F.sum("count").over(preceding_chunks)).alias("offset"),
        )
    )
    position = F.col("offset") + F.row_number().over(
        Window.partitionBy(*chunk_key).orderBy("line_no")
    )
    return chunked.join(offsets, chunk_key).select(
        "file_id", position.alias("line_no"), "line"
    )
