"""Weighted mixing of data sources, interleaved so that any contiguous range approximates the target proportions.

Each source's documents are reshuffled for every epoch, concatenated and split into blocks with a fixed word count.
Output slots are assigned to sources by mapping a golden-ratio low-discrepancy sequence through the cumulative source
proportions. Slots are then ranked within each source, and the n-th slot is joined to the n-th block.

Only ids and sizes are shuffled, and only built-in functions are used. Prefix sums run in two stages, within small
groups and then across groups, so no single task has to process an entire source or the full list of sources.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.frames import WORD_PATTERN, bind_once, null_to_empty
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.session import shuffle_partitions
from slotwise.storage import checkpoint

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_NUM_STRIDE_CANDIDATES = 64
_GROUPS_PER_PARTITION = 8
_LEADING_WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"


class Mixture(NamedTuple):
    """A mixture plan. ``copy`` numbers duplicate rows of a ``doc_id``, and ``text_hash`` identifies their text."""

    documents: DataFrame
    """Per row: ``doc_id``, ``copy``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``first_slot``."""

    pieces: DataFrame
    """Document chunks, sequenced by ``slot`` and ``offset``: ``n_words`` words from the zero-based ``first_word``."""


def mix_sources(
    documents: DataFrame,
    weights: Column | Sequence[float],
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``doc_id, text, source`` rows, with a budget of ``total_share`` times their total word count.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed. Each source contributes its target rounded to whole words, so its last document may be
    truncated and its last block may be partial. The result does not depend on input order or partitioning.

    Null texts have size 0 and are never sampled. A null source is treated as its own source. Duplicate rows count as
    separate documents. Other columns are ignored.

    :param weights: a column expression over ``source``, or numbers assigned round-robin to the sources sorted by name,
        nulls last. Sources with a null or non-positive weight contribute nothing.
    """
    doc_sizes_df = documents.select(
        "doc_id",
        F.struct("source").alias("origin"),
        F.xxhash64("text").alias("text_hash"),
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    copy_counts_df = checkpoint(doc_sizes_df.groupBy(*doc_sizes_df.columns).count())
    source_sizes_df = copy_counts_df.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources_df = _with_targets(
        _with_weights(source_sizes_df, weights), total_share, max_epochs
    )
    sources_df = checkpoint(
        sources_df.withColumn("blocks", F.ceil(F.col("quota") / block_words))
    )

    copies_df = copy_counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")
    metadata_df = lookup_join(
        copies_df,
        sources_df,
        ["origin"],
        spread_by=["doc_id"],
        at_most_bytes=measure_size_bytes(sources_df),
    )
    chunks_df = _split_into_blocks(
        _sample_documents(metadata_df, seed), block_words
    ).join(_build_schedule(sources_df), ["origin", "block"])

    join_key = F.struct("doc_id", "copy", "text_hash", "origin").alias("key")
    usage_df = chunks_df.groupBy(join_key).agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    doc_stats_df = (
        metadata_df.select("*", join_key)
        .join(usage_df, "key", "left")
        .fillna(0, "taken")
    )
    id_columns = ("doc_id", "copy", "origin.source")
    return Mixture(
        doc_stats_df.select(
            *id_columns, "size", "source_size", "target", "taken", "first_slot"
        ),
        chunks_df.select(
            "slot", "offset", *id_columns, "text_hash", "epoch", "first_word", "n_words"
        ),
    )


def with_texts(chunks_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each chunk's ``text``, preserving the whitespace before each word. Each text is shuffled only once."""
    join_key = F.struct("doc_id", "text_hash").alias("key")
    chunks_by_doc_df = chunks_df.groupBy(join_key, "copy").agg(
        F.collect_list(F.struct(*chunks_df.columns)).alias("pieces")
    )
    texts_df = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    ).select(join_key, "text")
    deduplicated_df = texts_df.withColumn(
        "seen", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).where("seen = 1")

    def extract_chunks(words: Column) -> Column:
        def with_text(chunk: Column) -> Column:
            chunk_words = F.slice(
                words,
                (chunk["first_word"] + 1).cast("int"),
                chunk["n_words"].cast("int"),
            )
            return chunk.withField("text", F.concat_ws("", chunk_words))

        return F.transform("pieces", with_text)

    words = F.regexp_extract_all("text", F.lit(_LEADING_WORD_PATTERN), 0)
    return (
        deduplicated_df.join(chunks_by_doc_df, "key")
        .select(F.inline_outer(bind_once(words, extract_chunks)))
        .drop("text_hash")
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    partition_by: list[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows per ``partition_by``, ordered by ``group`` and then ``order_by``."""

    def build_preceding_window(keys: list[str], sort_keys: Sequence[str]):
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    keys = [*partition_by, "group"]
    totals_df = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets_df = totals_df.select(
        *keys,
        F.sum("total")
        .over(build_preceding_window(partition_by, ["group"]))
        .alias("base")
    )
    local_prefix_sum = F.sum(value).over(build_preceding_window(keys, order_by))
    joined_df = df.withColumn(output_col, local_prefix_sum).join(offsets_df, keys)
    return joined_df.withColumn(
        output_col, F.coalesce(output_col, F.lit(0)) + F.coalesce("base", F.lit(0))
    ).drop("base")


def _with_weights(
    source_sizes_df: DataFrame, weights: Column | Sequence[float]
) -> DataFrame:
    """Range-partition the sources by name and add their ``weight``."""
    sources_df = source_sizes_df.withColumns(
        {"unnamed": F.col("origin.source").isNull(), "source": F.col("origin.source")}
    )
    partitioned_df = checkpoint(
        sources_df.repartitionByRange("unnamed", "source").withColumn(
            "group", F.spark_partition_id()
        )
    )
    if not isinstance(weights, Column):
        partitioned_df = _with_exclusive_prefix_sum(
            partitioned_df, F.lit(1), [], ["unnamed", "source"], "place"
        )
        weights = F.get(
            F.lit(list(map(float, weights))),
            (F.col("place") % len(weights)).cast("int"),
        )
    weight = F.greatest(weights.cast("double"), F.lit(0.0))
    return checkpoint(
        partitioned_df.select("origin", "source_size", weight.alias("weight"))
    )


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        total_words, n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (total_share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped

    target = F.least(weight * words_per_weight, cap)
    source_fraction = F.col("source_size") / max(1, total_words or 0)
    n_groups = (
        F.floor(
            source_fraction
            * _GROUPS_PER_PARTITION
            * shuffle_partitions(sources_df.sparkSession)
        )
        + 1
    )
    return sources_df.withColumns(
        {
            "target": target,
            "quota": F.floor(F.least(target + 0.5, cap)),
            "groups": n_groups,
        }
    )


def _sample_documents(metadata_df: DataFrame, seed: int) -> DataFrame:
    """Return a row per document and epoch, with its ``start`` offset in the source and sampled word count ``taken``."""
    n_epochs = F.greatest(F.lit(1), F.ceil(F.try_divide("quota", "source_size")))
    shuffle_key = _compute_shuffle_key(
        F.lit(seed), "epoch", "doc_id", "copy", "text_hash"
    )
    exploded_df = metadata_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1))
    ).withColumn("ticket", shuffle_key)
    group_id = F.col("epoch") * F.col("groups") + _bucket_shuffle_key(F.col("groups"))
    order_by = ["ticket", "doc_id", "copy", "text_hash"]
    offsets_df = _with_exclusive_prefix_sum(
        exploded_df.withColumn("group", group_id),
        F.col("size"),
        ["origin"],
        order_by,
        "start",
    )
    n_sampled_words = F.greatest(
        F.lit(0), F.least("size", F.col("quota") - F.col("start"))
    )
    return offsets_df.withColumn("taken", n_sampled_words).drop(
        "ticket", "group", "groups", "weight", "quota", "blocks"
    )


def _compute_shuffle_key(*columns: Column | str) -> Column:
    """Return a 32-bit pseudorandom sort key. It is hash-based, so it is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 32)


def _bucket_shuffle_key(n_buckets: Column | int) -> Column:
    return F.shiftright(F.col("ticket") * n_buckets, 32)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _split_into_blocks(sampled_df: DataFrame, block_words: int) -> DataFrame:
    """Split each document's sampled word range into chunks at its source's block boundaries."""
    start = F.col("start")
    end = F.col("start") + F.col("taken")
    block_ids = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    chunk_start = F.greatest(start, block_start)
    chunk_columns = {
        "offset": chunk_start - block_start,
        "first_word": chunk_start - start,
        "n_words": F.least(end, block_start + block_words) - chunk_start,
    }
    return (
        sampled_df.where(F.col("taken") > 0)
        .withColumn("block", F.explode(block_ids))
        .withColumns(chunk_columns)
    )


def find_golden_stride(n_slots: int) -> int:
    """Find a low-discrepancy stride that is coprime to ``n_slots`` and near ``n_slots`` divided by the golden ratio.

    Smaller terms in the continued fraction of ``stride / n_slots`` give lower discrepancy.
    """

    def score_discrepancy(stride: int) -> float:
        total, (a, b) = 0, (n_slots, stride)
        while b:
            total, a, b = total + a // b, b, a % b
        return total if a == 1 else math.inf

    ideal_stride = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(1, ideal_stride - _NUM_STRIDE_CANDIDATES),
        ideal_stride + _NUM_STRIDE_CANDIDATES,
    )
    return min(
        candidates,
        key=lambda stride: (score_discrepancy(stride), abs(stride - ideal_stride)),
    )


def _build_schedule(sources_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` to the source whose range contains its point, with its rank in that source as ``block``.

    Points are golden-ratio multiples on a lattice with one cell per block, so every block gets exactly one slot.
    """
    spark = sources_df.sparkSession
    n_slots = sources_df.agg(F.sum("blocks")).first()[0] or 0
    n_groups = _GROUPS_PER_PARTITION * shuffle_partitions(spark)
    group_size = n_slots // n_groups + 1

    active_sources_df = sources_df.where(F.col("blocks") > 0).select(
        "origin", "blocks", _compute_shuffle_key("origin").alias("ticket")
    )
    bucketed_df = active_sources_df.withColumn("group", _bucket_shuffle_key(n_groups))
    ranges_df = _with_exclusive_prefix_sum(
        bucketed_df, F.col("blocks"), [], ["ticket", "origin"], "first_cell"
    )
    first_cell = F.col("first_cell")
    last_cell = F.col("first_cell") + F.col("blocks") - 1
    binned_df = ranges_df.withColumn(
        "bin",
        F.explode(
            F.sequence(
                _integer_divide(first_cell, group_size),
                _integer_divide(last_cell, group_size),
            )
        ),
    )

    cell = (
        F.col("id").cast("decimal(19,0)")
        * find_golden_stride(n_slots)
        % max(1, n_slots)
    ).cast("long")
    slots_df = spark.range(n_slots).select(
        F.col("id").alias("slot"), cell.alias("cell")
    )
    in_bin = _integer_divide(F.col("cell"), group_size) == F.col("bin")
    assigned_df = slots_df.join(
        binned_df, in_bin & F.col("cell").between(first_cell, last_cell)
    )
    slot_groups_df = assigned_df.select(
        "origin", "slot", _integer_divide(F.col("slot"), group_size).alias("group")
    )
    return _with_exclusive_prefix_sum(
        slot_groups_df, F.lit(1), ["origin"], ["slot"], "block"
    ).drop("group")
