"""Remove long byte substrings that also occur in a document with a smaller ID, using sharded, tiered suffix arrays.

Sampled suffixes are partitioned by anchor, so identical windows land in the same shard. The shard count scales with
the input to keep each shard small. A shard processes its suffixes in batches: each batch is built into a suffix array,
merge-scanned against the shard's levels and then added to them (see ``suffix_arrays``).

A passage common to much of the corpus would skew one shard. These hot anchors are detected up front and deduplicated
map-side, and their remaining windows are partitioned individually. This does not affect the result.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from slotwise.llm.arrays import (
    get_bytes_and_offsets,
    hash_arrays,
    release_memory,
    rows_of,
    find_run_starts,
)
from slotwise.llm.frames import (
    frugal,
    null_to_empty,
    stored,
    get_unused_column_name,
    with_struct_fields,
)
from slotwise.llm.suffix_arrays import (
    TieredSuffixArrays,
    WindowConfig,
    Suffixes,
    get_anchors,
    concat_suffixes,
    packed,
    hash_rows,
    sample_suffixes,
    explode_windows,
    build_suffix_array,
    deserialize_suffixes,
)
from slotwise.session import shuffle_partitions
from slotwise.sinks.snapshots import SnapshotTable
from slotwise.storage import list_dir, join_path

_MAX_HOT_ANCHORS = 2**20
_HOT_ANCHOR_SHARD_FRACTION = 1 / 8
_SAMPLES_PER_HOT_ANCHOR = 32
_MAX_PARTITIONS = 2**17
_SERIALIZATION_BATCH_SIZE = 2**13
# Parquet is read thousands of rows at a time, so split each persisted level into small rows.
_SUFFIXES_PER_PAGE = 512

_SUFFIX_BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), ("suffixes", pa.binary())])
_SPAN_FIELDS = [("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
_SCAN_RESULT_SCHEMA = pa.schema(
    [*_SPAN_FIELDS, ("rank", pa.int32()), ("page", pa.int32()), *_SUFFIX_BLOCK_SCHEMA]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("kept_bytes", pa.binary()),
        ("n_removed", pa.int64()),
        (
            "removed_spans",
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        ),
    ]
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and batching settings. They bound per-task memory and do not affect the result."""

    shard_suffixes: int = 2**18
    batch_suffixes: int = 2**16
    fan_out: int = 2**12


@dataclass(frozen=True)
class _ShardLayout:
    """Mapping from suffixes to shards."""

    lengths: WindowConfig
    shards: int
    hot_anchors: np.ndarray

    def is_hot(self, suffixes: Suffixes) -> np.ndarray:
        hashes = hash_rows(get_anchors(suffixes, self.lengths)).view(np.int64)
        return np.searchsorted(self.hot_anchors, hashes, "left") < np.searchsorted(
            self.hot_anchors, hashes, "right"
        )

    def shard_of(self, suffixes: Suffixes) -> np.ndarray:
        shard_keys = hash_rows(get_anchors(suffixes, self.lengths))
        is_hot = self.is_hot(suffixes)
        is_resolved = suffixes.held == 0
        shard_keys[is_hot] = hash_rows(suffixes.context[is_hot])
        shard_keys[is_resolved] = suffixes.doc_id[is_resolved].view(np.uint64)
        return (hash_arrays([shard_keys]) % np.uint64(self.shards)).astype(np.int32)


def find_repeated_spans(
    documents: DataFrame,
    lengths: WindowConfig = WindowConfig(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return the UTF-8 byte ranges (``doc_id``, ``start``, ``end``) that cover exactly the windows that also occur in
    a document with a smaller ``doc_id``. Ranges may overlap.

    Matches never cross document boundaries, and repeats within a document are ignored. Null text is treated as empty,
    and rows with a null ID are skipped. Rows that share an ID count as one document.
    """
    texts = _select_non_null_texts(documents)
    layout = _plan_layout(texts, lengths, sizes, growth=1)
    # Each stage is a separate shuffle. Splitting the shards into as many passes as stages keeps disk usage at that of
    # a single shuffle.
    num_passes = len(_compute_shuffle_strides(layout.shards, sizes.fan_out))
    block_dfs = (
        _build_suffix_blocks(texts, layout, sizes, pass_id, num_passes)
        for pass_id in range(num_passes)
    )
    result_dfs = (
        _scan_shards(df, layout, sizes, keep_levels=False) for df in block_dfs
    )
    return reduce(
        DataFrame.union,
        (stored(df.select("doc_id", "start", "end"), "spans") for df in result_dfs),
    )


def remove_spans(
    documents: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Return each row with its ``kept_bytes``, the merged ``removed_spans`` and their total length ``n_removed``.

    Existing columns with those three names are replaced; all others pass through. Null text is treated as empty. Rows
    that share an ID get the same spans, clipped to the length of each text.

    :param whole_characters: shrink each span to character boundaries, so that the kept bytes are valid UTF-8.
    """
    key_col = get_unused_column_name(documents, "span_doc_id")
    ranges_col = get_unused_column_name(documents, "ranges")
    packed_range = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_doc = spans.repartition("doc_id").groupBy(F.col("doc_id").alias(key_col))
    ranges_df = spans_by_doc.agg(F.collect_list(packed_range).alias(ranges_col))
    # Rows with a null ID never match. Partition them by text hash so that they don't all land in one task.
    join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    joined_df = documents.join(
        ranges_df, (join_key == F.col(key_col)) & F.col("doc_id").isNotNull(), "left"
    )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_ranges(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), range_lists)
        return pa.array(
            (
                _remove_byte_ranges(text.as_py(), ranges.values, whole_characters)
                for text, ranges in rows
            ),
            _REMOVAL_RESULT_TYPE,
        )

    return with_struct_fields(
        joined_df, remove_ranges(null_to_empty("text"), ranges_col)
    ).drop(key_col, ranges_col)


def deduplicate_substrings(
    documents: DataFrame,
    lengths: WindowConfig = WindowConfig(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove duplicate substrings from ``text``, respecting character boundaries. Null text stays null."""
    rows = documents.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_spans(
        rows, find_repeated_spans(documents, lengths, sizes), whole_characters=True
    )
    deduped_text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    return deduped_df.select(
        F.col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")


class SuffixIndex:
    """Persistent index of every shard's levels, for a corpus ingested in incremental batches (deliveries).

    Each delivery writes only the levels it changed, together with its spans, in a single commit. The first delivery
    fixes the window config and the shard count, with capacity for ``growth`` times its own size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lengths: WindowConfig = WindowConfig(),
        sizes: PartitionConfig = PartitionConfig(),
        growth: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = path
        self.lengths = lengths
        self.sizes = sizes
        self.growth = growth

    def add(self, documents: DataFrame, delivery: int) -> DataFrame:
        """Index documents under an increasing delivery number and return the newly detected duplicate spans.

        Together, the spans of all deliveries cover what ``find_repeated_spans`` finds in the full corpus. The call is
        idempotent: replaying a committed delivery returns its spans without changing the index.
        """
        committed = self._deliveries()
        if delivery not in committed:
            if committed and delivery < max(committed):
                raise ValueError(f"delivery {delivery} comes after {max(committed)}")
            texts = _select_non_null_texts(documents)
            layout = self._layout(texts)
            new_blocks = _build_suffix_blocks(texts, layout, self.sizes)
            all_blocks = (
                new_blocks.unionByName(self.levels()) if committed else new_blocks
            )
            scan_results = _scan_shards(
                all_blocks, layout, self.sizes, keep_levels=True
            )
            with self._findings(delivery).next_version() as version_path, frugal(
                self.spark
            ):
                scan_results.withColumn(
                    "delivery", F.lit(delivery).cast("long")
                ).write.parquet(version_path)
        return (
            self._findings(delivery)
            .read()
            .where(F.col("rank").isNull())
            .select("doc_id", "start", "end")
        )

    def levels(self) -> DataFrame:
        """Return ``shard``, ``rank``, ``page`` and ``suffixes`` for the levels not superseded by compaction."""
        paths = (self._findings(delivery).current() for delivery in self._deliveries())
        pages = self.spark.read.parquet(*paths).where(F.col("rank").isNotNull())
        latest = pages.groupBy("shard", "rank").agg(F.max("delivery").alias("delivery"))
        live_pages = pages.join(
            latest, ["shard", "rank", "delivery"], "left_semi"
        ).where(F.col("suffixes").isNotNull())
        return live_pages.select("shard", "rank", "page", "suffixes")

    def _findings(self, delivery: int) -> SnapshotTable:
        return SnapshotTable(
            self.spark, join_path(self.folder, "deliveries", str(delivery))
        )

    def _deliveries(self) -> list[int]:
        started = map(int, list_dir(self.spark, join_path(self.folder, "deliveries")))
        return [delivery for delivery in started if self._findings(delivery).current()]

    def _layout(self, texts: DataFrame) -> _ShardLayout:
        table = SnapshotTable(self.spark, join_path(self.folder, "layout"))
        if not table.current():
            layout = _plan_layout(texts, self.lengths, self.sizes, self.growth)
            row = (
                self.lengths.window,
                self.lengths.anchor,
                layout.shards,
                layout.hot_anchors.tolist(),
            )
            table.publish(
                self.spark.createDataFrame(
                    [row], "window int, anchor int, shards int, hot array<long>"
                )
            )
        window, anchor, num_shards, hot_anchors = table.read().first()
        return _ShardLayout(
            WindowConfig(window, anchor), num_shards, np.array(hot_anchors, np.int64)
        )


def _select_non_null_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text").dropna()


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], lengths: WindowConfig
) -> Iterator[Suffixes]:
    for batch in batches:
        yield from sample_suffixes(
            *get_bytes_and_offsets(batch["text"]), batch["doc_id"].to_numpy(), lengths
        )


def _rebatch_suffixes(
    chunks: Iterable[Suffixes], batch_size: int
) -> Iterator[Suffixes]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.size
        if count >= batch_size:
            batch = concat_suffixes(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield concat_suffixes(buffer)


def _plan_layout(
    texts: DataFrame, lengths: WindowConfig, sizes: PartitionConfig, growth: int
) -> _ShardLayout:
    """Derive the shard count from the total text size and detect hot anchors in the smallest sufficient sample."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    est_suffixes = 2 * text_bytes / (lengths.reach + 2)
    num_shards = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(growth * est_suffixes / sizes.shard_suffixes),
    )
    sample_modulus = max(
        1,
        int(
            est_suffixes
            / num_shards
            * _HOT_ANCHOR_SHARD_FRACTION
            / _SAMPLES_PER_HOT_ANCHOR
        ),
    )

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _rebatch_suffixes(
            _iter_suffixes(batches, lengths), sizes.batch_suffixes
        ):
            hashes = hash_rows(get_anchors(suffixes, lengths)).view(np.int64)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["anchor", "sightings"]
            )

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    counts = sample.mapInArrow(count_anchors, "anchor long, sightings long")
    totals = counts.groupBy("anchor").agg(F.sum("sightings").alias("sightings"))
    hot_df = totals.where(F.col("sightings") >= _SAMPLES_PER_HOT_ANCHOR).orderBy(
        F.desc("sightings"), "anchor"
    )
    return _ShardLayout(
        lengths,
        num_shards,
        np.array(sorted(row.anchor for row in hot_df.take(_MAX_HOT_ANCHORS)), np.int64),
    )


def _deduplicate_hot_suffixes(
    chunks: Iterable[Suffixes], layout: _ShardLayout
) -> Iterator[Suffixes]:
    """Deduplicate the hot suffixes within each chunk and explode their remaining windows."""
    for chunk in chunks:
        is_hot = layout.is_hot(chunk)
        if not is_hot.any():
            yield chunk
            continue
        yield chunk.take(np.flatnonzero(~is_hot))
        hot_suffixes = build_suffix_array(
            chunk.take(np.flatnonzero(is_hot)), layout.lengths
        )
        yield from explode_windows(hot_suffixes, layout.lengths)
        duplicates = hot_suffixes.take(np.flatnonzero(hot_suffixes.lost))
        duplicates.context[:], duplicates.held[:] = 0, 0
        yield duplicates


def _partition_suffixes(
    chunks: Iterable[Suffixes],
    layout: _ShardLayout,
    sizes: PartitionConfig,
    stride: int,
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes into compressed blocks, each for one group of ``stride`` shards."""

    def serialize_blocks(suffixes: Suffixes) -> pa.RecordBatch:
        group_ids = layout.shard_of(suffixes) // stride
        order = np.argsort(group_ids, kind="stable")
        starts = find_run_starts(group_ids[order])
        # Serialize a few blocks at a time to amortize call overhead without copying the whole batch.
        offset_batches = np.split(
            starts, find_run_starts(starts // _SERIALIZATION_BATCH_SIZE)[1:]
        )
        blocks = []
        for offsets, rows in zip(
            offset_batches,
            np.split(order, [offsets[0] for offsets in offset_batches[1:]]),
        ):
            blocks += packed(suffixes.take(rows), offsets - offsets[0], layout.lengths)
        return pa.record_batch(
            [group_ids[order[starts]], blocks], schema=_SUFFIX_BLOCK_SCHEMA
        )

    yield from map(serialize_blocks, _rebatch_suffixes(chunks, sizes.shard_suffixes))
    release_memory()


def _compute_shuffle_strides(num_shards: int, fan_out: int) -> list[int]:
    """Return the shards per block for each shuffle stage, so no task writes to over ``fan_out`` groups at a time."""
    num_stages = next(n for n in range(1, 33) if fan_out**n >= num_shards)
    return [
        math.ceil(num_shards ** (1 / num_stages)) ** stages_left
        for stages_left in reversed(range(num_stages))
    ]


def _build_suffix_blocks(
    texts: DataFrame,
    layout: _ShardLayout,
    sizes: PartitionConfig,
    pass_id: int = 0,
    num_passes: int = 1,
) -> DataFrame:
    """Build suffix blocks for one pass's shards. High shard counts use a multi-stage shuffle to avoid tiny blocks."""

    def extract_blocks(
        batches: Iterable[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        chunks = _deduplicate_hot_suffixes(
            _rebatch_suffixes(
                _iter_suffixes(batches, layout.lengths), sizes.batch_suffixes
            ),
            layout,
        )
        if num_passes > 1:
            chunks = (
                chunk.take(
                    np.flatnonzero(layout.shard_of(chunk) % num_passes == pass_id)
                )
                for chunk in chunks
            )
        return _partition_suffixes(chunks, layout, sizes, stride)

    def repartition_blocks(
        batches: Iterable[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        return _partition_suffixes(
            (
                deserialize_suffixes(block, layout.lengths)
                for _, block in rows_of(batches)
            ),
            layout,
            sizes,
            stride,
        )

    first_stride, *remaining_strides = _compute_shuffle_strides(
        layout.shards, sizes.fan_out
    )
    schema = from_arrow_schema(_SUFFIX_BLOCK_SCHEMA)
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(extract_blocks, stride=first_stride), schema
    )
    for stride in remaining_strides:
        shuffled_df = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
        blocks = shuffled_df.mapInArrow(
            partial(repartition_blocks, stride=stride), schema
        )
    return blocks.withColumns(dict.fromkeys(("rank", "page"), F.lit(None).cast("int")))


def _scan_shards(
    blocks: DataFrame, layout: _ShardLayout, sizes: PartitionConfig, keep_levels: bool
) -> DataFrame:
    """Scan each shard's new suffixes against its levels. Blocks with a rank are persisted levels and load first."""
    lengths = layout.lengths

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(rows_of(batches), itemgetter(0)):
            suffix_arrays = TieredSuffixArrays(lengths)
            for rank, rank_rows in groupby(shard_rows, itemgetter(1)):
                chunks = (
                    deserialize_suffixes(block, lengths) for *_, block in rank_rows
                )
                if rank is not None:
                    suffix_arrays.levels[rank] = concat_suffixes(list(chunks))
                    continue
                for batch in _rebatch_suffixes(chunks, sizes.batch_suffixes):
                    yield _findings(**suffix_arrays.add(batch)._asdict())
            for rank in suffix_arrays.changed_ranks if keep_levels else ():
                pages = (
                    _serialize_level(suffix_arrays.levels[rank], lengths)
                    if rank in suffix_arrays.levels
                    else [None]
                )
                count = len(pages)
                yield _findings(
                    shard=[shard] * count,
                    rank=[rank] * count,
                    page=range(count),
                    suffixes=pages,
                )
            suffix_arrays.levels.clear()
        release_memory()

    num_partitions = min(layout.shards, _MAX_PARTITIONS)
    partitioned_df = blocks.select("shard", "rank", "page", "suffixes").repartitionById(
        num_partitions, "shard"
    )
    return partitioned_df.sortWithinPartitions(
        "shard", F.desc("rank"), "page"
    ).mapInArrow(scan, from_arrow_schema(_SCAN_RESULT_SCHEMA))


def _serialize_level(level: Suffixes, lengths: WindowConfig) -> list[bytes | None]:
    """Serialize a level into pages. An empty level becomes a null tombstone, like one removed by compaction."""
    return (
        packed(level, np.arange(0, level.size, _SUFFIXES_PER_PAGE), lengths)
        if level.size
        else [None]
    )


def _findings(**columns: Sequence) -> pa.RecordBatch:
    """Build a scan result batch of either span rows or level rows, filling the missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _SCAN_RESULT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SCAN_RESULT_SCHEMA)


def _remove_byte_ranges(
    text: bytes, ranges: pa.Array | None, whole_characters: bool
) -> tuple[bytes, int, list]:
    if ranges is None:
        return text, 0, []
    starts, ends = np.minimum(np.divmod(np.sort(ranges.to_numpy()), 2**32), len(text))
    ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    spans = zip(starts[[0, *gaps + 1]].tolist(), ends[[*gaps, -1]].tolist())
    if whole_characters:
        spans = (
            (_find_char_boundary(text, start, 1), _find_char_boundary(text, end, -1))
            for start, end in spans
        )
    spans = [(start, end) for start, end in spans if start < end]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_bytes, len(text) - len(kept_bytes), spans


def _find_char_boundary(text: bytes, offset: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset
