"""Detect benchmark text in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles at known offsets. If a document span must contain ``t`` of the
window's ``m`` shingles, it contains at least one of any ``m - t + 1``, so only that many need to be joined: the
*prefix*, taken in ascending order of corpus frequency (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008). Each
joined shingle determines a candidate start position for the window. Length and positional filters prune candidates
where the window would not fit, and the rest are verified by comparing the actual words.

The texts are scanned twice, to count and to probe, and are never shuffled. Both passes filter shingles through a
fixed-size bitmap, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from slotwise.llm.arrays import (
    sliding_uint64_view,
    get_bytes_and_offsets,
    hash_arrays,
    iter_slices,
)
from slotwise.llm.frames import bind_once, null_to_empty, stored, exclude_documents
from slotwise.relational.lookup import lookup_join
from slotwise.storage import checkpoint

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SIEVE_WORDS = 2**20
_SLICE_BYTES = 2**18

_PROBE_TYPE = pa.struct(
    [("position", pa.int64()), ("shingle", pa.int64()), ("context", pa.string())]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("probes", pa.list_(_PROBE_TYPE))]
)


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 4,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``contaminated`` per document row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. It matches a document span of equal length that
    has at least ``min_containment`` of its shingles at the same offsets; the default requires an exact match. Every
    word in a matching span is a hit. A document is contaminated if it has any hits and they make up at least
    ``min_hit_percent`` of its words.

    Null texts have no words. Duplicate document rows are preserved in the result; duplicate items count once. An item
    with a null id produces hits but is omitted from ``item_ids``. Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    item_windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    shingles = checkpoint(
        _build_shingles(
            item_windows.select("window").distinct(), shingle_words, min_containment
        )
    )
    widths = shingles.agg(F.collect_set("width")).first()[0]
    prefixes = checkpoint(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(documents, _Sieve.of(shingles, widths))
        )
    )

    scan = _scan_text(
        null_to_empty("text"), _Sieve.of(prefixes, widths), window_words - 1
    )
    keyed = documents.select(
        "doc_id",
        F.struct("doc_id", F.xxhash64("text")).alias("document"),
        scan.alias("scan"),
    )
    scanned = stored(keyed.select("doc_id", "document", "scan.*"), "benchmark-probes")
    probes = scanned.select("document", "n_words", F.inline("probes"))
    occurrences = checkpoint(
        _find_window_occurrences(probes, prefixes, window_words - 1)
    )

    item_matches = lookup_join(
        occurrences.select("document", "window"),
        item_windows,
        ["window"],
        spread_by=["document"],
    )
    items_by_document = item_matches.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    report = scanned.join(
        _count_hit_words(occurrences).join(items_by_document, "document"),
        "document",
        "left",
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop every document whose id belongs to a contaminated row, preserving all columns."""
    return exclude_documents(
        documents,
        detect_contamination(documents, benchmark, **options).where("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.lit(1), F.size(words) - window_words + 1)
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    words = F.regexp_extract_all(
        F.translate(null_to_empty("text"), _UPPER, _UPPER.lower()),
        F.lit(WORD_PATTERN),
        0,
    )
    item_windows = benchmark.select(
        "item_id", F.explode(bind_once(words, build_windows)).alias("window")
    )
    return item_windows.where(F.col("window") != "").distinct()


def _build_shingles(
    windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return each window's shingles with their ``offset``, ``width`` and the overlap a match requires (``needs``)."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = _Words.of(texts)
        by_width = {
            width: words.shingles(width) for width in range(1, shingle_words + 1)
        }
        spans = (
            (start, end, min(shingle_words, end - start))
            for start, end in zip(words.bounds, words.bounds[1:])
        )
        return pa.array(
            [by_width[width][start : end - width + 1] for start, end, width in spans],
            pa.list_(pa.int64()),
        )

    length = F.size(F.split("window", " "))
    width = F.least(length, F.lit(shingle_words))
    min_overlap = F.ceil(F.round((length - width + 1) * min_containment, 9))
    window_stats = windows.select(
        "window",
        length.alias("length"),
        width.alias("width"),
        min_overlap.alias("needs"),
    )
    return window_stats.select(
        "*", F.posexplode(hash_shingles("window")).alias("offset", "shingle")
    )


def _count_corpus_shingles(documents: DataFrame, bitmap_filter: "_Sieve") -> DataFrame:
    """Count the corpus frequency of each shingle that passes the bitmap filter."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                _, _, shingles = bitmap_filter.passing(_Words.of(texts))
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    ["shingle", "frequency"],
                )

    counts = documents.select(null_to_empty("text").alias("text")).mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles (its allowed misses plus one), then drop those absent from the corpus."""
    with_frequency = lookup_join(
        shingles, counts, ["shingle"], spread_by=["window"], how="left"
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    max_misses = F.col("length") - F.col("width") + 1 - F.col("needs")
    prefixes = with_frequency.withColumn(
        "rarity", F.row_number().over(rarest_first)
    ).where(F.col("rarity") <= max_misses + 1)
    return prefixes.where(F.col("frequency").isNotNull()).drop("rarity", "frequency")


def _scan_text(text: Column, bitmap_filter: "_Sieve", context_words: int) -> Column:
    """Return a text's word count and the shingles passing the filter, with up to ``context_words`` on either side."""

    def scan_slice(texts: pa.Array) -> pa.StructArray:
        words = _Words.of(texts)
        positions, text_indices, shingles = bitmap_filter.passing(words)
        first = np.maximum(positions - context_words, words.bounds[text_indices])
        last = np.minimum(positions + context_words, words.bounds[text_indices + 1] - 1)
        byte_ranges = zip(words.starts[first], words.ends[last])
        contexts = [
            b" ".join(words.folded[start:end].split()) for start, end in byte_ranges
        ]
        columns = [
            positions - words.bounds[text_indices],
            shingles,
            pa.array(contexts, pa.string()),
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        probes = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, type=_PROBE_TYPE)
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), probes], type=_SCAN_RESULT_TYPE
        )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scan_slice(text_slice) for text_slice in iter_slices(texts, _SLICE_BYTES)]
        )

    return scan(text)


def _find_window_occurrences(
    probes: DataFrame, prefixes: DataFrame, context_words: int
) -> DataFrame:
    """Return window occurrences as ``document``, ``window``, and the word positions ``start`` and ``end``.

    The result is deduplicated, so a text's row count is bounded by its length even if it is repeated under one id.
    """
    joined = lookup_join(
        probes, prefixes, ["shingle"], spread_by=["document", "position"]
    )
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    candidates = joined.where(F.col("length") <= F.col("n_words")).where(
        (start >= 0) & (end <= F.col("n_words"))
    )

    def count_shared_shingles(word_matches: Column) -> Column:
        offsets = F.sequence(F.lit(1), F.col("length") - F.col("width") + 1)
        return F.size(
            F.filter(
                offsets,
                lambda offset: F.array_min(
                    F.slice(word_matches, offset, F.col("width"))
                ),
            )
        )

    start_in_context = (
        F.least("position", F.lit(context_words)) - F.col("offset") + 1
    ).cast("int")
    span_words = F.slice(F.split("context", " "), start_in_context, F.col("length"))
    word_matches = F.zip_with(
        span_words, F.split("window", " "), lambda actual, expected: actual == expected
    )
    verified = candidates.where(
        bind_once(word_matches, count_shared_shingles) >= F.col("needs")
    )
    return verified.select(
        "document", "window", start.alias("start"), end.alias("end")
    ).distinct()


def _count_hit_words(occurrences: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = F.greatest(
        F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(preceding_rows))
    )
    return (
        occurrences.withColumn("fresh", new_hits)
        .groupBy("document")
        .agg(F.sum("fresh").alias("n_hit"))
    )


class _Words(NamedTuple):
    """A tokenized batch: word byte ranges in the normalized text, word hashes, and each text's first word index."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, offsets = get_bytes_and_offsets(texts)
        padding = b" " * 8
        normalized = b" ".join(
            [padding, *np.split(data, offsets[1:-1]), padding]
        ).translate(_NORMALIZATION_TABLE)
        data = np.frombuffer(normalized, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != _SPACE)) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        uint64_view = sliding_uint64_view(data)
        byte_masks = _BYTE_PREFIX_MASKS[np.minimum(ends - starts, 8)]
        head = uint64_view[starts] & byte_masks
        tail = uint64_view[np.maximum(starts, ends - 8)] & byte_masks
        bounds = np.searchsorted(
            starts, offsets + np.arange(len(offsets)) + len(padding)
        )
        return cls(
            normalized,
            starts,
            ends,
            hash_arrays([head, tail, (ends - starts).view(np.uint64)]),
            bounds,
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle starting at each word, including shingles that cross a text boundary."""
        count = max(0, len(self.hashes) - width + 1)
        return hash_arrays(
            self.hashes[offset : offset + count] for offset in range(width)
        ).view(np.int64)


class _Sieve(NamedTuple):
    """An 8 MB bitmap filter in which each target shingle sets one bit, along with the widths of those shingles."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, widths: list[int]) -> "_Sieve":
        bitmap_index = F.shiftright("shingle", 6).bitwiseAND(_SIEVE_WORDS - 1)
        indices, values = (
            shingles.groupBy(bitmap_index)
            .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
            .toArrow()
            .columns
        )
        bits = np.zeros(_SIEVE_WORDS, np.int64)
        bits[indices.to_numpy()] = values.to_numpy()
        return cls(bits, widths or [1])

    def passing(self, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word position, text index and hash of each shingle that passes the filter, sorted by position."""
        matches_by_width = []
        for width in self.widths:
            shingles = words.shingles(width)
            positions = np.flatnonzero(
                self.bits[(shingles >> 6) & (_SIEVE_WORDS - 1)] >> (shingles & 63) & 1
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            matches_by_width.append(
                np.stack([positions, text_indices, shingles[positions]])[
                    :, positions + width <= words.bounds[text_indices + 1]
                ]
            )
        matches = np.concatenate(matches_by_width, axis=1)
        return tuple(matches.take(np.argsort(matches[0]), axis=1))
