"""Sparse suffix arrays over one shard of a corpus, and the tiered index that stores them.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the shorter,
fixed-length substring with the smallest hash, so equal windows have equal anchors at equal offsets. Only suffixes that
start at an anchor are indexed (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Each
stores the surrounding bytes covered by its windows, so matches are decided by byte comparison, never by hash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from slotwise.llm.arrays import (
    sliding_uint64_view,
    hash_arrays,
    reduce_over_runs,
    find_run_starts,
)

_WINDOWS_PER_BATCH = 2**16
_ONE = np.uint64(1)
# Serialized suffix metadata: the start and end of its text within the context, then the other ``Suffixes`` fields.
_SUFFIX_METADATA_DTYPE = np.dtype("u2, u2, i8, i4, i4, u8, u8").newbyteorder("<")


@dataclass(frozen=True)
class WindowConfig:
    """Window and anchor lengths in bytes. Longer anchors sample more suffixes but give fewer candidate matches."""

    window: int = 50
    anchor: int = 16

    def __post_init__(self) -> None:
        if self.anchor < 8 or not 0 <= self.reach <= 52:
            raise ValueError(
                "an anchor needs at least 8 bytes, and a window 0 to 52 more"
            )

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can extend on either side of its anchor."""
        return self.window - self.anchor


class Suffixes(NamedTuple):
    """Suffixes as parallel arrays. Bit ``j`` of a mask is the window that starts ``j`` bytes before the suffix."""

    context: (
        np.ndarray
    )  # a row of bytes from ``reach`` before the anchor to ``reach`` after it; zero outside windows
    doc_id: np.ndarray
    position: np.ndarray
    stretch: (
        np.ndarray
    )  # in periodic text, the distance to the last identical suffix collapsed into this one
    held: np.ndarray  # mask of windows not yet seen in a document with a lower ID
    lost: (
        np.ndarray
    )  # mask of duplicate windows seen in a document with a lower ID and not yet reported

    @property
    def size(self) -> int:
        return len(self.doc_id)

    def take(self, indices: np.ndarray) -> Self:
        return Suffixes(*(column.take(indices, axis=0) for column in self))

    def lose(self, indices: np.ndarray | slice, window_mask: np.ndarray) -> None:
        self.lost[indices] |= window_mask
        self.held[indices] &= ~window_mask


def concat_suffixes(parts: Sequence[Suffixes]) -> Suffixes:
    return Suffixes(*map(np.concatenate, zip(*parts)))


def packed(
    suffixes: Suffixes, group_starts: np.ndarray, lengths: WindowConfig
) -> list[bytes]:
    """Split the suffixes at ``group_starts`` and serialize each group to a compressed blob for a shuffle or table.

    Context padding is stripped, IDs are delta-encoded, and ``held`` is XORed with the mask implied by the context's
    extent. The metadata is then mostly zeros, and is byte-transposed and compressed separately from the text.
    """
    byte_mask = suffixes.context != 0
    first = byte_mask.argmax(axis=1)
    end = byte_mask.shape[1] - byte_mask[:, ::-1].argmax(axis=1)
    text = suffixes.context[_build_byte_mask(first, end, lengths)]
    offsets = np.append(0, np.cumsum(end - first))
    id_deltas = np.diff(suffixes.doc_id, prepend=0)
    id_deltas[group_starts] = suffixes.doc_id[group_starts]
    held_xor = suffixes.held ^ _build_window_mask(first, end, lengths)
    fields = [
        first,
        end,
        id_deltas,
        suffixes.position,
        suffixes.stretch,
        held_xor,
        suffixes.lost,
    ]
    metadata = np.frombuffer(
        np.rec.fromarrays(fields, _SUFFIX_METADATA_DTYPE), np.uint8
    ).reshape(-1, _SUFFIX_METADATA_DTYPE.itemsize)
    compress = zstandard.ZstdCompressor().compress
    return [
        compress(metadata[start:stop].T.tobytes())
        + compress(text[offsets[start] : offsets[stop]])
        for start, stop in pairwise([*group_starts, suffixes.size])
    ]


def deserialize_suffixes(blob: bytes, lengths: WindowConfig) -> Suffixes:
    """Deserialize one blob produced by ``packed``."""
    decompressor = zstandard.ZstdDecompressor()
    first_frame = decompressor.decompressobj()
    metadata = np.frombuffer(first_frame.decompress(blob), np.uint8).reshape(
        _SUFFIX_METADATA_DTYPE.itemsize, -1
    )
    records = metadata.T.ravel().view(_SUFFIX_METADATA_DTYPE)
    first, end, id_deltas, position, stretch, held_xor, lost = (
        records[name].copy() for name in _SUFFIX_METADATA_DTYPE.names
    )
    byte_mask = _build_byte_mask(first, end, lengths)
    context = np.zeros(byte_mask.shape, np.uint8)
    context[byte_mask] = np.frombuffer(
        decompressor.decompress(first_frame.unused_data), np.uint8
    )
    held = held_xor ^ _build_window_mask(first, end, lengths)
    return Suffixes(context, np.cumsum(id_deltas), position, stretch, held, lost)


def _build_byte_mask(
    first: np.ndarray, end: np.ndarray, lengths: WindowConfig
) -> np.ndarray:
    """Return a boolean mask of each context's bytes in columns ``[first, end)``."""
    width = lengths.window + lengths.reach
    prefix_masks = np.tri(width + 1, width, -1, bool)
    return prefix_masks.take(end, axis=0) ^ prefix_masks.take(first, axis=0)


def _build_window_mask(
    first: np.ndarray, end: np.ndarray, lengths: WindowConfig
) -> np.ndarray:
    """Return a bitmask of each context's windows that fit in columns ``[first, end)``."""
    full_mask = np.uint64(2 ** (lengths.reach + 1) - 1)
    return (full_mask >> first.astype(np.uint64)) & (
        full_mask << (lengths.window + lengths.reach - end).astype(np.uint64)
    )


def sample_suffixes(
    data: np.ndarray,
    doc_offsets: np.ndarray,
    doc_ids: np.ndarray,
    lengths: WindowConfig,
) -> Iterator[Suffixes]:
    """Yield bounded-size batches of suffixes that together cover every window of the texts exactly once."""
    reach = lengths.reach
    width = lengths.window + lengths.reach
    for base in range(0, len(data) - lengths.window + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + lengths.window - 1]
        window_anchors = _find_window_anchors(chunk, lengths)
        first = find_run_starts(window_anchors)
        anchor, last = (
            window_anchors[first],
            np.append(first[1:], len(window_anchors)) - 1,
        )
        doc_index = np.searchsorted(doc_offsets, base + anchor, "right") - 1
        first = np.maximum(first, doc_offsets[doc_index] - base)
        last = np.minimum(last, doc_offsets[doc_index + 1] - base - lengths.window)
        anchor, doc_index, first, last = (
            column[first <= last] for column in (anchor, doc_index, first, last)
        )

        extent = reach - (anchor - first), width - (anchor - last)
        context = sliding_window_view(np.pad(chunk, reach), width)[anchor]
        context *= _build_byte_mask(*extent, lengths)
        held = _build_window_mask(*extent, lengths)
        position = (base + anchor - doc_offsets[doc_index]).astype(np.int32)
        yield _deduplicate_consecutive(
            Suffixes(
                context,
                doc_ids[doc_index],
                position,
                np.zeros_like(position),
                held,
                np.zeros_like(held),
            )
        )


def _find_window_anchors(chunk: np.ndarray, lengths: WindowConfig) -> np.ndarray:
    """Return the anchor position of each window, choosing the leftmost on ties.

    Computes a sliding minimum by doubling, over hashes with their position packed into the low bits.
    """
    count = len(chunk) - lengths.anchor + 1
    words = sliding_uint64_view(chunk).copy()
    min_hashes = hash_arrays(
        words[offset : offset + count] for offset in _word_offsets(lengths.anchor)
    ).view(np.int64)
    min_hashes &= -(2**32)
    min_hashes |= np.arange(count)
    covered = 1
    while covered <= lengths.reach:
        step = min(covered, lengths.reach + 1 - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes & (2**32 - 1)


def _word_offsets(width: int) -> list[int]:
    return [*range(0, width - 8, 8), width - 8]


def _deduplicate_consecutive(suffixes: Suffixes) -> Suffixes:
    """Collapse each run of identical suffixes. Periodic text would otherwise produce one suffix per period."""
    is_run_start = np.zeros(suffixes.size, bool)
    for column in (_to_byte_strings(suffixes.context), suffixes.doc_id, suffixes.held):
        is_run_start[find_run_starts(column)] = True
    is_run_start[1:] |= suffixes.position[1:] <= suffixes.position[:-1]
    run_starts = np.flatnonzero(is_run_start)
    deduplicated = suffixes.take(run_starts)
    return deduplicated._replace(
        stretch=np.maximum.reduceat(suffixes.position, run_starts)
        - deduplicated.position
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of bytes."""
    return hash_arrays(
        rows[:, offset : offset + 8].view("<u8")[:, 0]
        for offset in _word_offsets(rows.shape[1])
    )


def get_anchors(suffixes: Suffixes, lengths: WindowConfig) -> np.ndarray:
    """Return the anchor bytes of each suffix."""
    return suffixes.context[:, lengths.reach : lengths.window]


def explode_windows(suffixes: Suffixes, lengths: WindowConfig) -> Iterator[Suffixes]:
    """Expand to one suffix per ``held`` window, so that equal windows have equal contexts."""
    for offset in range(lengths.reach + 1):
        bit = _ONE << np.uint64(offset)
        batch = suffixes.take(np.flatnonzero(suffixes.held & bit))
        batch.context[:, : lengths.reach - offset] = 0
        batch.context[:, lengths.reach - offset + lengths.window :] = 0
        batch.held[:], batch.lost[:] = bit, 0
        yield batch


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Argsort rows lexicographically. The stable sort detects sorted runs, so it merges two in linear time."""
    return np.argsort(_to_byte_strings(rows), kind="stable")


def _sort_suffixes(suffixes: Suffixes, lengths: WindowConfig) -> Suffixes:
    return suffixes.take(_argsort_rows(suffixes.context[:, lengths.reach :]))


def build_suffix_array(suffixes: Suffixes, lengths: WindowConfig) -> Suffixes:
    """Sort the suffixes lexicographically and mark their duplicate windows as ``lost``."""
    suffix_array = _sort_suffixes(suffixes, lengths)
    suffix_array.lose(slice(None), _find_repeated_windows(suffix_array, lengths))
    return suffix_array


def merge_scan(batch: Suffixes, level: Suffixes, lengths: WindowConfig) -> None:
    """Scan two suffix arrays in merged order, marking shared windows as ``lost`` in the document with the higher ID."""
    anchors = np.concatenate([get_anchors(batch, lengths), get_anchors(level, lengths)])
    merge_order = _argsort_rows(anchors)
    source_mask = reduce_over_runs(
        np.bitwise_or,
        np.where(merge_order < batch.size, 1, 2),
        find_run_starts(_to_byte_strings(anchors)[merge_order]),
    )
    matched = merge_order[source_mask == 3]
    batch_indices = matched[matched < batch.size]
    level_indices = matched[matched >= batch.size] - batch.size

    candidates = concat_suffixes([batch.take(batch_indices), level.take(level_indices)])
    order = _argsort_rows(candidates.context[:, lengths.reach :])
    duplicate_mask = np.empty(candidates.size, np.uint64)
    duplicate_mask[order] = _find_repeated_windows(candidates.take(order), lengths)
    batch.lose(batch_indices, duplicate_mask[: len(batch_indices)])
    level.lose(level_indices, duplicate_mask[len(batch_indices) :])


def _compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each sorted row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _compute_longest_matches(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each sorted row shares with any other row."""
    lcp = _compute_lcp_array(rows)
    return np.maximum(lcp, np.roll(lcp, -1))


def _find_repeated_windows(suffix_array: Suffixes, lengths: WindowConfig) -> np.ndarray:
    """Return a mask per suffix of the windows that also occur in a document with a lower ID.

    Two suffixes share a window if they match far enough in both directions. A forward match means they lie in the same
    LCP interval of the array. A backward match means the same for their contexts read backwards from the anchor's end.
    """
    forward_bytes = suffix_array.context[:, lengths.reach :]
    match_lengths = _compute_longest_matches(forward_bytes)
    indices = np.flatnonzero(match_lengths >= lengths.anchor)
    backward_bytes = suffix_array.context.take(indices, axis=0)[
        :, lengths.window - 1 :: -1
    ].copy()
    order = _argsort_rows(backward_bytes)
    indices = indices[order]
    backward_bytes = backward_bytes.take(order, axis=0)
    is_candidate = (
        match_lengths[indices]
        + _compute_longest_matches(backward_bytes)
        - lengths.anchor
        >= lengths.window
    )
    indices = indices[is_candidate]
    backward_lcp = _compute_lcp_array(backward_bytes[is_candidate])
    backward_rank = np.argsort(indices)
    indices = indices[backward_rank]
    forward_lcp = _compute_lcp_array(forward_bytes[indices])
    held = suffix_array.held[indices]
    doc_id = suffix_array.doc_id[indices]

    duplicate_mask = np.zeros(suffix_array.size, np.uint64)
    for offset in range(lengths.reach + 1):
        bit = _ONE << np.uint64(offset)
        candidates = np.flatnonzero(held & bit != 0)
        forward_interval = np.cumsum(forward_lcp < lengths.window - offset)[candidates]
        backward_interval = np.cumsum(backward_lcp < lengths.anchor + offset)[
            backward_rank[candidates]
        ]
        window_key = forward_interval * (len(indices) + 1) + backward_interval
        order = np.argsort(window_key, kind="stable")
        candidates = candidates[order]
        min_doc_id = reduce_over_runs(
            np.minimum, doc_id[candidates], find_run_starts(window_key[order])
        )
        duplicate_mask[indices[candidates[doc_id[candidates] > min_doc_id]]] |= bit
    return duplicate_mask


class Spans(NamedTuple):
    """Byte ranges of documents, with exclusive ends. They may overlap."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _pop_duplicate_spans(suffix_array: Suffixes, lengths: WindowConfig) -> Spans:
    """Clear the ``lost`` windows and return them as spans. A suffix's windows share its anchor, so form one span."""
    indices = np.flatnonzero(suffix_array.lost)
    duplicate_mask = suffix_array.lost[indices]
    position = suffix_array.position[indices]
    suffix_array.lost[indices] = 0
    highest_bit, lowest_bit = (
        np.frexp(bits.astype(float))[1] - 1
        for bits in (duplicate_mask, duplicate_mask & (~duplicate_mask + _ONE))
    )
    return Spans(
        suffix_array.doc_id[indices],
        position - highest_bit,
        position - lowest_bit + lengths.window + suffix_array.stretch[indices],
    )


class TieredSuffixArrays:
    """Suffix arrays merged in tiers like a binary counter: the level of rank ``r`` holds ``2 ** r`` batches.

    A batch is thus scanned against a logarithmic number of levels, and each suffix is merged a logarithmic number of
    times (Bentley and Saxe, "Decomposable searching problems", 1980). Batches may arrive in any document order.
    Suffixes with no ``held`` window are dropped, so duplicates use no space regardless of their number.
    """

    def __init__(self, lengths: WindowConfig) -> None:
        self.lengths = lengths
        self.levels: dict[int, Suffixes] = {}
        self.changed_ranks: set[int] = set()

    def add(self, suffixes: Suffixes) -> Spans:
        """Index a batch and return the newly found duplicate spans, in this batch or in earlier ones."""
        batch = build_suffix_array(suffixes, self.lengths)
        for level in self.levels.values():
            merge_scan(batch, level, self.lengths)
        duplicate_spans = [
            _pop_duplicate_spans(suffix_array, self.lengths)
            for suffix_array in (batch, *self.levels.values())
        ]

        rank = 0
        merged = batch.take(np.flatnonzero(batch.held))
        while rank in self.levels:
            merged = concat_suffixes([self.levels.pop(rank), merged])
            merged = _sort_suffixes(merged, self.lengths)
            rank += 1
        self.levels[rank] = merged
        self.changed_ranks.update(range(rank + 1))
        return Spans(*map(np.concatenate, zip(*duplicate_spans)))
