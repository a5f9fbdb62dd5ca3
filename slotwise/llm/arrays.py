"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end and not copied, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of contiguous bytes whose element ``i`` is the little-endian number in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_arrays(parts: Iterable[np.ndarray]) -> np.ndarray:
    """A quick 64-bit hash of equally long uint64 arrays, element by element. It may route work but proves nothing."""
    state = np.uint64(1)
    for part in parts:
        state = part + state
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first element of every run of equal neighbours."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def reduce_over_runs(
    reduce: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For every element, the reduction of the run that it lies in."""
    return np.repeat(
        reduce.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, converted one at a time so that large values are not all held twice."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def iter_slices(texts: pa.Array, size_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about the given size from texts without nulls. No text is cut."""
    starts = find_run_starts(get_bytes_and_offsets(texts)[1][:-1] // size_bytes)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task, and would keep its peak while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
