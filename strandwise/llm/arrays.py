"""Array helpers for tasks. Rows of uneven length are one flat array plus their offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start onward, as many as its length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each element that differs from the one before it in any column, and the first."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    return fresh


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal elements."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of rows with at most ``limit`` elements in all; a longer row comes alone."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, stop)
        first = stop


def cumulative_row_bytes(texts: pa.Array) -> np.ndarray:
    """The running total of the rows' bytes, with an allowance for each row."""
    return lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of rows small enough that arrays with an element per byte stay small."""
    yield from bounded_slices(cumulative_row_bytes(texts), limit)
    # Workers live on from job to job, and Arrow would keep the most that any of them needed.
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, each followed by ``end``, and their offsets. Null is empty."""
    rows = texts.cast(pa.large_binary()).fill_null(b"")
    if end:
        nothing, separator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", end)
        )
        rows = pc.binary_join_element_wise(rows, nothing, separator)
    _, bounds, data = rows.buffers()
    offsets = np.frombuffer(bounds, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the raw bytes of the rows of ``values``."""
    bounds = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column with the rows of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column and their offsets. Null is empty."""
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    return rows.flatten().to_numpy(), lengths_to_offsets(lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def overlapping_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view with one item at every byte of ``data``. Items overlap, and end in zeros."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty slice of bytes, read eight at a time."""
    limbs = overlapping_view(data, "<u8")
    lengths = ends - starts
    first = limbs[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first + lengths.view(np.uint64) * MIX_MULTIPLIERS[0])
    longer = np.flatnonzero(lengths > 8)
    if longer.size:
        counts = (lengths[longer] - 1) >> 3
        place = concat_ranges(1, counts)
        at = np.repeat(starts[longer], counts) + 8 * place
        rest = (
            limbs[at]
            & LOW_BYTE_MASKS[np.minimum(np.repeat(ends[longer], counts) - at, 8)]
        )
        rest = mix64(rest + place.view(np.uint64) * GOLDEN_GAMMA)
        hashes[longer] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes


class Words(NamedTuple):
    """The words of some texts: ``offsets`` counts words, the other positions count bytes."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def word_bounds(data: np.ndarray) -> np.ndarray:
    """Starts and ends, in turn, of the runs without ASCII white space. ``data`` ends in some."""
    return np.flatnonzero(np.diff((data != 32) & (data - 9 > 4), prepend=False))


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space and hash the words."""
    data, offsets = flatten_bytes(texts, b" ")
    bounds = word_bounds(data)
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    hashes = hash_slices(data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, offsets)


def ngram_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """A hash of every run of ``length`` elements, given those of all runs of ``covered``."""
    while covered < length:
        step = min(covered, length - covered)
        longer = hashes[:-step] * GOLDEN_GAMMA
        longer ^= longer >> 32
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    return hashes


def sliding_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` hashes, where the first with the least upper half lies."""
    least = hashes & ~LOW_BYTE_MASKS[4]
    least |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return least.astype(np.uint32)
