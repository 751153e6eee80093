"""NumPy-backed shingle counts that tasks can merge and serialize as a single binary value."""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandwise.functions.sparse import cache_sized_slices, splitmix64

_NUM_CODE_POINTS = 0x110000
# The lowest code points that require two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True, eq=False)
class ShingleCounter:
    """Shingle counts in code point order: shingle ``points[:, i]`` occurs ``counts[i]`` times."""

    points: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> Self:
        """Count the ``n``-character shingles in ``texts``."""
        texts = texts.fill_null("")
        row_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
        )
        points, end_row_ids = _downcast(code_points(texts)), row_ids[n - 1 :]
        same_row = row_ids[: len(end_row_ids)] == end_row_ids
        points = np.stack(
            [points[i : i + len(end_row_ids)][same_row] for i in range(n)]
        )
        return cls.add([cls(points, np.ones(points.shape[1], np.uint8))])

    @classmethod
    def add(cls, parts: Sequence[Self]) -> Self:
        """Merge partial counters, summing the counts for each distinct shingle."""
        points = np.hstack([part.points for part in parts])
        order = np.lexsort([_sort_keys(row) for row in points[::-1]])
        points, is_first = points.take(order, axis=1), np.ones(len(order), bool)
        is_first[1:] = (points[:, 1:] != points[:, :-1]).any(axis=0)
        counts = np.concatenate([part.counts for part in parts])
        starts = np.flatnonzero(is_first)
        totals = np.add.reduceat(counts.take(order), starts, dtype=np.int64)
        return cls(points.take(starts, axis=1), _downcast(totals))

    def pack(self) -> bytes:
        return pickle.dumps((self.points, self.counts), protocol=5)

    @classmethod
    def unpack(cls, payload: bytes | pa.Buffer) -> Self:
        return cls(*pickle.loads(payload))

    def in_buckets(self, n_buckets: int) -> Iterator[tuple[int, Self]]:
        """Hash-partition the shingles deterministically and yield the non-empty buckets."""
        buckets = np.empty(len(self.counts), np.min_scalar_type(n_buckets))
        for chunk in cache_sized_slices(len(buckets), 4):
            hashes = np.uint64(0)
            for row in self.points[:, chunk]:
                hashes = hashes * (_NUM_CODE_POINTS + 1) + row
            buckets[chunk] = splitmix64(hashes) % n_buckets
        order = np.argsort(buckets, kind="stable")
        for bucket, indices in enumerate(
            np.split(order, np.cumsum(np.bincount(buckets)))
        ):
            if len(indices):
                yield bucket, self._take(indices)

    def leading(self, k: int) -> Self:
        """Return the ``k`` most frequent shingles, breaking ties by code point order."""
        return (
            self if len(self.counts) <= k else self._take(np.sort(self._ranking()[:k]))
        )

    def ranked(self) -> tuple[pa.Array, np.ndarray]:
        """Return shingle strings and counts, sorted by descending count and then by code point."""
        ranked = self._take(self._ranking())
        text = ranked.points.T.astype("<u4").tobytes().decode("utf-32-le")
        sizes = len(self.points) + sum(
            (ranked.points >= bound).sum(axis=0) for bound in _UTF8_LENGTH_THRESHOLDS
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        buffers = map(pa.py_buffer, (offsets, text.encode()))
        return pa.StringArray.from_buffers(len(sizes), *buffers), ranked.counts.astype(
            np.int64
        )

    def _ranking(self) -> np.ndarray:
        return np.argsort(self.counts.max(initial=0) - self.counts, kind="stable")

    def _take(self, indices: np.ndarray) -> Self:
        return type(self)(self.points.take(indices, axis=1), self.counts.take(indices))


def code_points(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the concatenated code points of ``texts``, which must not contain nulls."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(raw).decode().encode("utf-32-le"), np.uint32)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _sort_keys(points: np.ndarray) -> np.ndarray:
    """Return order-preserving keys that usually fit one byte, which NumPy sorts in linear time."""
    if points.itemsize == 1:
        return points
    return _downcast(np.cumsum(np.bincount(points) > 0)).take(points)
