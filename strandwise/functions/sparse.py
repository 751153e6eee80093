"""NumPy-backed vector batches in compressed sparse row (CSR) format, for task-side matrix math."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.pandas.types import to_arrow_type

from strandwise.functions.vectors import SPARSE

ARROW_VECTOR = to_arrow_type(VectorUDT())
CELL_BYTES = 12
CELLS_AT_ONCE = 1 << 18
# Twice the worst-case float32 error from rounding the operands and summing one segment.
ROUGH_ERROR = 4e-6

_SEGMENT = 32
_ROWS_AT_ONCE = 32
_CACHED_VALUES = 1 << 15
_TABLE_CELLS = 1 << 23
_LEAST_ROUGH_CELLS = 1 << 16
_ROUGH_RANGE = 1e15


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A batch of vectors in CSR format.

    Row ``r`` has ``values[a:b]`` at ``indices[a:b]``, where ``a, b = offsets[r : r + 2]``.
    Rows that represent entries carry the entry hashes in ``keys`` to distinguish equal vectors.
    """

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    keys: np.ndarray | None = None

    @classmethod
    def from_arrow(
        cls, vectors: pa.Array | pa.ChunkedArray, keys: pa.Array | None = None
    ) -> Self:
        """Build a batch from well-formed sparse or dense vectors, dropping explicit zeros."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        is_sparse = pc.equal(vectors.field("type"), SPARSE)
        lengths = vectors.field("values").value_lengths().to_numpy()
        values = vectors.field("values").flatten().to_numpy()
        indices = vectors.field("indices").filter(is_sparse).flatten().to_numpy()
        offsets = _offsets(lengths)
        if len(indices) < len(values):
            positions = np.arange(len(values)) - np.repeat(offsets[:-1], lengths)
            positions[np.repeat(is_sparse.to_numpy(zero_copy_only=False), lengths)] = (
                indices
            )
            indices = positions.astype(np.int32)
        nonzero = np.flatnonzero(values != 0)
        keys = None if keys is None else keys.to_numpy()
        return cls(
            np.searchsorted(nonzero, offsets), indices[nonzero], values[nonzero], keys
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray, columns: np.ndarray | None = None) -> Self:
        """Convert a dense matrix to CSR. ``columns`` optionally gives each column's index."""
        columns = (
            np.arange(matrix.shape[1], dtype=np.int32) if columns is None else columns
        )
        nonzero = np.flatnonzero(matrix != 0)
        row_starts = np.arange(len(matrix) + 1) * len(columns)
        offsets = np.searchsorted(nonzero, row_starts)
        values = matrix.take(nonzero)
        nonzero -= np.repeat(row_starts[:-1], np.diff(offsets))
        return cls(offsets, columns.take(nonzero), values)

    @classmethod
    def stack(cls, batches: Sequence[Self]) -> Self:
        """Stack ``batches`` vertically, preserving row order."""
        has_keys = all(batch.keys is not None for batch in batches)
        return cls(
            _offsets(np.concatenate([batch.lengths for batch in batches])),
            np.concatenate([batch.indices for batch in batches]),
            np.concatenate([batch.values for batch in batches]),
            np.concatenate([batch.keys for batch in batches]) if has_keys else None,
        )

    @classmethod
    def add(cls, batches: Sequence[Self]) -> Self:
        """Return the element-wise sum of ``batches``, which must have the same row count."""
        sums = []
        for row in range(len(batches[0])):
            row_arrays = zip(*(batch.row(row) for batch in batches), strict=True)
            total = np.bincount(*map(np.concatenate, row_arrays)).astype(
                float, copy=False
            )
            cols = np.flatnonzero(total != 0)
            sums.append(
                cls(np.array([0, len(cols)]), cols.astype(np.int32), total.take(cols))
            )
        return cls.stack(sums) if sums else batches[0]

    def to_arrow(self, width: int) -> pa.StructArray:
        """Convert the rows to an Arrow array of sparse MLlib vectors."""
        offsets = pa.array(self.offsets, pa.int32())
        fields = [
            pa.array(np.full(len(self), SPARSE, np.int8)),
            pa.array(np.full(len(self), width, np.int32)),
            pa.ListArray.from_arrays(
                offsets, self.indices, ARROW_VECTOR["indices"].type
            ),
            pa.ListArray.from_arrays(offsets, self.values, ARROW_VECTOR["values"].type),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(ARROW_VECTOR))

    def to_dense(self, width: int) -> np.ndarray:
        """Convert the rows to a dense matrix."""
        matrix = np.zeros((len(self), width))
        matrix[self.per_cell(np.arange(len(self))), self.indices] = self.values
        return matrix

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __reduce__(self):
        return type(self), (*self.arrays, self.keys)

    @property
    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.offsets, self.indices, self.values

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def extent(self) -> int:
        """The highest stored column index plus one."""
        return int(self.indices.max(initial=-1)) + 1

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return self.per_row(self.values * self.values)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each row, with 1 for zero rows to avoid division by zero."""
        return np.sqrt(np.where(self.squares > 0, self.squares, 1))

    @cached_property
    def unit(self) -> Self:
        """The L2-normalized rows. Zero rows are unchanged."""
        return self.divided(self.norms)

    @cached_property
    def products(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The column means, pairwise products of centered columns and max magnitude per pair.

        Intended for low-dimensional vectors. The products have one row per upper-triangular
        column pair, with a constant 1 prepended as the first column.
        """
        columns = self.to_dense(self.extent).T
        mean = columns.mean(axis=1)
        factors = np.ones((self.extent + 1, len(self)))
        factors[1:] = columns - mean[:, None]
        terms = np.vstack([factor * factors[i:] for i, factor in enumerate(factors)])
        return mean, terms, np.maximum(terms.max(axis=1), -terms.min(axis=1))

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of one row."""
        row_slice = slice(*self.offsets[index : index + 2])
        return self.indices[row_slice], self.values[row_slice]

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Expand one value per row to one value per stored element."""
        return np.repeat(row_values, self.lengths)

    def per_row(self, elements: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce an array aligned with ``values`` by row, returning 0 for empty rows."""
        result = np.zeros(len(self), elements.dtype)
        nonempty = self.lengths > 0
        result[nonempty] = ufunc.reduceat(elements, self.offsets[:-1][nonempty])
        return result

    def divided(self, divisors: np.ndarray) -> Self:
        """Divide each row by its divisor, leaving rows with a zero divisor unchanged."""
        divisors = np.where(divisors == 0, 1.0, divisors)
        return replace(self, values=self.values / self.per_cell(divisors))

    def take(self, rows: Sequence[int] | np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        rows = np.asarray(rows, np.intp)
        lengths = self.lengths[rows]
        offsets = _offsets(lengths)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        )
        keys = None if self.keys is None else self.keys[rows]
        return type(self)(
            offsets, self.indices.take(positions), self.values.take(positions), keys
        )

    def sum_by(
        self, labels: np.ndarray, n_labels: int, divisors: np.ndarray | None = None
    ) -> Self:
        """Sum rows by label in ``range(n_labels)``, first dividing by ``divisors`` if given."""
        columns = self._columns
        if n_labels > 1 and n_labels * len(columns) > _TABLE_CELLS:
            rows = self if divisors is None else self.divided(divisors)
            mid = n_labels // 2
            low = np.flatnonzero(labels < mid)
            high = np.flatnonzero(labels >= mid)
            first = rows.take(low).sum_by(labels[low], mid)
            return self.stack(
                [first, rows.take(high).sum_by(labels[high] - mid, n_labels - mid)]
            )
        starts, slots, values = self._segments
        row_ids = np.repeat(np.arange(len(self)), np.diff(starts))
        order = np.argsort(labels[row_ids], kind="stable")
        ends = np.searchsorted(labels[row_ids[order]], np.arange(1, n_labels))
        sums = []
        for group in np.split(order, ends):
            total = np.zeros(len(columns) + 1)
            for chunk in map(
                group.__getitem__, cache_sized_slices(len(group), _SEGMENT)
            ):
                chunk_values = values.take(chunk, axis=0)
                if divisors is not None:
                    chunk_values /= divisors[row_ids[chunk], None]
                np.add.at(
                    total, slots.take(chunk, axis=0).ravel(), chunk_values.ravel()
                )
            nonzero = np.flatnonzero(total[:-1] != 0)
            sums.append((columns.take(nonzero), total.take(nonzero)))
        offsets = _offsets([len(indices) for indices, _ in sums])
        return type(self)(offsets, *map(np.concatenate, zip(*sums, strict=True)))

    def dots(self, other: Self) -> np.ndarray:
        """Compute the dot product of every row with every row of ``other``."""
        products = np.empty((len(self), len(other)))
        for start in range(0, len(other), _ROWS_AT_ONCE):
            chunk = range(start, min(start + _ROWS_AT_ONCE, len(other)))
            table = np.zeros((len(self._columns) + 1, len(chunk)))
            for column, (indices, values) in zip(
                table.T, map(other.row, chunk), strict=True
            ):
                column[self._slot_of.take(indices, mode="clip")] = values
            products[:, chunk] = self._times_table(table)
        return products

    def paired_dots(self, other: Self) -> np.ndarray:
        """Compute the dot product of each row with the corresponding row of ``other``."""
        products = np.empty(len(self))
        for i in range(len(self)):
            dense_row, (indices, values) = np.zeros(other.extent + 1), self.row(i)
            dense_row.put(*other.row(i))
            products[i] = (dense_row.take(indices, mode="clip") * values).sum()
        return products

    def suits_rough_cosines(self, other: Self) -> bool:
        """Check that this batch is large enough to densify ``other`` and both are float32-safe."""
        if len(self.values) < max(_LEAST_ROUGH_CELLS, 2 * other.extent):
            return False
        norms = np.concatenate([self.norms, other.norms])
        in_range = 1 / _ROUGH_RANGE < norms.min() and norms.max() < _ROUGH_RANGE
        return in_range and len(other) * other.extent <= 2 * _TABLE_CELLS

    def rough_cosines(self, other: Self) -> np.ndarray:
        """Approximate all pairwise cosine similarities with ``other`` to within ``ROUGH_ERROR``."""
        (starts, indices, values), table = self._padded, other._rough_directions
        products = np.empty((len(indices), 1, table.shape[1]), np.float32)
        for chunk in cache_sized_slices(len(indices), _SEGMENT * table.shape[1] // 2):
            factors = table.take(indices[chunk], axis=0, mode="clip")
            np.matmul(
                values[chunk, None].astype(np.float32), factors, out=products[chunk]
            )
        sums = np.add.reduceat(products[:, 0, : len(other)].astype(float), starts[:-1])
        return sums / self.norms[:, None]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``self @ matrix`` for a dense matrix with one row per feature."""
        return self._times_table(matrix.take(self._columns, axis=0))

    def transposed_times(self, matrix: np.ndarray, width: int) -> np.ndarray:
        """Compute ``self.T @ matrix`` for a dense matrix with the same row count as this batch."""
        indices = self.indices.astype(np.intp)
        sums = [
            np.bincount(indices, self.values * self.per_cell(col), width)
            for col in matrix.T
        ]
        return np.array(sums).T

    @cached_property
    def _rough_directions(self) -> np.ndarray:
        """The normalized rows as float32 columns, padded to sizes that NumPy copies efficiently."""
        padded_width = min(1 << (len(self) - 1).bit_length(), -(-len(self) // 8) * 8)
        table = np.zeros((self.extent + 1, padded_width), np.float32)
        for i, (indices, values) in enumerate(map(self.row, range(len(self)))):
            table[:, i][indices] = values / self.norms[i]
        return table

    @cached_property
    def _columns(self) -> np.ndarray:
        """The column indices to process. Wide, sparse batches skip unused columns to save work."""
        if len(self.values) >= 4 * self.extent:
            return np.arange(self.extent, dtype=np.int32)
        is_used = np.zeros(self.extent, bool)
        is_used[self.indices] = True
        return np.flatnonzero(is_used).astype(np.int32)

    @cached_property
    def _slot_of(self) -> np.ndarray:
        """The slot in ``_columns`` for each column index. Skipped columns share a sentinel slot."""
        slots = np.full(self.extent + 1, len(self._columns), np.int32)
        slots[self._columns] = np.arange(len(self._columns))
        return slots

    @cached_property
    def _padded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows split into fixed-length, zero-padded segments for vectorized operations."""
        counts = np.maximum(1, -(-self.lengths // _SEGMENT))
        run_lengths = np.column_stack(
            [self.lengths, counts * _SEGMENT - self.lengths]
        ).ravel()
        mask = np.repeat(np.tile([True, False], len(self)), run_lengths).reshape(
            -1, _SEGMENT
        )
        indices = np.zeros(mask.shape, np.int32)
        values = np.zeros(mask.shape)
        indices[mask], values[mask] = self.indices, self.values
        return _offsets(counts), indices, values

    @cached_property
    def _segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The padded segments, with column indices remapped to slots in ``_columns``."""
        starts, indices, values = self._padded
        if len(self._columns) == self.extent:
            return self._padded
        return starts, self._slot_of.take(indices) * (indices > 0), values

    def _times_table(self, table: np.ndarray) -> np.ndarray:
        if not len(self.values):
            return np.zeros((len(self), table.shape[1]))
        starts, slots, values = self._segments
        products = np.empty((len(slots), 1, table.shape[1]))
        for chunk in cache_sized_slices(len(slots), _SEGMENT * table.shape[1]):
            np.matmul(
                values[chunk, None],
                table.take(slots[chunk], axis=0),
                out=products[chunk],
            )
        return np.add.reduceat(products[:, 0], starts[:-1])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size, excluding each slice's first row, is below ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)]):
        yield slice(start, stop)
    # Workers are reused across jobs, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def vector_runs(vectors: pa.Array, min_values: int = 0) -> Iterator[slice]:
    """Slice vectors into chunks of about ``CELLS_AT_ONCE`` values to limit task memory usage.

    ``min_values`` raises the chunk size to amortize costly setup, such as densifying centroids.
    """
    lengths = vectors.field("values").value_lengths().fill_null(0)
    return slices_by_size(lengths.to_numpy(), max(CELLS_AT_ONCE, min_values))


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash each 64-bit integer with the SplitMix64 mixing function."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def cache_sized_slices(n_items: int, values_per_item: int) -> Iterator[slice]:
    """Split ``n_items`` items into slices small enough to fit in the CPU cache."""
    step = max(1, _CACHED_VALUES // values_per_item)
    return (slice(start, start + step) for start in range(0, n_items, step))


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


NO_ROWS = SparseRows.from_dense(np.empty((0, 0)))
