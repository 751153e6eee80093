"""Partial task results and their tree aggregation by key over successive shuffles.

A partial holds a few arrays, such as the member sums of a model's clusters. It is serialized as a
single binary value, because Spark would transfer the elements of an array column one by one.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from strandwise.execution import BATCH_BYTES, batch_by_size
from strandwise.functions.sparse import NO_ROWS, SparseRows

PARTIAL_SCHEMA = (
    StructType()
    .add("key", StringType())
    .add("part", IntegerType())
    .add("payload", BinaryType())
)
FAN_IN = 64
_MERGED_BYTES = 1 << 26


@dataclass(frozen=True, eq=False)
class Partial:
    """A partial aggregate: dense ``stats`` and, optionally, one sparse row per stats row."""

    stats: np.ndarray
    rows: SparseRows = NO_ROWS

    def pack(self) -> bytes:
        """Serialize losslessly. Counts and indices usually downcast to one or two bytes each."""
        arrays = map(_downcast, self.rows.arrays)
        return pickle.dumps((self.stats, self.rows.keys, *arrays), protocol=5)

    @classmethod
    def unpack(cls, payload: bytes | pa.Buffer) -> Self:
        stats, keys, *arrays = pickle.loads(payload)
        arrays = map(np.asarray, arrays, (np.int64, np.int32, np.float64))
        return cls(stats, SparseRows(*arrays, keys))

    def in_slices(self, num_slices: int) -> list[Self]:
        """Split into at most ``num_slices`` partials, each with a contiguous range of rows."""
        if num_slices == 1:
            return [self]
        spans = np.array_split(
            np.arange(len(self.stats)), min(num_slices, len(self.stats))
        )
        rows = (self.rows.take(span) if len(self.rows) else NO_ROWS for span in spans)
        return list(map(type(self), (self.stats[span] for span in spans), rows))

    @classmethod
    def from_slices(cls, slices: Sequence[Self]) -> Self:
        """Reassemble a partial that was split by :meth:`in_slices`."""
        if len(slices) == 1:
            return slices[0]
        stats = np.concatenate([partial.stats for partial in slices])
        return cls(stats, SparseRows.stack([partial.rows for partial in slices]))


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Downcast to uint8 or uint16 if all values are non-negative integers that fit."""
    if not len(numbers) or numbers[0] % 1 or numbers.min() < 0:
        return numbers
    if not (max_value := numbers.max()) < 1 << 16:
        return numbers
    downcast = numbers.astype(np.min_scalar_type(int(max_value)))
    return downcast if np.array_equal(downcast, numbers) else numbers


MergeFunction = Callable[[Sequence[Partial]], Partial]


def add_partials(partials: Sequence[Partial]) -> Partial:
    """Sum partials of the same shape element-wise."""
    if len(partials) == 1:
        return partials[0]
    stats = sum(partial.stats for partial in partials)
    return Partial(stats, SparseRows.add([partial.rows for partial in partials]))


def assemble_partials(rows: Iterable[tuple]) -> dict[int, Partial]:
    """Reassemble partials from rows of merged slices keyed by ``partial_id/slice_index``."""
    slices_by_id = defaultdict(dict)
    for key, _, payload in rows:
        partial_id, slice_index = map(int, key.split("/"))
        slices_by_id[partial_id][slice_index] = Partial.unpack(payload)
    return {
        n: Partial.from_slices([slices[i] for i in sorted(slices)])
        for n, slices in slices_by_id.items()
    }


def collect_partials(totals: DataFrame) -> dict[int, Partial]:
    """Collect merged slices to the driver and reassemble them with :func:`assemble_partials`."""
    return assemble_partials(iter_payload_rows(totals.toArrow()))


def map_payloads(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Map each partition as an iterator of tuples. Intended for DataFrames with few, large rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_payload_rows(batch))
        return iter_payload_batches(transform(rows), schema)

    return df.mapInArrow(map_partition, schema)


def iter_payload_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Yield size-limited Arrow batches from rows whose last value is a binary payload."""
    arrow_schema = to_arrow_schema(schema)
    for batch in batch_by_size(rows, lambda row: len(row[-1]), BATCH_BYTES):
        yield pa.record_batch(
            [list(column) for column in zip(*batch, strict=True)], arrow_schema
        )


def iter_payload_rows(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow table, with binary values as zero-copy views."""
    columns = [
        (
            [value.as_buffer() for value in column]
            if column.type in (pa.binary(), pa.large_binary())
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return zip(*columns, strict=True)


def merge_by_key(
    partials: DataFrame,
    merge: MergeFunction,
    parts: int,
    tasks: int,
    then: Callable = iter,
) -> DataFrame:
    """Tree-aggregate to one partial per key. All ``part`` numbers must be below ``parts``.

    No task merges more than ``FAN_IN`` parts of a key. Parts are merged in order, so floating-point
    sums are deterministic. ``then`` is applied to the iterator of merged rows within the last step,
    because a separate step would need a second Python worker per task.
    """

    def merge_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, part), group in groupby(rows, lambda row: (row[0], row[1] // FAN_IN)):
            buffer, buffered_bytes = [], 0
            for _, _, payload in group:
                buffer.append(Partial.unpack(payload))
                buffered_bytes += len(payload)
                if buffered_bytes > _MERGED_BYTES:
                    buffer, buffered_bytes = [merge(buffer)], 0
            yield key, part, merge(buffer).pack()

    while True:
        repartitioned = partials.repartition(tasks, "key", expr(f"part div {FAN_IN}"))
        ordered = repartitioned.sortWithinPartitions("key", "part")
        parts = math.ceil(parts / FAN_IN)
        if parts <= 1:
            return map_payloads(
                ordered, lambda rows: then(merge_groups(rows)), PARTIAL_SCHEMA
            )
        partials = map_payloads(ordered, merge_groups, PARTIAL_SCHEMA)
