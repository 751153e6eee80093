"""Feature sets cached as blocks of vectors for iterative model fitting.

One pass over the blocks handles as many models as fit the broadcast budget: each task aggregates
its blocks for each model, and Spark merges the partial sums. The sums of a large model are sliced
by cluster, and the slices are transferred and merged separately.
"""

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructType

from strandwise.errors import DimensionError
from strandwise.execution import (
    RELEASE_SHUFFLES,
    TRAFFIC,
    PackageBroadcast,
    broadcast_budget,
    total_cores,
    default_settings,
    batch_by_size,
    materialize,
    limit_arrow_batch_size,
)
from strandwise.functions.sparse import CELL_BYTES, SparseRows, vector_runs
from strandwise.functions.vectors import vector_fields, vector_width
from strandwise.operators.partials import (
    FAN_IN,
    PARTIAL_SCHEMA,
    MergeFunction,
    Partial,
    add_partials,
    map_payloads,
    merge_by_key,
    assemble_partials,
    iter_payload_batches,
    iter_payload_rows,
)

ONLY_SET = "features"
BLOCK_CELLS = 1 << 21
MIN_TASK_CELLS = 1 << 13
MAX_TASK_CELLS = 1 << 24
SLICE_BYTES = 32 << 20
UNMERGED_BYTES = 16 << 20

_BLOCK_SCHEMA = (
    StructType()
    .add("in_file", StringType())
    .add("vectors", LongType())
    .add("cells", LongType())
    .add("squares", DoubleType())
    .add("payload", BinaryType())
)


@dataclass(frozen=True)
class SetSummary:
    """Statistics for a feature set, including its non-zero count (``cells``) and mean squared norm."""

    width: int
    vectors: int
    cells: int
    mean_square: float
    partitions: int

    def bytes_of_sums(self, num_clusters: int) -> int:
        """Return the maximum size in bytes of the vector sums of ``num_clusters`` disjoint clusters."""
        return min(num_clusters * self.width, self.cells) * CELL_BYTES


@dataclass(frozen=True)
class ModelRequest:
    """A model to run on one feature set. The model and its result each take at most ``size`` bytes."""

    in_file: str
    model: Any
    size: int


def as_single_feature_set(vectors: DataFrame) -> DataFrame:
    """Treat all rows as one feature set, named ``ONLY_SET``."""
    return vectors.withColumn("in_file", lit(ONLY_SET))


class VectorBlocks:
    """Cached vector blocks for a few feature sets. As a context manager, unpersists them on exit.

    Blocks keep their lineage, so Spark can recompute them after executor loss. ``seeders`` holds
    the samples drawn from the feature sets before fitting.
    """

    def __init__(
        self,
        blocks: DataFrame,
        widths: Mapping[str, int],
        broadcasts: Iterable[PackageBroadcast] = (),
    ):
        self.spark = blocks.sparkSession
        self._needs = list(broadcasts)
        self._cache = blocks.persist()
        self._blocks = blocks.select("in_file", "payload")
        self._budget = broadcast_budget(self.spark)
        partition_stats = blocks.groupBy(
            "in_file", spark_partition_id().alias("part")
        ).sum("vectors", "cells", "squares")
        try:
            stats_rows = sorted(partition_stats.collect())
        except BaseException:
            self._cache.unpersist()
            raise
        self._partitions = 1 + max((row.part for row in stats_rows), default=0)
        self._homes: dict[str, list[int]] = {}
        self.seeders: dict[Hashable, Any] = {}
        self.sets: dict[str, SetSummary] = {}
        for in_file, set_rows in groupby(stats_rows, lambda row: row.in_file):
            _, partition_ids, *stats = zip(*set_rows, strict=True)
            count, nnz, sum_squares = map(sum, stats)
            summary = SetSummary(
                widths[in_file], count, nnz, sum_squares / count, len(partition_ids)
            )
            self.sets[in_file], self._homes[in_file] = summary, list(partition_ids)

    @classmethod
    def of(cls, vectors: DataFrame, tasks: int | None = None) -> Self:
        """Cache well-formed vectors with the columns ``in_file``, ``entry`` and ``features``.

        There is one partition per ``MAX_TASK_CELLS`` values, and small sets are spread over about
        ``tasks`` partitions, by default one per core. Rows are hash-partitioned by entry and then
        sorted, so fits don't depend on the order or partitioning of the input.
        """
        vector = vector_fields(vectors)
        width = vector_width(vector)
        set_stats = vectors.groupBy("in_file").agg(
            F.sum(F.size(vector["values"]) + 1), F.min(width), F.max(width)
        )
        cells, widths = {}, {}
        for in_file, num_cells, min_width, max_width in sorted(set_stats.collect()):
            if min_width != max_width:
                raise DimensionError(
                    f"{in_file} mixes widths from {min_width} to {max_width}"
                )
            cells[in_file], widths[in_file] = num_cells, max_width

        mean_task_cells = sum(cells.values()) / (
            tasks or total_cores(vectors.sparkSession)
        )
        task_cells = min(max(mean_task_cells, MIN_TASK_CELLS), MAX_TASK_CELLS)
        # Each task densifies centres to the full width, which is not worthwhile for fewer values.
        partition_counts = [
            max(1, round(cells[name] / max(task_cells, widths[name]))) for name in cells
        ]
        partition_id = when(lit(False), 0)
        for in_file, count, end in zip(
            cells, partition_counts, accumulate(partition_counts), strict=True
        ):
            bucket = pmod(F.hash("entry"), lit(count))
            partition_id = partition_id.when(
                col("in_file") == in_file, bucket + (end - count)
            )
        partitioned = (
            vectors.select("in_file", "entry", vector.alias("features"))
            .repartitionById(max(1, sum(partition_counts)), partition_id)
            .sortWithinPartitions("entry", F.hash("features"))
        )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return iter_payload_batches(
                _coalesce_into_blocks(_split_by_set(batches), widths), _BLOCK_SCHEMA
            )

        # Make the plan unique: identical plans share a cache, so one fit could unpersist another's.
        keyed = partitioned.withColumns(
            {"entry": xxhash64("entry"), "fit": lit(uuid.uuid4().hex)}
        )
        with limit_arrow_batch_size(vectors.sparkSession):
            return cls(keyed.mapInArrow(pack, _BLOCK_SCHEMA), widths)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cache.unpersist()
        for broadcast in self._needs:
            broadcast.release()

    def aggregate[K: Hashable](
        self,
        map_fn: Callable[[SparseRows, Any], Partial],
        requests: Mapping[K, ModelRequest],
        merge: MergeFunction = add_partials,
        finalize: Callable[[Partial, Any], Partial] | None = None,
    ) -> dict[K, Partial]:
        """For each request, merge ``map_fn(block, model)`` over all blocks of its feature set.

        ``finalize(merged, model)`` then also runs on the executors. This takes one pass if all
        requests fit the broadcast budget, and several otherwise. Each pass cleans up its shuffle files.
        """
        results = {}
        for keys in batch_by_size(
            requests, lambda key: requests[key].size, self._budget
        ):
            batch = [requests[key] for key in keys]
            with (
                TRAFFIC.moving(
                    self.spark,
                    self._unmerged_bytes(batch) or _total_request_bytes(batch),
                ),
                default_settings(self.spark, {RELEASE_SHUFFLES: "true"}),
                limit_arrow_batch_size(self.spark),
            ):
                results.update(
                    zip(keys, self._pass(map_fn, batch, merge, finalize), strict=True)
                )
        return results

    def aggregate_on_executors(
        self,
        in_file: str,
        partition_fn: Callable[
            [Iterator[tuple], dict[int, Partial]], Iterable[tuple[int, Partial]]
        ],
        sizes: Sequence[int],
        state: DataFrame | None = None,
        update_fn: Callable[[Iterator[tuple]], Iterable[tuple]] | None = None,
    ) -> DataFrame:
        """Aggregate one feature set without collecting its input or totals to the driver.

        ``partition_fn(blocks, totals)`` yields a task's indexed partials, of at most ``sizes`` bytes.
        ``totals`` comes from ``state``, the output of an earlier pass, which is co-located with the
        blocks by a shuffle. If set, ``update_fn`` maps the previous and new total rows to the result.
        """
        num_parts = self.sets[in_file].partitions
        num_slices = [size // SLICE_BYTES + 1 for size in sizes]

        def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            totals = {}
            for is_block, group in groupby(rows, lambda row: row[0] is None):
                if not is_block:
                    totals = assemble_partials(group)
                    continue
                for idx, total in partition_fn(
                    ((in_file, row[-1]) for row in group), totals
                ):
                    for slice_idx, partial in enumerate(
                        total.in_slices(num_slices[idx])
                    ):
                        yield f"{idx}/{slice_idx}", TaskContext.get().partitionId(), partial.pack()

        with (
            default_settings(self.spark, {RELEASE_SHUFFLES: "true"}),
            limit_arrow_batch_size(self.spark),
        ):
            partition_idx = (
                array_position(lit(self._homes[in_file]), spark_partition_id()) - 1
            )
            rows = self._blocks_of([in_file]).select(
                lit(None).cast("string").alias("key"),
                partition_idx.cast("int").alias("part"),
                "payload",
            )
            if state is not None:
                replicated = state.withColumn(
                    "part", explode(sequence(lit(0), lit(num_parts - 1)))
                )
                rows = rows.withColumn("turn", monotonically_increasing_id())
                rows = rows.union(replicated.withColumn("turn", lit(-1)))
                rows = (
                    rows.repartitionById(num_parts, "part")
                    .sortWithinPartitions("turn")
                    .drop("turn")
                )
            partials = map_payloads(rows, aggregate_partition, PARTIAL_SCHEMA)
            if num_parts > 1:
                num_tasks = sum(num_slices) * math.ceil(num_parts / FAN_IN)
                partials = merge_by_key(
                    partials, add_partials, self._partitions, num_tasks
                )
            if update_fn:
                combined = partials if state is None else partials.union(state)
                partials = map_payloads(
                    combined.repartition(1), update_fn, PARTIAL_SCHEMA
                )
            return materialize(partials)

    def _unmerged_bytes(self, requests: Sequence[ModelRequest]) -> int | None:
        """Return the total size of all partials, or None if too many or too large to skip the shuffle."""
        partition_counts = [
            self.sets[request.in_file].partitions for request in requests
        ]
        size = sum(
            count * request.size
            for count, request in zip(partition_counts, requests, strict=True)
        )
        return (
            size
            if max(partition_counts) <= FAN_IN
            and size <= min(self._budget, SLICE_BYTES)
            else None
        )

    def _pass(
        self,
        map_fn: Callable,
        requests: Sequence[ModelRequest],
        merge: MergeFunction,
        finalize: Callable | None,
    ) -> list[Partial]:
        broadcasts = self._share(requests)
        in_files = [request.in_file for request in requests]
        num_slices = [
            1 if finalize else request.size // SLICE_BYTES + 1 for request in requests
        ]

        def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            load_models = cache(lambda in_file: broadcasts[in_file].load())
            for request_idx, total in aggregate_blocks(
                rows, load_models, map_fn, merge
            ):
                for slice_idx, partial in enumerate(
                    total.in_slices(num_slices[request_idx])
                ):
                    yield f"{request_idx}/{slice_idx}", TaskContext.get().partitionId(), partial.pack()

        def finalize_totals(totals: Iterator[tuple]) -> Iterator[tuple]:
            for key, partition_id, payload in totals:
                request_idx = int(key.partition("/")[0])
                model = broadcasts[in_files[request_idx]].load()[request_idx]
                yield key, partition_id, finalize(Partial.unpack(payload), model).pack()

        num_parts = max(self.sets[in_file].partitions for in_file in in_files)
        blocks = self._blocks_of(broadcasts)
        post_fn = finalize_totals if finalize else iter
        try:
            if num_parts > 1 and (finalize or self._unmerged_bytes(requests) is None):
                num_tasks = min(
                    self._partitions,
                    2 * sum(num_slices) * math.ceil(num_parts / FAN_IN),
                )
                partials = map_payloads(blocks, aggregate_partition, PARTIAL_SCHEMA)
                partials = merge_by_key(
                    partials, merge, self._partitions, num_tasks, post_fn
                )
            else:
                partials = map_payloads(
                    blocks,
                    lambda rows: post_fn(aggregate_partition(rows)),
                    PARTIAL_SCHEMA,
                )
            collected = sorted(
                iter_payload_rows(partials.toArrow()), key=lambda row: row[1]
            )
        finally:
            for broadcast in broadcasts.values():
                broadcast.release()
        grouped = [defaultdict(list) for _ in requests]
        for key, _, payload in collected:
            request_idx, slice_idx = map(int, key.split("/"))
            grouped[request_idx][slice_idx].append(Partial.unpack(payload))

        def merge_slice(slice_partials: list[Partial]) -> Partial:
            return (
                merge(slice_partials) if len(slice_partials) > 1 else slice_partials[0]
            )

        return [
            Partial.from_slices([merge_slice(slices[i]) for i in sorted(slices)])
            for slices in grouped
        ]

    def derive(
        self,
        map_fn: Callable[[SparseRows, Any], Iterable[tuple[str, SparseRows]]],
        requests: Sequence[ModelRequest],
        widths: Mapping[str, int],
    ) -> "VectorBlocks":
        """Build new feature sets from the named rows of ``map_fn(block, model)``, without a shuffle."""

        def transform_blocks(
            blocks: Iterator[tuple],
        ) -> Iterator[tuple[str, SparseRows]]:
            load_models = cache(lambda in_file: broadcasts[in_file].load())
            for in_file, payload in blocks:
                rows = Partial.unpack(payload).rows
                for model in load_models(in_file).values():
                    yield from (
                        (name, new_rows)
                        for name, new_rows in map_fn(rows, model)
                        if len(new_rows)
                    )

        def pack(blocks: Iterator[tuple]) -> Iterator[tuple]:
            return _coalesce_into_blocks(transform_blocks(blocks), widths)

        with (
            TRAFFIC.moving(self.spark, _total_request_bytes(requests)),
            limit_arrow_batch_size(self.spark),
        ):
            broadcasts = self._share(requests)
            derived = map_payloads(self._blocks_of(broadcasts), pack, _BLOCK_SCHEMA)
            return VectorBlocks(derived, widths, broadcasts.values())

    def _blocks_of(self, in_files: Collection[str]) -> DataFrame:
        if len(in_files) == len(self.sets):
            return self._blocks
        return self._blocks.filter(col("in_file").isin(sorted(in_files)))

    def _share(self, requests: Sequence[ModelRequest]) -> dict[str, PackageBroadcast]:
        """Create one broadcast per feature set, so a task loads only the models for its own blocks."""
        models = defaultdict(dict)
        for request_idx, request in enumerate(requests):
            models[request.in_file][request_idx] = request.model
        return {
            in_file: PackageBroadcast(self.spark, set_models)
            for in_file, set_models in models.items()
        }


def aggregate_blocks(
    blocks: Iterable[tuple],
    load_models: Callable[[str], Mapping],
    map_fn: Callable,
    merge: MergeFunction,
) -> Iterator[tuple[int, Partial]]:
    """Yield one task's total for each model index. Partials are buffered because merging is costly."""
    buffers, buffered_bytes = defaultdict(list), 0

    def pop_merged(model_idx: int) -> Partial:
        partials = buffers.pop(model_idx)
        return merge(partials) if len(partials) > 1 else partials[0]

    for in_file, payload in blocks:
        rows = Partial.unpack(payload).rows
        for model_idx, model in load_models(in_file).items():
            buffers[model_idx].append(partial := map_fn(rows, model))
            buffered_bytes += (
                partial.stats.nbytes + len(partial.rows.values) * CELL_BYTES
            )
            if buffered_bytes > UNMERGED_BYTES:
                buffers.update({idx: [pop_merged(idx)] for idx in list(buffers)})
                buffered_bytes = 0
    for model_idx in list(buffers):
        yield model_idx, pop_merged(model_idx)


def _total_request_bytes(requests: Iterable[ModelRequest]) -> int:
    return sum(request.size for request in requests)


def _split_by_set(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, SparseRows]]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in vector_runs(batch["features"])
    ):
        for in_file in chunk["in_file"].unique():
            set_rows = chunk.filter(pc.equal(chunk["in_file"], in_file))
            yield in_file.as_py(), SparseRows.from_arrow(
                set_rows["features"], set_rows["entry"]
            )


def _coalesce_into_blocks(
    chunks: Iterable[tuple[str, SparseRows]], widths: Mapping[str, int]
) -> Iterator[tuple]:
    """Coalesce each feature set's chunks into blocks that are large relative to its width."""
    buffers = defaultdict(list)
    buffered_cells = Counter()

    def flush_block(in_file: str) -> tuple:
        rows = SparseRows.stack(buffers.pop(in_file))
        payload = Partial(np.empty(0), rows).pack()
        return (
            in_file,
            len(rows),
            buffered_cells.pop(in_file),
            rows.squares.sum(),
            payload,
        )

    for in_file, rows in chunks:
        buffers[in_file].append(rows)
        buffered_cells[in_file] += len(rows.values)
        if buffered_cells[in_file] >= min(16 * widths[in_file], BLOCK_CELLS):
            yield flush_block(in_file)
        elif buffered_cells.total() >= 4 * BLOCK_CELLS:
            yield flush_block(max(buffered_cells, key=buffered_cells.get))
    yield from map(flush_block, list(buffers))
