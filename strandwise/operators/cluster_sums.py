"""Compute per-cluster vector sums for any number of clusters."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from strandwise.execution import total_cores, materialize
from strandwise.functions.sparse import SparseRows, vector_runs
from strandwise.functions.vectors import VECTOR_STRUCT, vector_fields, vector_width
from strandwise.operators.partials import (
    PARTIAL_SCHEMA,
    Partial,
    add_partials,
    merge_by_key,
    iter_payload_batches,
)

_BATCHES_AT_ONCE = 16
_CELLS_PER_CLUSTER = 4096
_PARTS_PER_TASK = 16
_SUMS_SCHEMA = f"key string, size bigint, squares double, sum {VECTOR_STRUCT}"


def compute_cluster_sums(
    vectors: DataFrame, group_cols: Sequence[str], unit: bool = False
) -> DataFrame:
    """Compute each group's ``size``, vector sum (``features``) and sum of squared norms (``squares``).

    With ``unit``, vectors are L2-normalized first. Each task pre-aggregates its rows before the
    shuffle, and the partial sums are merged by a tree aggregation whose depth grows with the
    number of tasks. This makes it robust to skewed cluster sizes.
    """
    vector = vector_fields(vectors)
    group_key = struct(*group_cols, vector_width(vector).alias("_width"))
    key_type = vectors.select(group_key).schema[0].dataType

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in vector_runs(
                batch["features"], _CELLS_PER_CLUSTER * len(buffers)
            )
        )
        for batch in chunks:
            encoded_keys = batch["key"].dictionary_encode()
            keys = encoded_keys.dictionary.to_pylist()
            labels = encoded_keys.indices.to_numpy().astype(np.intp)
            rows = SparseRows.from_arrow(batch["features"])
            rows = rows.unit if unit else rows
            stats = np.column_stack(
                [np.bincount(labels), np.bincount(labels, rows.squares)]
            )
            sums = Partial(stats, rows.sum_by(labels, len(keys)))
            for key, partial in zip(keys, sums.in_slices(len(keys)), strict=True):
                buffers[key].append(partial)
                if len(buffers[key]) == _BATCHES_AT_ONCE:
                    buffers[key] = [add_partials(buffers[key])]
        partition_id = TaskContext.get().partitionId()
        totals = (
            (key, partition_id, add_partials(buffer).pack())
            for key, buffer in buffers.items()
        )
        return iter_payload_batches(totals, PARTIAL_SCHEMA)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [
                Partial.unpack(payload.as_buffer()) for payload in batch["payload"]
            ]
            sizes, sum_squares = np.concatenate([total.stats for total in totals]).T
            sums = SparseRows.stack([total.rows for total in totals]).to_arrow(0)
            columns = [batch["key"], sizes.astype(np.int64), sum_squares, sums]
            yield pa.record_batch(columns, ["key", "size", "squares", "sum"])

    keyed = vectors.select(to_json(group_key).alias("key"), vector.alias("features"))
    partials = materialize(keyed.mapInArrow(aggregate_partition, PARTIAL_SCHEMA))
    num_parts = partials.rdd.getNumPartitions()
    num_tasks = max(total_cores(vectors.sparkSession), num_parts // _PARTS_PER_TASK)
    merged = merge_by_key(partials, add_partials, num_parts, num_tasks)
    sums = merged.mapInArrow(unpack, _SUMS_SCHEMA)
    decoded = sums.withColumn("key", from_json("key", key_type))
    features = col("sum").withField("size", col("key._width")).alias("features")
    return decoded.select(
        *(f"key.{name}" for name in group_cols), "size", "squares", features
    )
