"""Compare vectors with clusters whose sums are too large to collect to the driver.

The vectors of each clustering are hash-partitioned into lanes (salt buckets), and its clusters are
replicated to every lane in the same shuffle. Each task spills its copy to a temporary file, so the
copy does not have to fit in memory.
"""

import tempfile
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from strandwise.execution import join_lookup, materialize
from strandwise.functions.sparse import SparseRows, vector_runs
from strandwise.operators.assign import to_struct_lists, chunk_candidates
from strandwise.operators.groups import LANE_KEY, by_lane, for_each_lane

VECTORS_PER_LANE = 1 << 14
COPIED_CELLS_PER_VECTOR = 64
_MAX_CELLS_PER_BATCH = 1 << 21


def search_in_lanes(
    vectors: DataFrame,
    key: str,
    sums: DataFrame,
    search_fn: Callable[..., list[np.ndarray]],
    result_ddl: str,
) -> DataFrame:
    """Like ``search_in_batches``, but distribute the cluster sums through a shuffle.

    ``sums`` is the output of ``compute_cluster_sums`` for ``vectors`` by ``key`` and ``cluster``.
    ``search_fn(rows, clusters, labels)`` also receives each vector's assigned cluster. Larger sums
    get fewer lanes, so replication adds at most ``COPIED_CELLS_PER_VECTOR`` values per vector.
    """
    lane_size = F.sum(F.size("features.values")) / COPIED_CELLS_PER_VECTOR
    num_lanes = ceil(F.sum("size") / greatest(lane_size, lit(VECTORS_PER_LANE))).cast(
        "int"
    )
    groups = sums.groupBy(key).agg(num_lanes.alias("_lanes"))
    groups = materialize(groups.withColumn("_group", monotonically_increasing_id()))
    lane = pmod(F.hash(*vectors.columns), col("_lanes"))
    salted = (
        join_lookup(vectors, groups, [key]).withColumn("_lane", lane).drop("_lanes")
    )
    replicas = for_each_lane(
        join_lookup(sums.select(key, struct("*").alias("_sum")), groups, [key])
    )
    input_schema = vectors.schema
    result_schema = StructType.fromDDL(result_ddl)
    result_type = to_arrow_type(result_schema)

    def search_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as spill_file:
            spill_sizes = []

            def read_clusters(schema: pa.Schema) -> Iterator[pa.Table]:
                spill_file.seek(0)
                for size in spill_sizes:
                    spilled = pa.ipc.read_record_batch(
                        pa.py_buffer(spill_file.read(size)), schema
                    )
                    yield from chunk_candidates(pa.Table.from_batches([spilled]))

            for batch in batches:
                sums_batch = pa.RecordBatch.from_struct_array(batch["_sum"].drop_null())
                if len(sums_batch):
                    for span in vector_runs(
                        sums_batch["features"], _MAX_CELLS_PER_BATCH
                    ):
                        spill_sizes.append(
                            spill_file.write(sums_batch[span].serialize())
                        )
                if not len(
                    members := batch[len(sums_batch) :].select(input_schema.names)
                ):
                    continue
                for span in vector_runs(members["features"], _MAX_CELLS_PER_BATCH):
                    rows = SparseRows.from_arrow(members["features"][span])
                    labels = members["cluster"][span].to_numpy(zero_copy_only=False)
                    results = [
                        search_fn(rows, chunk, labels)
                        for chunk in read_clusters(sums_batch.schema)
                    ]
                    yield members[span].append_column(
                        "findings", to_struct_lists(results, result_type)
                    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lane_batches in groupby(
            _split_batches_by_lane(batches), lambda pair: pair[0]
        ):
            yield from search_lane(batch for _, batch in lane_batches)

    combined = by_lane(salted.unionByName(replicas, allowMissingColumns=True))
    order_by = [*LANE_KEY, isnull("_sum"), asc_nulls_last("_sum.cluster")]
    output_schema = input_schema.toNullable().add("findings", ArrayType(result_schema))
    return combined.sortWithinPartitions(order_by).mapInArrow(
        search_partition, output_schema
    )


def _split_batches_by_lane(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        lanes = np.column_stack([batch[name].to_numpy() for name in LANE_KEY])
        boundaries = np.flatnonzero(np.diff(lanes, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(lanes[start]), batch[start:stop]
