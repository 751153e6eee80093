"""Check that per-task memory, input and output stay bounded as the data grows."""

import numpy as np
from pyspark.sql.functions import array_repeat, col, lit, sequence
from strandwise.functions.vectors import sparse_vector
from strandwise.operators.assign import assign_clusters
from strandwise.operators.blocks import VectorBlocks

WIDTH, COUNT, MOST_CELLS = 1000, 900, 300_000


def make_long_vectors(spark):
    """Return a single-partition DataFrame of alternating all-ones and all-twos vectors."""
    values = array_repeat(col("id") % 2 + 1.0, WIDTH)
    vector = sparse_vector(lit(WIDTH), sequence(lit(0), lit(WIDTH - 1)), values)
    columns = {
        "in_file": lit("set"),
        "entry": col("id").cast("string"),
        "features": vector,
    }
    return spark.range(COUNT, numPartitions=1).withColumns(columns)


def test_block_size_is_bounded_for_large_input_batches(spark):
    with VectorBlocks.of(make_long_vectors(spark), tasks=1) as blocks:
        cell_counts = [row.cells for row in blocks._cache.select("cells").collect()]
    assert sum(cell_counts) == COUNT * WIDTH and max(cell_counts) <= MOST_CELLS
