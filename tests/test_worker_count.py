"""Each task should use a single Python worker, since every worker retains its memory across jobs."""

import os

import numpy as np
import pytest

from strandwise.operators.blocks import ModelRequest, VectorBlocks
from strandwise.operators.partials import Partial
from tests.building import make_blobs, make_vectors


@pytest.mark.parametrize("tasks", [1, 2])
def test_aggregate_is_computed_and_finalized_in_same_worker(spark, tasks):
    def make_pid_partial(*_):
        return Partial(np.array([os.getpid()]))

    def finalize(total, _):
        return Partial(total.stats - os.getpid())

    with VectorBlocks.of(make_vectors(spark, make_blobs([1500])[0]), tasks) as blocks:
        assert blocks.sets["set"].partitions == tasks
        totals = blocks.aggregate(
            make_pid_partial,
            {0: ModelRequest("set", None, 8)},
            make_pid_partial,
            finalize,
        )
    assert totals[0].stats.tolist() == [0]
