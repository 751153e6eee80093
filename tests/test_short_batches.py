"""Check that Python workers receive size-limited batches regardless of partition size."""

import numpy as np
import pytest

from strandwise import execution
from strandwise.functions.sparse import SparseRows
from strandwise.jobs.release import Release
from strandwise.models import CentreModel
from strandwise.operators import assign
from strandwise.operators.vectorize import Vectorizer
from strandwise.sources.keyed_table import KeyedTable
from strandwise.sources.saved_models import models_table
from strandwise.streaming.online_kmeans import follow_centres
from tests.building import (
    CHANGE_SCHEMA,
    make_blobs,
    make_change,
    collect_column,
    table,
    make_vectors,
)

LIMIT = 4096


def saved_centres(spark):
    model = CentreModel("euclidean", 12, SparseRows.from_dense(10 * np.eye(2, 12)))
    return models_table(spark, {"set": {0: model}})


@pytest.fixture
def watch(monkeypatch):
    """Lower the batch byte limit and return a helper that patches a function to reject batches far above it."""

    def patch(module, name: str) -> None:
        original = getattr(module, name)

        def call_with_size_check(batch, *args):
            if len(batch) > 2 and batch.nbytes > 3 * LIMIT:
                raise MemoryError("too many bytes at once")
            return original(batch, *args)

        monkeypatch.setattr(module, name, call_with_size_check)

    monkeypatch.setattr(execution, "BATCH_BYTES", LIMIT)
    return patch


def test_release_store_limits_batch_size(spark, watch, tmp_path):
    watch(assign, "vector_runs")
    points, true_labels = make_blobs([1200, 800])
    assignments_df = assign.assign_to_centres(
        make_vectors(spark, points), saved_centres(spark)
    )
    stored_df = Release(spark, str(tmp_path)).store("assignments", assignments_df)
    assert list(collect_column(stored_df, "cluster")) == list(true_labels)


def test_online_kmeans_limits_batch_size(spark, watch, tmp_path):
    watch(assign, "vector_runs")
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "centres")
    alphabet = "ABCDEFGHIJKL"
    rows = [make_change(n, f"e{n}", alphabet + "AB"[n % 2], 0) for n in range(1000)]
    execution.create_report_df(spark, rows, CHANGE_SCHEMA).write.parquet(input_path)
    vocabulary_df = table(spark, "term_index int, term string", enumerate(alphabet))
    changes_df = spark.readStream.schema(CHANGE_SCHEMA).parquet(input_path)
    follow_centres(
        changes_df, Vectorizer(vocabulary_df, 1), saved_centres(spark), output_path
    ).awaitTermination()
    centres_df = KeyedTable(spark, output_path, ["model_id", "cluster"]).read()
    assert list(collect_column(centres_df, "arrivals", "cluster")) == [500, 500]
