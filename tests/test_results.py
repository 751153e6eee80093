"""Tests for reading, writing and ranking trial results."""

import csv
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, rank, struct

from strandwise.errors import SchemaError
from strandwise.execution import create_report_df
from strandwise.operators.ranking import add_distributed_rank, top_n_rows
from strandwise.sources.results import (
    LEGACY_COLUMN_NAMES,
    RESULT_COLUMNS,
    read_results,
    union_results,
    write_results,
)
from tests.building import TRIAL_SCHEMA, make_result, collect_sorted_rows, table


@pytest.fixture
def curve(spark):
    scores = zip(
        range(2, 7), [0.2, 0.6, 0.6, 0.1, None], [100.0, 60, 30, 27, 25], strict=True
    )
    return create_report_df(
        spark, [make_result(1, k, k, *metrics) for k, *metrics in scores], TRIAL_SCHEMA
    )


def test_results_are_never_overwritten(curve, tmp_path):
    path = write_results(curve, str(tmp_path), datetime(2025, 4, 1, 13, 5, 9))
    assert path == f"{tmp_path}/results-20250401-130509.parquet"
    with pytest.raises(AnalysisException, match="already exists"):
        write_results(curve, str(tmp_path), datetime(2025, 4, 1, 13, 5, 9))


def test_reads_current_and_legacy_schemas_together(spark, curve, tmp_path):
    write_results(curve, str(tmp_path), datetime(2025, 4, 1))
    legacy_df = curve.select(RESULT_COLUMNS).withColumnsRenamed(LEGACY_COLUMN_NAMES)
    legacy_df.write.parquet(f"{tmp_path}/results-20200102-030405.parquet")
    results_df = read_results(spark, f"{tmp_path}/results-*.parquet")
    assert collect_sorted_rows(
        results_df.groupBy("run_id", "has_log_likelihood", "log_likelihood").count()
    ) == [
        (20200102030405, False, 0, 5),
        (20250401000000, False, 0, 5),
    ]


def test_union_matches_columns_by_name_and_rejects_unknown_schemas(curve):
    union_df = union_results(curve, curve.select(curve.columns[::-1]))
    assert (union_df.count(), union_df.distinct().count()) == (10, 5)
    for missing_col in ("distance_cost", "finished_at"):
        with pytest.raises(SchemaError, match=missing_col):
            union_results(curve, curve.drop(missing_col))


def test_top_n_rows_is_exact_with_tree_merge(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr("strandwise.operators.ranking.MERGED_LISTS", 2)
    counts_df = (
        spark.range(5000).groupBy((col("id") * col("id") % 997).alias("key")).count()
    )
    order_by = [desc("count"), asc("key")]
    assert (
        top_n_rows(counts_df, order_by, 15).collect()
        == counts_df.orderBy(order_by).collect()[:15]
    )


@pytest.mark.parametrize("slices", [1, 3, 23])
def test_ranks_are_exact_when_groups_and_ties_span_partitions(spark, configure, slices):
    configure("spark.sql.shuffle.partitions", slices)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(slices)
    scores = [5] * 200 + [None] * 60 + rng.integers(0, 40, 340).tolist()
    groups = rng.choice([1, 1, 1, 2, None], 600)
    df = table(spark, "run int, score int", zip(groups, scores, strict=True))
    expected_df = df.withColumn(
        "place", rank().over(Window.partitionBy("run").orderBy("score"))
    )
    assert collect_sorted_rows(
        add_distributed_rank(df, "run", struct("score"), "place")
    ) == collect_sorted_rows(expected_df)
