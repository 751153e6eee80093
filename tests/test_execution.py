"""Tests for query plans and execution safeguards needed on large clusters."""

import re
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from strandwise import execution
from strandwise.errors import SettingError
from strandwise.operators.vocabulary import count_shingles
from strandwise.queries import experiments, features, saved_models
from strandwise.queries.inputs import load_saved_vectorizer
from strandwise.sources.tables import read_table
from tests.building import collect_sorted_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scratch_paths_and_checkpoints_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert execution.new_scratch_path(spark, "work").startswith(f"{shared_dir}/work-")
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert execution.get_checkpoint_dir(session) == execution.get_checkpoint_dir(
        session
    )
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(5)
    with execution.cached(df):
        with execution.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_collect_in_batches_respects_budget_without_splitting_groups(spark, configure):
    configure(execution.BUDGET_SETTING, 100)
    df = spark.range(24).withColumn("unit", col("id") % 8)
    batches = list(execution.collect_in_batches(df, ["unit"], lit(10)))
    group_keys = [key for batch in batches for key in set(batch["unit"].to_pylist())]

    assert max(map(len, batches)) <= 10 and sum(map(len, batches)) == 24
    assert sorted(group_keys) == list(range(8))
    oversized_batches = execution.collect_in_batches(df, ["unit"], lit(1 << 40))
    assert [len(batch) for batch in oversized_batches] == [3] * 8


def test_batch_by_size_preserves_order_and_isolates_oversized_items():
    assert list(execution.batch_by_size([3, 4, 9, 1, 1], int, 7)) == [
        [3, 4],
        [9],
        [1, 1],
    ]


def test_lookup_over_broadcast_budget_spreads_skewed_key_across_partitions(
    spark, configure, request
):
    df = spark.range(400).withColumn("key", least("id", lit(2)))
    lookup_df = spark.range(1, 3).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    broadcast_df = execution.join_lookup(df, lookup_df, ["key"], "left")
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)

    request.getfixturevalue("no_room_to_broadcast")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    shuffled_df = execution.join_lookup(df, lookup_df, ["key"], "left")
    assert "Broadcast" not in get_executed_plan(shuffled_df) and collect_sorted_rows(
        shuffled_df
    ) == collect_sorted_rows(broadcast_df)
    assert (
        max(
            count
            for _, count in shuffled_df.groupBy(spark_partition_id()).count().collect()
        )
        < 250
    )


def test_vectorizer_transform_does_not_shuffle(spark, tables):
    vectors_df = load_saved_vectorizer(spark, tables).transform(
        read_table(spark, tables, "proteins")
    )
    assert "Exchange" not in get_executed_plan(vectors_df)


@pytest.mark.parametrize("query", [features.binary_vectors, saved_models.distance_cost])
def test_python_udfs_run_in_single_arrow_eval(spark, tiny_tables, query):
    plan = get_executed_plan(query(spark, tiny_tables))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_count_shingles_runs_in_jvm_and_prunes_columns(spark, tiny_tables):
    plan = get_executed_plan(
        count_shingles(read_table(spark, tiny_tables, "proteins"), 5)
    )
    assert "Python" not in plan and "ReadSchema: struct<sequence:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "query", [experiments.top_trials, saved_models.cluster_exemplars_and_outliers]
)
def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_tables, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(query(spark, tiny_tables))
    )


def test_result_filters_are_pushed_down_to_scan(spark, tiny_tables, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(experiments.elbow_curves(spark, tiny_tables))
    assert "EqualTo(model,KMeans)" in plan and "EqualTo(distance,cosine)" in plan


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    key = execution.RELEASE_SHUFFLES
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(execution.default_settings(spark, {key: "true"}))
        first.close()
        assert spark.conf.get(key, None) == "true"
    assert spark.conf.get(key, None) is None
