"""Check that streaming output is independent of arrival order and idempotent under batch replay."""

from pathlib import Path

import numpy as np
import pytest

from strandwise.functions.vectors import format_counts, vector_fields
from strandwise.jobs.updates import ShingleCounts
from strandwise.queries import streams_sql
from strandwise.queries.inputs import load_saved_vectorizer, read_vocabulary_centres
from strandwise.sources.keyed_table import KeyedTable
from strandwise.sources.tables import read_table
from strandwise.streaming import changes
from strandwise.streaming.leaderboard import RUN_KEY, track_best_trials
from strandwise.streaming.replay import replay
from strandwise.streaming.sinks import start_running_totals_sink
from tests.comparing import assert_same_rows, run_sql


class UnreliableFeed:
    """Streams a table newest first with duplicates, deleting the first batch's commit to force a replay."""

    def __init__(self, spark, tables_dir: str, tmp_dir: Path):
        self.spark, self.tables = spark, tables_dir
        self.inbox = f"{tmp_dir}/inbox"
        self.output = f"{tmp_dir}/output"

    def run(
        self, job, *args, name="protein_changes", time="changed_at", **kwargs
    ) -> list:
        source_df = read_table(self.spark, self.tables, name)
        rows = source_df.toArrow().sort_by([(time, "descending")])
        batches = rows[: len(rows) // 2], rows[len(rows) // 4 :]
        for batch in batches:
            for commit_file in Path(self.output).glob("_progress/commits/*"):
                commit_file.unlink()
            self.spark.createDataFrame(batch, source_df.schema).write.parquet(
                self.inbox, "append"
            )
            stream_df = self.spark.readStream.schema(source_df.schema).parquet(
                self.inbox
            )
            job(stream_df, *args, self.output, **kwargs).awaitTermination()
        return [batch.to_pylist() for batch in batches]

    def table(self, key_cols):
        return KeyedTable(self.spark, self.output, key_cols).read()

    def assert_stored(self, stored_df, sql: str) -> None:
        expected = run_sql(sql, self.tables)
        assert_same_rows(stored_df.select(expected.column_names).toArrow(), expected)


@pytest.fixture
def feed(spark, awkward_tables, tmp_path) -> UnreliableFeed:
    return UnreliableFeed(spark, awkward_tables, tmp_path)


@pytest.fixture(params=["broadcast", "no_room_to_broadcast"])
def vectorizer(spark, awkward_tables, request):
    if request.param != "broadcast":
        request.getfixturevalue(request.param)
    return load_saved_vectorizer(spark, awkward_tables)


@pytest.fixture
def centres(spark, awkward_tables):
    return read_vocabulary_centres(spark, awkward_tables)


def test_featurize_changes(spark, feed, vectorizer):
    feed.run(changes.featurize_changes, vectorizer)
    stored_df = spark.read.parquet(feed.output)
    formatted_df = stored_df.withColumn(
        "features", format_counts(vector_fields(stored_df))
    )
    feed.assert_stored(formatted_df, streams_sql.STREAM_FEATURIZE_CHANGES)


def test_cluster_assignments(feed, vectorizer, centres):
    feed.run(changes.track_clusters, vectorizer, centres)
    feed.assert_stored(
        feed.table(changes.ASSIGNMENT_KEY), streams_sql.STREAM_ASSIGN_CLUSTERS
    )


def test_vocabulary(spark, feed):
    feed.run(changes.track_shingle_counts, 3)
    vocabulary_df = ShingleCounts(spark, feed.output, 3).vocabulary()
    feed.assert_stored(vocabulary_df, streams_sql.STREAM_VOCABULARY)


def test_daily_drops(feed, vectorizer):
    feed.run(changes.track_daily_drops, vectorizer)
    feed.assert_stored(
        feed.table(changes.DAY_KEY), streams_sql.STREAM_DAILY_DROP_REPORT
    )


def test_weekly_costs(feed, vectorizer, centres):
    feed.run(changes.track_weekly_costs, vectorizer, centres)
    feed.assert_stored(
        feed.table(changes.WEEK_KEY), streams_sql.STREAM_WEEKLY_CLUSTER_COST
    )


def test_leaderboard(feed):
    feed.run(track_best_trials, name="trial_results", time="finished_at")
    feed.assert_stored(feed.table(RUN_KEY), streams_sql.STREAM_TRIAL_LEADERBOARD)


def test_long_running_stream_uses_rocksdb_and_expires_old_versions(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    source_df = spark.range(0, 240, 1, 24).selectExpr(
        "id", "id % 7 AS day", "int(id >= 210) AS time"
    )
    queries, output_path = [], str(tmp_path)

    def start_query(stream_df):
        deduplicated_df = stream_df.dropDuplicates(["id"])
        queries.append(
            start_running_totals_sink(
                deduplicated_df, lambda df: df["day", "id"], output_path, ["day"]
            )
        )
        return queries[-1]

    replay(source_df, "time", start_query, batch_bytes=1)
    table = KeyedTable(spark, output_path, ["day"])
    assert len(queries) == 2 and table.version() >= 24
    assert sorted(table.read().collect()) == sorted(
        source_df.groupBy("day").sum("id").collect()
    )
    assert not table.superseded() and len(list(tmp_path.glob("0*"))) < 10
    assert "rocksdb" in str(
        queries[-1].lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_table_instance_expires_only_versions_it_wrote(spark, tmp_path):
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), ["id"], 1, expire=True) for _ in range(2)
    )
    for i, writer in enumerate([first_writer, *[second_writer] * 4]):
        writer.upsert(spark.range(i, i + 1))
    assert second_writer.read().count() == 5
    assert [path.name[-10:] for path in tmp_path.glob("*0[12]-*")] == ["1-snapshot"]
