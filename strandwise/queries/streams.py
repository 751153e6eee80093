"""Replay archived feeds through the streaming jobs, with restarts, and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandwise.execution import new_scratch_path
from strandwise.functions.vectors import format_counts, vector_fields
from strandwise.jobs.updates import ShingleCounts
from strandwise.operators.cluster_reports import CLUSTER
from strandwise.operators.refit import centre_shifts
from strandwise.queries.inputs import load_saved_vectorizer, read_vocabulary_centres
from strandwise.sources.exports import write_exports
from strandwise.sources.keyed_table import KeyedTable
from strandwise.sources.tables import read_table
from strandwise.streaming import changes
from strandwise.streaming.ingest import ingest_exports, ingest_report
from strandwise.streaming.leaderboard import RUN_KEY, track_best_trials
from strandwise.streaming.online_kmeans import follow_centres
from strandwise.streaming.replay import replay


def _replay_changes(
    spark: SparkSession, folder: str, job: Callable, *arguments, deliveries: int = 2
) -> str:
    """Run ``job(stream, *arguments, output)`` on the change feed and return the output path."""
    output = new_scratch_path(spark, job.__name__)
    changes_df = read_table(spark, folder, "protein_changes")
    replay(
        changes_df,
        "received_at",
        lambda stream: job(stream, *arguments, output),
        deliveries,
    )
    return output


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest exports as they arrive in a landing directory and return per-file statistics."""
    lines = read_table(spark, folder, "export_lines")
    landing_dir = new_scratch_path(spark, "inbox")
    output = new_scratch_path(spark, "ingested")
    in_first_batch = F.hash("file_name") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        write_exports(lines.filter(batch_filter), landing_dir)
        ingest_exports(spark, landing_dir, output).awaitTermination()
    return ingest_report(spark, output)


def stream_featurize_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Vectorize each incoming sequence using the saved vocabulary."""
    vectorizer = load_saved_vectorizer(spark, folder)
    output = _replay_changes(spark, folder, changes.featurize_changes, vectorizer)
    features_df = spark.read.parquet(output).drop("batch")
    return features_df.withColumn("features", format_counts(vector_fields(features_df)))


def stream_assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current cluster assignment of each changed entry for each saved model."""
    artifacts = load_saved_vectorizer(spark, folder), read_vocabulary_centres(
        spark, folder
    )
    output = _replay_changes(spark, folder, changes.track_clusters, *artifacts)
    return KeyedTable(spark, output, changes.ASSIGNMENT_KEY).read().drop("changed_at")


def stream_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 3-shingle vocabulary after applying the change feed to an empty corpus."""
    output = _replay_changes(spark, folder, changes.track_shingle_counts, 3)
    return ShingleCounts(spark, output, 3).vocabulary()


def stream_daily_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of dropped sequences and shingles missing from the saved vocabulary."""
    vectorizer = load_saved_vectorizer(spark, folder)
    output = _replay_changes(spark, folder, changes.track_daily_drops, vectorizer)
    return KeyedTable(spark, output, changes.DAY_KEY).read()


def stream_weekly_cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Report the weekly size and cost of each saved cluster, to show when a refit is needed."""
    artifacts = load_saved_vectorizer(spark, folder), read_vocabulary_centres(
        spark, folder
    )
    output = _replay_changes(spark, folder, changes.track_weekly_costs, *artifacts)
    return KeyedTable(spark, output, changes.WEEK_KEY).read()


def stream_trial_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best trial for each run, updated incrementally as trials finish."""
    results = read_table(spark, folder, "trial_results")
    output = new_scratch_path(spark, "leaderboard")
    replay(results, "finished_at", lambda stream: track_best_trials(stream, output))
    return KeyedTable(spark, output, RUN_KEY).read()


def stream_online_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run online k-means from the saved centres and report per-cluster totals and centre shift."""
    vectorizer = load_saved_vectorizer(spark, folder)
    centres = read_vocabulary_centres(spark, folder)
    output = _replay_changes(
        spark, folder, follow_centres, vectorizer, centres, deliveries=3
    )
    updated_centres = KeyedTable(spark, output, CLUSTER).read()
    return updated_centres.join(
        centre_shifts(centres, updated_centres), CLUSTER
    ).select(*CLUSTER, "arrivals", "weight", "arrival_cost", "centre_shift")
