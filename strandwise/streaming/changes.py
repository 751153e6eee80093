"""Streaming jobs over the change feed of added, revised and withdrawn sequences.

Each micro-batch is vectorized and classified as a static DataFrame, so there is no size limit on
vocabularies or models.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from strandwise.functions.text import shingle_count
from strandwise.functions.vectors import value_sum, vector_fields
from strandwise.jobs.updates import ShingleCounts
from strandwise.operators.changes import CHANGE_ORDER, latest_per_key, newer_rows
from strandwise.operators.classify import classify_sequences
from strandwise.operators.vectorize import Vectorizer, drop_zero_vectors
from strandwise.sources.feature_sets import FEATURE_COLUMNS
from strandwise.sources.keyed_table import DELETED
from strandwise.streaming.sinks import (
    computed,
    start,
    start_running_totals_sink,
    start_upsert_sink,
)

ASSIGNMENT_KEY = ["model_id", "entry"]
DAY_KEY = ["day"]
WEEK_KEY = ["model_id", "week", "cluster"]
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def deduplicate_arrivals(changes: DataFrame) -> DataFrame:
    """Filter out withdrawals and deduplicate the remaining changes by ``change_id``."""
    return changes.filter(~col("withdrawn")).dropDuplicates(["change_id"])


def featurize_changes(
    changes: DataFrame,
    vectorizer: Vectorizer,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Vectorize incoming sequences and append the non-zero vectors to a Parquet table.

    Each micro-batch overwrites its own partition, so replays are idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with computed(batch):
            vectors = drop_zero_vectors(vectorizer.transform(batch))
            writer = vectors.select("change_id", *FEATURE_COLUMNS).write.mode(
                "overwrite"
            )
            writer.parquet(f"{output_folder}/batch={batch_id}")

    return start(deduplicate_arrivals(changes), write_batch, output_folder, every)


def track_clusters(
    changes: DataFrame,
    vectorizer: Vectorizer,
    centres: DataFrame,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each changed entry's current cluster into a table keyed by ``ASSIGNMENT_KEY``.

    Only the latest change per entry in a micro-batch is classified, and the table is the only
    state. An entry is deleted if its latest change is a withdrawal or has no in-vocabulary shingle.
    """

    def build_upserts(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
        latest = latest_per_key(batch, ["entry"], CHANGE_ORDER)
        is_deleted = (col("withdrawn") | isnull("cluster")).alias(DELETED)
        if existing is not None:
            applied = latest_per_key(
                existing.select("entry", *CHANGE_ORDER), ["entry"], CHANGE_ORDER
            )
            latest = newer_rows(batch, applied, ["entry"], CHANGE_ORDER)
        return classify_sequences(latest, vectorizer, centres).select(
            *ASSIGNMENT_KEY, *CHANGE_ORDER, "cluster", "centre_distance", is_deleted
        )

    return start_upsert_sink(
        changes, output_folder, ASSIGNMENT_KEY, every, build_upserts
    )


def track_shingle_counts(
    changes: DataFrame, n: int, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :class:`ShingleCounts` from the change feed."""
    counts = ShingleCounts(changes.sparkSession, output_folder, n, expire=True)
    return start(changes, lambda batch, _: counts.update(batch), output_folder, every)


def track_daily_drops(
    changes: DataFrame,
    vectorizer: Vectorizer,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track dropped rows, late rows and out-of-vocabulary shingles per day of ``changed_at``."""

    def compute_metrics(batch: DataFrame) -> DataFrame:
        vectors = vectorizer.transform(batch)
        known_shingles = value_sum(vector_fields(vectors)).cast("int")
        is_late = col("received_at") > col("changed_at") + expr(LATENESS_THRESHOLD)
        total_shingles = shingle_count("sequence", vectorizer.n)
        return vectors.withColumn("known", known_shingles).select(
            col("changed_at").cast("date").alias("day"),
            lit(1).alias("total_rows"),
            (col("known") == 0).cast("int").alias("dropped_rows"),
            when(is_late, 1).otherwise(0).alias("late_rows"),
            total_shingles.alias("shingles"),
            (total_shingles - col("known")).alias("unknown_shingles"),
        )

    return start_running_totals_sink(
        deduplicate_arrivals(changes), compute_metrics, output_folder, DAY_KEY, every
    )


def track_weekly_costs(
    changes: DataFrame,
    vectorizer: Vectorizer,
    centres: DataFrame,
    output_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track each cluster's size and cost per week of ``changed_at``. Weeks start on Monday."""

    def compute_metrics(batch: DataFrame) -> DataFrame:
        classified = classify_sequences(batch, vectorizer, centres).filter(
            isnotnull("cluster")
        )
        week = trunc(col("changed_at").cast("date"), "week")
        metrics = lit(1).alias("size"), col("centre_distance").alias("cluster_cost")
        return classified.withColumn("week", week).select(*WEEK_KEY, *metrics)

    return start_running_totals_sink(
        deduplicate_arrivals(changes), compute_metrics, output_folder, WEEK_KEY, every
    )
