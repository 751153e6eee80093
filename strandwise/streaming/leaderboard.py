"""Track the best trial of each run from a stream of experiment results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from strandwise.functions.numbers import finite_or_null
from strandwise.operators.trial_analysis import best_first
from strandwise.sources.results import SETTING_COLUMNS
from strandwise.streaming.sinks import start_upsert_sink

RUN_KEY = ["run_id"]


def track_best_trials(
    results: DataFrame, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per run with its trial counts and its best trial by silhouette score."""
    trials = results.dropDuplicates(["run_id", "finished_at"])
    trials = trials.withColumn("silhouette_cost", finite_or_null("silhouette_cost"))
    scored_trial = when(
        isnotnull("silhouette_cost"), struct(*SETTING_COLUMNS, "silhouette_cost")
    )
    runs = trials.groupBy(RUN_KEY).agg(
        count("*").alias("trials"),
        count("silhouette_cost").alias("scored_trials"),
        F.max("finished_at").alias("last_finished_at"),
        min_by(scored_trial, best_first()).alias("best"),
    )
    return start_upsert_sink(
        runs.select("*", "best.*").drop("best"), output_folder, RUN_KEY, every
    )
