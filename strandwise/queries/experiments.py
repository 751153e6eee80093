"""Queries on experiment plans and results: pending trials, best trials and selection of k."""

from pyspark.sql import DataFrame, SparkSession

from strandwise.execution import new_scratch_path
from strandwise.functions.settings import COSINE, KMEANS
from strandwise.jobs.summary import summarize_results
from strandwise.operators import trial_analysis
from strandwise.plans.experiments import expand_plans, unfinished_trials
from strandwise.sources.tables import read_table, table_path

PREFERRED_MODEL = {"model": KMEANS, "distance": COSINE, "binary_vectors": False}


def _read_trial_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trial_results")


def results_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, decode and rank the legacy results, and export them as CSV."""
    export_path = new_scratch_path(spark, "summary")
    return summarize_results(spark, table_path(folder, "legacy_results"), export_path)


def expand_experiment_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each plan into trials and flag the invalid ones."""
    return expand_plans(read_table(spark, folder, "experiment_plans"))


def pending_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned trials that have no result yet, for resuming interrupted runs."""
    return unfinished_trials(
        read_table(spark, folder, "experiment_plans"),
        _read_trial_results(spark, folder),
    )


def top_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's top five trials by silhouette score."""
    return trial_analysis.best_trials(_read_trial_results(spark, folder), top=5)


def best_balanced_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best trial without tiny clusters; top scores often just isolate outliers."""
    return trial_analysis.best_balanced(_read_trial_results(spark, folder))


def silhouette_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return silhouette score by k for each run, model, shingle length, distance and weighting."""
    return trial_analysis.silhouette_series(_read_trial_results(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the silhouette scores of cosine k-means and cosine bisecting k-means for each k."""
    return trial_analysis.models_side_by_side(
        _read_trial_results(spark, folder), COSINE
    )


def filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return trials of the preferred model (cosine k-means on counts) with decoded settings."""
    decoded = trial_analysis.decode_settings(_read_trial_results(spark, folder))
    return trial_analysis.filter_results(decoded, **PREFERRED_MODEL)


def elbow_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost by k for cosine k-means on count vectors, per run and shingle length."""
    curves = trial_analysis.cost_series(_read_trial_results(spark, folder))
    return trial_analysis.filter_results(curves, **PREFERRED_MODEL).drop(
        *PREFERRED_MODEL
    )


def choose_k_by_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Select the k with the highest silhouette score for each trial series."""
    return trial_analysis.choose_k(_read_trial_results(spark, folder), "silhouette")


def choose_k_by_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Select the k at the elbow of the cost curve for each trial series."""
    return trial_analysis.choose_k(_read_trial_results(spark, folder), "elbow")


def compare_weightings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the silhouette scores of count vectors and binary vectors across all runs."""
    return trial_analysis.weighting_gains(_read_trial_results(spark, folder))


def trial_stability_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each setting's silhouette score varies across runs."""
    return trial_analysis.setting_stability(_read_trial_results(spark, folder))
