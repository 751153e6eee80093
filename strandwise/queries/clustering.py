"""Model training queries: single fits, grid searches and refits of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, get, lit, posexplode, size, when

from strandwise.execution import materialize, new_scratch_path, repartition_small_scan
from strandwise.functions.numbers import snap_to_zero
from strandwise.functions.settings import COSINE, EUCLIDEAN
from strandwise.jobs.end_to_end import choose_cluster_count, cosine_trial
from strandwise.jobs.experiment import (
    run_experiment,
    run_mixture_experiment,
    run_with_progress,
)
from strandwise.models import CentreModel, SplitTree
from strandwise.operators import mixtures, refit
from strandwise.operators.assign import (
    assign_clusters,
    assign_to_centres,
    renumber_clusters,
)
from strandwise.operators.bisecting import bisecting_kmeans, peel_tiny_clusters
from strandwise.operators.cluster_reports import CLUSTER, cluster_costs
from strandwise.operators.group_kmeans import kmeans_by_group
from strandwise.operators.groups import vectorize_by_group, vocabularies_by_group
from strandwise.operators.kmeans import kmeans
from strandwise.operators.scaling import minmax_scale
from strandwise.operators.vectorize import drop_zero_vectors, featurize
from strandwise.operators.wide_mixtures import wide_mixture_trials
from strandwise.plans.grids import (
    DEFAULT_FEATURES,
    SEED,
    FeatureSetting,
    TrialGrid,
    feature_grid,
)
from strandwise.queries.inputs import (
    LOGICAL_DATA_ROOT,
    read_proteins,
    read_stored_vectors,
)
from strandwise.sources.feature_sets import unpack_feature_sets
from strandwise.sources.results import SETTING_COLUMNS
from strandwise.sources.saved_models import models_table
from strandwise.sources.tables import read_table


def clustering_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full grid (six sets, two distances, k 2-19, two models) and read back the results."""
    grid = TrialGrid()
    features_path = _write_feature_datasets(spark, folder, grid)
    run = run_experiment(spark, features_path, grid, listed_folder=LOGICAL_DATA_ROOT)
    return spark.read.parquet(run.results_path)


def resume_clustering_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run a small grid in two attempts: stop after one feature set, then resume the rest."""
    grid = TrialGrid(feature_grid([3]), ks=[2, 3, 4])
    progress_path = new_scratch_path(spark, "progress")
    first_setting = grid.features[0]
    initial_trials = grid.trials_on(first_setting.path(LOGICAL_DATA_ROOT))
    run_with_progress(
        read_stored_vectors(spark, folder, first_setting), initial_trials, progress_path
    )
    features_path = _write_feature_datasets(spark, folder, grid)
    run = run_experiment(
        spark,
        features_path,
        grid,
        progress_folder=progress_path,
        listed_folder=LOGICAL_DATA_ROOT,
    )
    score_cols = "silhouette_cost", "distance_cost"
    size_cols = "min_cluster_size", "max_cluster_size", "mean_cluster_size"
    return run.trials.select(*SETTING_COLUMNS, "attempt", *score_cols, *size_cols)


def _write_feature_datasets(spark: SparkSession, folder: str, grid: TrialGrid) -> str:
    features_path = new_scratch_path(spark, "feature-sets")
    in_files = [setting.path(LOGICAL_DATA_ROOT) for setting in grid.features]
    unpack_feature_sets(
        read_table(spark, folder, "feature_vectors"), in_files, features_path
    )
    return features_path


def mixture_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Gaussian mixtures for k from 2 to 19 on every stored set within the width limit."""
    results_path = new_scratch_path(spark, "results")
    return run_mixture_experiment(
        read_stored_vectors(spark, folder), results_path
    ).trials.drop("reason")


def mixture_on_wide_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Gaussian mixtures for k from 2 to 19 on 16 principal components of the six wide sets."""
    return wide_mixture_trials(read_stored_vectors(spark, folder, *DEFAULT_FEATURES))


def sequences_to_chosen_k(spark: SparkSession, folder: str) -> DataFrame:
    """Featurize the proteins, sweep k with cosine k-means, and flag the k selected by each rule."""
    return choose_cluster_count(
        read_proteins(spark, folder), new_scratch_path(spark, "experiment")
    )


def single_trial_from_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the proteins by 3-shingle content with k=4 and report cluster size and separation."""
    return cosine_trial(read_proteins(spark, folder), n=3, k=4)


def kmeans_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the binary 3-shingle vectors with Euclidean k-means (k=7)."""
    vectors = read_stored_vectors(spark, folder, FeatureSetting(3, binary=True))
    return _assign_members(kmeans(vectors, 7, EUCLIDEAN), vectors)


def kmeans_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the 4-shingle counts with cosine k-means (k=4), which ignores vector magnitude."""
    vectors = read_stored_vectors(spark, folder, FeatureSetting(4))
    return _assign_members(kmeans(vectors, 4, COSINE), vectors)


def bisecting_kmeans_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the 5-shingle counts with Euclidean bisecting k-means (k=8)."""
    vectors = read_stored_vectors(spark, folder, FeatureSetting(5))
    return _assign_members(bisecting_kmeans(vectors, 8, EUCLIDEAN), vectors)


def bisecting_kmeans_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the 3-shingle counts with cosine bisecting k-means (k=8)."""
    vectors = read_stored_vectors(spark, folder, FeatureSetting(3))
    return _assign_members(bisecting_kmeans(vectors, 8, COSINE), vectors)


def _assign_members(model: CentreModel | SplitTree, vectors: DataFrame) -> DataFrame:
    assignments = assign_clusters(model, vectors.select("entry", "features"))
    return renumber_clusters(assignments.drop("features"))


def gaussian_mixture_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a four-component mixture on the scaled residue counts and return its parameters.

    Reported covariances exclude the ridge term added to their diagonals during fitting.
    """
    setting = FeatureSetting(1, dense=True)
    vectors = minmax_scale(
        read_stored_vectors(spark, folder, setting), mixtures.MAX_MIXTURE_WIDTH
    )
    fit = mixtures.gaussian_mixture(vectors, 4)
    components = models_table(spark, {setting.name: {0: fit.model}})
    covariance_cells = components.select(
        "*", posexplode("covariance").alias("cell", "value")
    ).withColumns(
        {"i": expr("int(cell div size(mean))"), "j": col("cell") % size("mean")}
    )
    ridge = when(
        col("i") == col("j"), mixtures.DEFAULT_MIXTURE_SCHEDULE.ridge
    ).otherwise(0)
    mean = get("mean", "i")
    covariance = col("value") - ridge
    return covariance_cells.select(
        "cluster",
        "i",
        "j",
        "weight",
        mean.alias("mean"),
        covariance.alias("covariance"),
    )


def mixture_from_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixture (k=4) on the top 64 3-shingles; return each protein's cluster probabilities."""
    counts = featurize(read_proteins(spark, folder), 3, max_size=64).select(
        "entry", "features"
    )
    vectors = minmax_scale(materialize(counts))
    assignments = assign_clusters(mixtures.gaussian_mixture(vectors, 4).model, vectors)
    return assignments.select(
        "entry", posexplode("probabilities").alias("cluster", "probability")
    )


def kmeans_per_organism(spark: SparkSession, folder: str) -> DataFrame:
    """Run cosine k-means (k=4) per organism on the counts of its full 3-shingle vocabulary."""
    sequences = read_table(spark, folder, "proteins").select(
        "entry", "organism", "sequence"
    )
    vocabularies = vocabularies_by_group(sequences, "organism", 3, max_size=None)
    vectors = vectorize_by_group(sequences, vocabularies, "organism", 3)
    return kmeans_by_group(drop_zero_vectors(vectors), "organism", 4, COSINE)


def kmeans_seed_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fit cosine k-means on 3-shingle counts with five seeds and compare to the lowest-cost fit."""
    vectors = read_stored_vectors(spark, folder, FeatureSetting(3))
    return refit.seed_stability(vectors, 4, COSINE, range(SEED, SEED + 5))


def recluster_without_tiny_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Bisect the 3-shingle count vectors, removing outliers until both clusters are large enough."""
    return peel_tiny_clusters(read_stored_vectors(spark, folder, FeatureSetting(3)))


def refine_saved_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain and save the k-means models; report each cluster's size, cost and centre shift."""
    vectors = read_stored_vectors(spark, folder)
    saved = read_table(spark, folder, "saved_centres")
    path = new_scratch_path(spark, "centres")
    refit.refit_centres(vectors, saved).write.parquet(path)
    refined = spark.read.parquet(path)
    costs = cluster_costs(
        assign_to_centres(repartition_small_scan(vectors), refined), refined
    ).drop("model_cost")
    return costs.join(refit.centre_shifts(saved, refined), CLUSTER)


def refine_saved_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain and save the mixtures; report component statistics and convergence metrics."""
    saved = read_table(spark, folder, "saved_mixtures")
    path = new_scratch_path(spark, "mixtures")
    refined, report = refit.refit_mixtures(read_stored_vectors(spark, folder), saved)
    refined.write.parquet(path)
    mean_sum = aggregate("mean", lit(0.0), lambda acc, x: acc + x)
    return report.join(spark.read.parquet(path), CLUSTER).select(
        *CLUSTER,
        snap_to_zero("weight").alias("weight"),
        snap_to_zero(mean_sum).alias("mean_sum"),
        "size",
        col("iterations").alias("rounds"),
        snap_to_zero("log_likelihood").alias("log_likelihood"),
    )


def approx_kmeans_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the saved k-means models with early stopping and assign the vectors to clusters."""
    saved = read_table(spark, folder, "saved_centres")
    assignments = refit.refit_and_assign(read_stored_vectors(spark, folder), saved)
    return assignments.select("model_id", "entry", "cluster", "centre_distance")
