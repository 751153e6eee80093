"""Queries that apply, evaluate, profile and compare saved models without refitting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from strandwise.execution import (
    run_concurrently,
    new_scratch_path,
    repartition_small_scan,
)
from strandwise.functions.text import token_count
from strandwise.operators import cluster_reports
from strandwise.operators.agreement import family_agreement, pairwise_agreement
from strandwise.operators.assign import assign_to_components, assign_to_leaves
from strandwise.operators.classify import classify_sequences
from strandwise.operators.families import suggest_families
from strandwise.operators.silhouette import (
    MEASURES,
    estimate_euclidean_silhouettes,
    mean_silhouette,
    silhouettes,
)
from strandwise.plans.grids import FeatureSetting, feature_grid
from strandwise.queries.inputs import (
    read_proteins,
    assign_with_saved_models,
    load_saved_vectorizer,
    read_stored_vectors,
    read_vocabulary_centres,
)
from strandwise.sources.tables import read_table


def assign_nearest_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stored vectors to the nearest centre in each saved k-means model for their set."""
    assignments = assign_with_saved_models(spark, folder)
    return assignments.select(
        "model_id", "entry", "entry_name", "cluster", "centre_distance"
    )


def assign_by_split_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stored vectors to a leaf in each saved bisecting k-means model for their set."""
    trees = read_table(spark, folder, "saved_trees")
    assignments = assign_to_leaves(
        repartition_small_scan(read_stored_vectors(spark, folder)), trees
    )
    return assignments.select(
        "model_id", "entry", "node", "cluster", "depth", "centre_distance"
    )


def assign_mixture_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored vector's most likely component and its probability per saved mixture."""
    mixtures = read_table(spark, folder, "saved_mixtures")
    assignments = assign_to_components(read_stored_vectors(spark, folder), mixtures)
    return assignments.select(
        "model_id", "entry", "cluster", "probability", "log_density"
    )


def distance_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the within-cluster cost for every cluster of each saved k-means model."""
    centres = read_table(spark, folder, "saved_centres")
    return cluster_reports.cluster_costs(
        assign_with_saved_models(spark, folder), centres
    )


def cluster_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cluster size statistics for each saved k-means model, including empty clusters."""
    return cluster_reports.size_stats(distance_cost(spark, folder))


def mixture_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log-likelihood of each saved mixture model on its feature set."""
    mixtures = read_table(spark, folder, "saved_mixtures")
    assignments = assign_to_components(read_stored_vectors(spark, folder), mixtures)
    return cluster_reports.log_likelihoods(assignments, mixtures)


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return one results row per saved k-means or bisecting model, comparable with new trials."""
    vectors = repartition_small_scan(read_stored_vectors(spark, folder))
    scorers = {
        "saved_centres": cluster_reports.score_centres,
        "saved_trees": cluster_reports.score_trees,
    }

    def score_models(table_name: str) -> DataFrame:
        return scorers[table_name](vectors, read_table(spark, folder, table_name))

    return DataFrame.union(
        *run_concurrently(spark, score_models, scorers, len(scorers))
    )


def silhouette_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean silhouette of the curated families per feature set and distance measure."""
    families = read_table(spark, folder, "family_labels").filter(isnotnull("family_id"))
    labelled = repartition_small_scan(read_stored_vectors(spark, folder)).join(
        families, "entry"
    )
    labelled = labelled.withColumnRenamed("family_id", "cluster")

    def compute_silhouette(measure: str) -> DataFrame:
        mean_scores = mean_silhouette(labelled, ["in_file"], measure)
        return mean_scores.withColumns(
            {"measure": lit(measure), "families": col("clusters")}
        )

    scores = DataFrame.union(
        *run_concurrently(spark, compute_silhouette, MEASURES, len(MEASURES))
    )
    return scores.select("in_file", "measure", "vectors", "families", "silhouette")


def silhouette_per_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's silhouette and nearest other cluster to identify poor assignments."""
    scores = silhouettes(assign_with_saved_models(spark, folder), ["model_id"])
    return scores.select("model_id", "entry", "cluster", "rival_cluster", "silhouette")


def approx_euclidean_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each saved model's unsquared Euclidean silhouette, which outliers affect less."""
    scores = estimate_euclidean_silhouettes(
        assign_with_saved_models(spark, folder), ["model_id"]
    )
    return scores.groupBy("model_id").agg(
        count("*").alias("vectors"), avg("silhouette").alias("silhouette_estimate")
    )


def approx_cluster_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each cluster's typical and extreme distance to its centre as outlier thresholds."""
    return cluster_reports.cluster_radii(assign_with_saved_models(spark, folder))


def classify_new_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Classify proteins with the saved vocabulary and k-means models and write the assignments."""
    path = new_scratch_path(spark, "assignments")
    assignments = _classify_with_saved_models(
        spark, folder, read_proteins(spark, folder)
    )
    assignments.select("model_id", "entry", "cluster", "centre_distance").write.parquet(
        path
    )
    return spark.read.parquet(path)


def cluster_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile lengths and organisms per cluster to check whether a model only groups by length."""
    proteins_with_length = read_proteins(spark, folder).withColumn(
        "length", token_count("sequence")
    )
    members = _classify_with_saved_models(spark, folder, proteins_with_length).dropna(
        subset="cluster"
    )
    return cluster_reports.length_profile(members)


def _classify_with_saved_models(
    spark: SparkSession, folder: str, sequences: DataFrame
) -> DataFrame:
    centres = read_vocabulary_centres(spark, folder)
    return classify_sequences(sequences, load_saved_vectorizer(spark, folder), centres)


def cluster_top_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's ten most distinctive 3-shingles to help experts interpret it."""
    assignments = assign_with_saved_models(spark, folder, *feature_grid([3]))
    vocabulary = read_table(spark, folder, "saved_vocabulary")
    return cluster_reports.distinguishing_terms(assignments, vocabulary)


def cluster_exemplars_and_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most and five least representative members of each cluster."""
    return cluster_reports.exemplars_and_outliers(
        assign_with_saved_models(spark, folder)
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise agreement between saved k-means models on their shared entries."""
    return pairwise_agreement(assign_with_saved_models(spark, folder))


def cluster_family_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute agreement between each saved k-means model's clusters and the curated families."""
    labels = read_table(spark, folder, "family_labels")
    return family_agreement(assign_with_saved_models(spark, folder), labels)


def family_seeded_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a family for each 4-shingle count vector that has no curated label."""
    vectors = repartition_small_scan(
        read_stored_vectors(spark, folder, FeatureSetting(4))
    )
    return suggest_families(vectors, read_table(spark, folder, "family_labels"))
