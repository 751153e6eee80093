"""Fit a model, save it as a table, and check that the saved model gives the same assignments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr

from strandwise.errors import TooFewVectorsError
from strandwise.functions.settings import BISECTING, KMEANS, MIXTURE
from strandwise.functions.vectors import dense_values, vector_fields
from strandwise.models import Model
from strandwise.operators import assign
from strandwise.operators.bisecting import bisecting_kmeans
from strandwise.operators.kmeans import kmeans
from strandwise.operators.mixtures import gaussian_mixture
from strandwise.plans.grids import Trial
from strandwise.sources.saved_models import models_table

_ASSIGN_BY_MODEL = {
    KMEANS: assign.assign_to_centres,
    BISECTING: assign.assign_to_leaves,
    MIXTURE: assign.assign_to_components,
}


def fit_and_save(
    vectors: DataFrame, trial: Trial, path: str, model_id: int = 1
) -> DataFrame:
    """Fit ``trial`` on its feature set's usable vectors and save it as a new table at ``path``.

    Returns the reloaded rows, each with the number of vectors the saved model assigns to it
    (``size``) and how many of those the fitted model assigned to a different cluster (``moved``).
    """
    spark = vectors.sparkSession
    vectors = vectors.filter(col("in_file") == trial.in_file)
    model = _fit(vectors, trial)
    models_table(spark, {trial.in_file: {model_id: model}}).write.parquet(path)
    saved = spark.read.parquet(path)

    expected = assign.assign_clusters(model, vectors).withColumnRenamed(
        "cluster", "as_fitted"
    )
    assignments = _ASSIGN_BY_MODEL[trial.model](expected, saved)
    group_key = "cluster"
    if trial.model == BISECTING:
        path_to_root = expr("transform(sequence(0, depth), up -> shiftright(node, up))")
        assignments = assignments.withColumn("node", explode(path_to_root))
        group_key = "node"
    mismatch_count = count_if(col("cluster") != col("as_fitted")).alias("moved")
    counts = assignments.groupBy(group_key).agg(
        count("*").alias("size"), mismatch_count
    )
    return saved.join(counts, group_key, "left").fillna(0, ["size", "moved"])


def _fit(vectors: DataFrame, trial: Trial) -> Model:
    if trial.model == KMEANS:
        return kmeans(vectors, trial.k, trial.distance, trial.seed)
    if trial.model == BISECTING:
        model = bisecting_kmeans(vectors, trial.k, trial.distance, trial.seed)
        n_unique = model.k
    else:
        model = gaussian_mixture(vectors, trial.k, trial.seed).model
        n_unique = (
            vectors.select(dense_values(vector_fields(vectors))).distinct().count()
        )
    if n_unique < trial.k:
        raise TooFewVectorsError(
            f"cannot form {trial.k} clusters from {n_unique} distinct vectors"
        )
    return model
