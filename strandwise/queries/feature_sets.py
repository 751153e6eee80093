"""Queries that validate, transform and scale stored feature sets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, size

from strandwise.execution import new_scratch_path, repartition_small_scan
from strandwise.functions.vectors import explode_cells, nonzero_count, vector_fields
from strandwise.jobs.featurize import store_dense
from strandwise.operators import validation
from strandwise.operators.projection import principal_components, project
from strandwise.operators.scaling import minmax_scale_cells
from strandwise.plans.grids import FeatureSetting
from strandwise.queries.inputs import LOGICAL_DATA_ROOT, read_stored_vectors
from strandwise.sources.feature_sets import read_features, write_features
from strandwise.sources.saved_models import models_table
from strandwise.sources.tables import read_table

log = logging.getLogger(__name__)


def read_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size, data quality and sparsity of each stored feature set before a sweep."""
    return validation.describe_sets(read_table(spark, folder, "feature_vectors"))


def drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total rows and the rows unusable for clustering in each stored feature set."""
    return validation.drop_report(read_table(spark, folder, "feature_vectors"))


def drop_empty_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable vector's non-zero count and log dropped row counts per feature set."""
    for in_file, total_rows, dropped_rows in drop_report(
        spark, folder
    ).toLocalIterator():
        log.info("%s: dropped %d of %d rows", in_file, dropped_rows, total_rows)
    vectors = read_stored_vectors(spark, folder)
    nonzeros = nonzero_count(vector_fields(vectors)).alias("nonzeros")
    return vectors.select("in_file", "entry", "entry_name", nonzeros)


def densify_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 3-shingle counts as dense vectors and return statistics for each written vector."""
    path = FeatureSetting(3, dense=True).path(new_scratch_path(spark, "features"))
    store_dense(
        repartition_small_scan(read_stored_vectors(spark, folder, FeatureSetting(3))),
        path,
    )
    dense_vectors = read_features(spark, path)
    vectors_with_size = dense_vectors.withColumn(
        "stored_values", size(vector_fields(dense_vectors)["values"])
    )
    group_cols = "entry", "entry_name", "stored_values"
    return (
        explode_cells(vectors_with_size, *group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").cast("int").alias("nonzeros"),
            F.sum("value").alias("value_sum"),
            F.sum(col("value") * col("position")).alias("weighted_sum"),
        )
    )


def minmax_scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale the 3-shingle counts to [0, 1] and return one row per non-zero value."""
    return minmax_scale_cells(
        repartition_small_scan(read_stored_vectors(spark, folder, FeatureSetting(3)))
    )


def reduce_feature_width(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return 16 principal component scores for each binary 3-shingle vector.

    The mean and components are also saved so the same projection can be applied to new vectors.
    """
    setting = FeatureSetting(3, binary=True)
    output_dir = new_scratch_path(spark, "reduced")
    vectors = read_stored_vectors(spark, folder, setting)
    projection = principal_components(vectors, 16)
    projection_df = models_table(
        spark, {setting.path(LOGICAL_DATA_ROOT): {0: projection}}
    )
    projection_df.write.parquet(f"{output_dir}/projection.parquet")
    write_features(
        project(projection, repartition_small_scan(vectors)),
        f"{output_dir}/scores.parquet",
    )
    projected_vectors = read_features(spark, f"{output_dir}/scores.parquet")
    scores = vector_fields(projected_vectors)["values"]
    return projected_vectors.select(
        "entry", posexplode(scores).alias("component", "score")
    )
