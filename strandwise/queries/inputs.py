"""Shared helpers that load and prepare query inputs from a data folder."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strandwise.execution import run_concurrently, repartition_small_scan
from strandwise.operators.assign import assign_to_centres
from strandwise.operators.validation import filter_usable_vectors
from strandwise.operators.vectorize import Vectorizer
from strandwise.plans.grids import SHINGLE_SIZES, FeatureSetting
from strandwise.sources.tables import read_table

# Path prefix that stored vectors and saved models use to identify their feature sets.
LOGICAL_DATA_ROOT = "/data"
# The feature set that the saved vocabulary produces.
SAVED_SETTING = FeatureSetting(3)


def read_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Read the proteins table without its large annotation columns."""
    proteins = read_table(spark, folder, "proteins")
    return repartition_small_scan(
        proteins.select("entry", "entry_name", "organism", "sequence")
    )


def read_stored_vectors(
    spark: SparkSession, folder: str, *settings: FeatureSetting
) -> DataFrame:
    """Read usable vectors from the given feature sets, or from all sets if none are given."""
    vectors = read_table(spark, folder, "feature_vectors")
    if settings:
        vectors = vectors.filter(
            col("in_file").isin([s.path(LOGICAL_DATA_ROOT) for s in settings])
        )
    return filter_usable_vectors(vectors)


def assign_with_saved_models(
    spark: SparkSession, folder: str, *settings: FeatureSetting
) -> DataFrame:
    """Assign stored vectors to the nearest centre in each saved k-means model for their set."""
    vectors = repartition_small_scan(read_stored_vectors(spark, folder, *settings))
    return assign_to_centres(vectors, read_table(spark, folder, "saved_centres"))


def load_saved_vectorizer(spark: SparkSession, folder: str) -> Vectorizer:
    """Create a vectorizer from the saved vocabulary."""
    return Vectorizer(read_table(spark, folder, "saved_vocabulary"), SAVED_SETTING.n)


def read_vocabulary_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved k-means centres for count vectors built with the saved vocabulary."""
    centres = read_table(spark, folder, "saved_centres")
    return centres.filter(col("in_file") == SAVED_SETTING.path(LOGICAL_DATA_ROOT))


def for_each_shingle_size(
    spark: SparkSession, query_fn: Callable[[int], DataFrame]
) -> DataFrame:
    """Union ``query_fn(n)`` over the default shingle sizes, adding an ``n_shingles`` column."""

    def run_for_size(n: int) -> DataFrame:
        return query_fn(n).select(lit(n).alias("n_shingles"), "*")

    results = run_concurrently(spark, run_for_size, SHINGLE_SIZES, len(SHINGLE_SIZES))
    return reduce(DataFrame.union, results)
