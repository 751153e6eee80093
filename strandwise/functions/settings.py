"""Model and distance names, and helpers for building and parsing feature set file names."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_extract, substring_index, when

# Model and distance names used in results tables.
KMEANS = "KMeans"
BISECTING = "BisectingKMeans"
MIXTURE = "GaussianMixture"
MODELS = (KMEANS, BISECTING, MIXTURE)
COSINE = "cosine"
EUCLIDEAN = "euclidean"
DISTANCES = (COSINE, EUCLIDEAN)
NO_DISTANCE = "N/A"

# Feature set file name template: shingle size, dense or sparse, binary or count.
FEATURE_SET_NAME = "df_%d-shingles_%s-%s-vectors.parquet"


def feature_set_name(n: Column, dense: Column, binary: Column) -> Column:
    """Build the feature set file name for the given settings."""
    storage = when(dense, "dense").otherwise("sparse")
    weighting = when(binary, "binary").otherwise("count")
    return format_string(FEATURE_SET_NAME, n, storage, weighting)


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def shingle_size(path: Column | str) -> Column:
    """Parse the shingle size from the file name, ignoring directories. Return null if absent."""
    return regexp_extract(base_name(path), "([0-9]+)-shingles", 1).try_cast("int")


def is_binary_set(path: Column | str) -> Column:
    """Check whether a feature set's file name indicates binary rather than count vectors."""
    return base_name(path).contains("binary-vectors")


def is_sparse_set(path: Column | str) -> Column:
    """Check whether a feature set's file name indicates sparse storage."""
    return base_name(path).contains("sparse")


def model_label(model: Column) -> Column:
    """Normalize a model name or class repr to its short name, or null if unrecognized."""
    return (
        when(model.contains(f"clustering.{KMEANS}"), KMEANS)
        .when(model.contains(f"clustering.{BISECTING}"), BISECTING)
        .when(model.isin(*MODELS), model)
    )
