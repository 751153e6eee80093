"""Assign raw sequences to existing clusters using a saved vocabulary and saved k-means models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from strandwise.errors import DimensionError
from strandwise.functions.vectors import is_zero, vector_fields, vector_width
from strandwise.operators.assign import assign_to_centres
from strandwise.operators.blocks import as_single_feature_set
from strandwise.operators.vectorize import Vectorizer


def classify_sequences(
    sequences: DataFrame, vectorizer: Vectorizer, centres: DataFrame
) -> DataFrame:
    """Return one cluster assignment per sequence and model in ``centres``.

    ``cluster`` and ``centre_distance`` are null for a sequence with no shingle in the vocabulary.
    """
    widths = centres.withColumn("width", vector_width(vector_fields(centres, "centre")))
    if (
        mismatch := widths.filter(col("width") != vectorizer.width)
        .drop("centre")
        .first()
    ):
        raise DimensionError(
            f"model {mismatch.model_id} has width {mismatch.width}, the vocabulary {vectorizer.width}"
        )
    assignments = assign_to_centres(
        as_single_feature_set(vectorizer.transform(sequences)),
        as_single_feature_set(centres),
    )
    has_features = ~is_zero(vector_fields(assignments))
    result_cols = (
        when(has_features, col(name)).alias(name)
        for name in ("cluster", "centre_distance")
    )
    return assignments.select(*sequences.columns, "model_id", *result_cols)
