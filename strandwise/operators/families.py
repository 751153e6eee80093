"""Suggest a family for unlabelled vectors, using one centre per curated family."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, isnotnull, isnull, size, when

from strandwise.execution import collect_in_batches, materialize
from strandwise.functions.sparse import CELL_BYTES, SparseRows
from strandwise.operators.assign import search_in_batches
from strandwise.operators.blocks import as_single_feature_set
from strandwise.operators.cluster_sums import compute_cluster_sums

COSINE_DECIMALS = 9
_MATCH_SCHEMA = "shortfall double, family_id bigint, similarity double"


def suggest_families(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the nearest family by cosine similarity for each valid vector without a ``family_id``.

    A family's centre is the mean of its L2-normalized members. Similarities are compared at nine
    decimal places, and ties go to the lower family ID. The suggestion is null if none is positive.
    """
    joined = as_single_feature_set(vectors.select("entry", "features")).join(
        labels, "entry", "left"
    )
    labelled = joined.filter(isnotnull("family_id"))
    unlabelled = joined.filter(isnull("family_id"))
    centres = materialize(
        compute_cluster_sums(labelled, ["in_file", "family_id"], unit=True)
    )
    batches = collect_in_batches(
        centres, ["family_id"], size("features.values") * CELL_BYTES
    )
    best_match = array_min("findings")
    suggestion = when(best_match["similarity"] > 0, best_match)
    return search_in_batches(
        unlabelled, "in_file", batches, _find_most_similar_family, _MATCH_SCHEMA
    ).select(
        "entry", *(suggestion[name].alias(name) for name in ("family_id", "similarity"))
    )


def _find_most_similar_family(rows: SparseRows, families: pa.Table) -> list[np.ndarray]:
    similarities = rows.unit.dots(SparseRows.from_arrow(families["features"]).unit)
    distances = 1 - similarities.round(COSINE_DECIMALS)
    best_idx = np.arange(len(rows)), distances.argmin(axis=1)
    return [
        distances[best_idx],
        families["family_id"].to_numpy()[best_idx[1]],
        similarities[best_idx],
    ]
