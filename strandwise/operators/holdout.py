"""Evaluate the number of clusters by prediction strength (Tibshirani and Walther, 2005)."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from strandwise.execution import (
    join_lookup,
    broadcast_budget,
    batch_by_size,
    materialize,
)
from strandwise.functions.settings import COSINE
from strandwise.functions.sparse import CELL_BYTES
from strandwise.functions.vectors import nonzero_positions, vector_fields
from strandwise.models import CentreModel
from strandwise.operators.assign import apply_models, renumber_clusters
from strandwise.operators.blocks import VectorBlocks
from strandwise.operators.kmeans import fit_kmeans
from strandwise.plans.grids import CLUSTER_COUNTS, SEED, Trial

_HASH_BUCKETS = 1 << 16


def prediction_strength(
    vectors: DataFrame,
    ks: Sequence[int] = CLUSTER_COUNTS,
    distance: str = COSINE,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means to each random half of the usable vectors and predict the other half.

    Returns one row per ``k`` and ``entry`` with its ``half``, its ``cluster`` in that half, and the
    ``predicted_cluster`` from the other half's model. The ``strength`` of a k is the minimum, over
    all clusters, of the fraction of member pairs predicted to share a cluster. The largest k with
    a strength above 0.8 is a good choice.
    """
    halves = materialize(_split_into_halves(vectors, seed))
    with VectorBlocks.of(halves) as blocks:
        trials = [
            Trial(half, distance, k, seed=seed) for half in blocks.sets for k in ks
        ]
        fits = fit_kmeans(blocks, trials)
    models = {(int(trial.in_file), trial.k): fit.model for trial, fit in fits.items()}

    assigners = {
        key: CentreModel(distance, m.width, m.centres) for key, m in models.items()
    }
    fitted = _assign_within_halves(halves, assigners).withColumn(
        "as_fitted", col("cluster")
    )
    fitted = renumber_clusters(fitted, "half", "k")
    orders = defaultdict(list)
    for row in sorted(
        fitted.select("cluster", "half", "k", "as_fitted").distinct().collect()
    ):
        orders[row.half, row.k].append(row.as_fitted)
    predictors = {
        (1 - half, k): CentreModel(
            distance, model.width, model.means.take(orders[half, k])
        )
        for (half, k), model in models.items()
    }
    predicted = _assign_within_halves(halves, predictors).withColumnRenamed(
        "cluster", "predicted_cluster"
    )
    joined = materialize(
        fitted.drop("as_fitted").join(predicted, ["k", "entry", "half"], "left")
    )

    contingency = joined.groupBy("k", "half", "cluster", "predicted_cluster").count()
    count = col("count").cast("double")
    size = F.sum("count").cast("double")
    pair_fraction = try_divide(F.sum(count * (count - 1)), size * (size - 1)).alias(
        "share"
    )
    scores = contingency.groupBy("k", "half", "cluster").agg(pair_fraction)
    return join_lookup(
        joined, scores.groupBy("k").agg(F.min("share").alias("strength")), ["k"]
    )


def _split_into_halves(vectors: DataFrame, seed: int) -> DataFrame:
    """Split the vectors at the median of a content hash, storing the half in ``in_file``."""
    vector = vector_fields(vectors)
    row_hash = xxhash64(
        lit(seed), nonzero_positions(vector), array_remove(vector["values"], 0.0)
    )
    hashed = vectors.select("entry", vector.alias("features"), row_hash.alias("code"))
    bucket = pmod("code", lit(_HASH_BUCKETS)).alias("lot")
    counts = hashed.select("code").distinct().groupBy(bucket).count().toArrow()
    cumulative = np.bincount(
        counts["lot"].to_numpy(), counts["count"].to_numpy(), _HASH_BUCKETS
    ).cumsum()
    median = int(np.abs(2 * cumulative - cumulative[-1]).argmin())
    return hashed.withColumn("in_file", when(bucket > median, "1").otherwise("0")).drop(
        "code"
    )


def _assign_within_halves(
    halves: DataFrame, models: Mapping[tuple[int, int], CentreModel]
) -> DataFrame:
    """Assign each vector a ``cluster`` for every ``k``, using the models keyed by its half."""

    def iter_model_batches() -> Iterator[dict]:
        budget = broadcast_budget(halves.sparkSession) // CELL_BYTES
        for keys in batch_by_size(
            models, lambda key: len(models[key].centres.values), budget
        ):
            batch = defaultdict(dict)
            for half, k in keys:
                batch[str(half)][k] = models[half, k]
            yield batch

    assigned = apply_models(halves, iter_model_batches(), CentreModel)
    half = col("in_file").cast("int").alias("half")
    return assigned.select(col("model_id").alias("k"), "entry", half, "cluster")
