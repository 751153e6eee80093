"""Select initial centres from the input vectors and report their cluster sizes and costs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from strandwise.errors import TooFewVectorsError
from strandwise.execution import join_lookup, create_report_df
from strandwise.functions.numbers import snap_to_zero
from strandwise.functions.settings import DISTANCES
from strandwise.functions.sparse import SparseRows
from strandwise.models import CentreModel
from strandwise.operators.assign import apply_models
from strandwise.operators.blocks import VectorBlocks
from strandwise.operators.cluster_reports import CLUSTER
from strandwise.operators.seeding import initialize_centres
from strandwise.plans.grids import SEED, Trial
from strandwise.sources.saved_models import load_centres, models_table

DISTANCE_DECIMALS = 9


def choose_initial_centres(vectors: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Select ``k`` well-separated usable vectors for each ``in_file`` and distance measure.

    Every vector is considered, so even a very small distant group gets a centre. Fewer centres are
    returned only if every vector coincides with one. The result is a saved-centres table that can
    initialize ``refit_centres``; clusters are numbered in order of the extra ``entry`` column.
    """
    spark = vectors.sparkSession
    with VectorBlocks.of(vectors) as blocks:
        trials = [
            Trial(name, metric, k, seed=seed)
            for name in blocks.sets
            for metric in DISTANCES
        ]
        if not trials:
            raise TooFewVectorsError("there are no vectors to choose from")
        initial_centres = initialize_centres(blocks, trials, among_vectors=True)
    keys = np.concatenate(
        [centres.keys for centres in initial_centres.values()]
    ).tolist()
    keyed_entries = vectors.select(xxhash64("entry").alias("key"), "entry")
    entry_by_key = dict(
        keyed_entries.filter(col("key").isin(keys)).distinct().collect()
    )

    models = {name: {} for name in blocks.sets}
    entry_rows = []
    for model_id, (trial, centres) in enumerate(initial_centres.items()):
        entries, order = zip(
            *sorted((entry_by_key[key], i) for i, key in enumerate(centres.keys))
        )
        width = blocks.sets[trial.in_file].width
        models[trial.in_file][model_id] = CentreModel(
            trial.distance, width, centres.take(order)
        )
        entry_rows += [
            {"model_id": model_id, "cluster": i, "entry": e}
            for i, e in enumerate(entries)
        ]
    schema = f"model_id bigint, cluster int, entry {dict(vectors.dtypes)['entry']}"
    return models_table(spark, models).join(
        create_report_df(spark, entry_rows, schema), CLUSTER
    )


def describe_initial_centres(
    vectors: DataFrame, initial_centres: DataFrame
) -> DataFrame:
    """Return ``size`` and ``cluster_cost`` for each centre from :func:`choose_initial_centres`."""
    model_batches = (
        {
            name: {i: _RoundedDistanceModel(**vars(m)) for i, m in by_id.items()}
            for name, by_id in batch.items()
        }
        for batch in load_centres(initial_centres)
    )
    cost = snap_to_zero(F.sum("centre_distance")).alias("cluster_cost")
    clusters = apply_models(vectors, model_batches, CentreModel).groupBy(CLUSTER)
    totals = clusters.agg(count("*").alias("size"), cost)
    return join_lookup(totals, initial_centres.drop("centre"), CLUSTER).select(
        "in_file", "distance", "cluster", "entry", "size", "cluster_cost"
    )


class _RoundedDistanceModel(CentreModel):
    """Rounds distances before comparing them, as a vector is often equidistant from two centres."""

    def nearest_in(
        self, distances: np.ndarray, vectors: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = distances.round(DISTANCE_DECIMALS).argmin(axis=1)
        return labels, distances[np.arange(len(labels)), labels]
