"""Online k-means: update saved centres from each micro-batch of sequences without a full refit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from strandwise.execution import cached, limit_arrow_batch_size
from strandwise.functions.settings import COSINE
from strandwise.functions.vectors import scale_vector, squared_norm, vector_fields
from strandwise.operators.assign import assign_to_centres
from strandwise.operators.blocks import as_single_feature_set
from strandwise.operators.cluster_reports import CLUSTER
from strandwise.operators.cluster_sums import compute_cluster_sums
from strandwise.operators.vectorize import Vectorizer, drop_zero_vectors
from strandwise.sources.keyed_table import KeyedTable
from strandwise.streaming.changes import deduplicate_arrivals
from strandwise.streaming.sinks import computed, start


def follow_centres(
    changes: DataFrame,
    vectorizer: Vectorizer,
    centres: DataFrame,
    output_folder: str,
    *,
    prior_weight: float = 100.0,
    decay: float = 1.0,
    every: str | None = None,
) -> StreamingQuery:
    """Update a table of centres, keyed by model and cluster, with each micro-batch.

    Each initial centre has the weight of ``prior_weight`` sequences. Weights are multiplied by
    ``decay`` before each micro-batch: 1 disables decay, and lower values let centres drift faster.
    Every version of the table is a valid table of saved centres.
    """
    table = KeyedTable(changes.sparkSession, output_folder, CLUSTER, expire=True)
    if not table.version():
        initial_columns = {
            "centre": vector_fields(centres, "centre"),
            "weight": lit(float(prior_weight)),
            "arrivals": lit(0).cast("bigint"),
            "arrival_cost": lit(0.0),
        }
        table.create(centres.withColumns(initial_columns))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Configure both sessions: the micro-batch has its own, while the table uses the stream's.
        with (
            limit_arrow_batch_size(batch.sparkSession),
            limit_arrow_batch_size(changes.sparkSession),
            computed(batch),
            cached(vectorizer.transform(batch).select("features")) as vectors,
        ):
            updated = update_centres(
                table.read(batch_id + 1), drop_zero_vectors(vectors), decay
            )
            table.upsert(updated, batch_id + 2)

    return start(deduplicate_arrivals(changes), upsert_batch, output_folder, every)


def update_centres(
    centres: DataFrame, vectors: DataFrame, decay: float = 1.0
) -> DataFrame:
    """Update each centre to the weighted mean of itself and the ``vectors`` assigned to it.

    ``arrivals`` accumulates the number of assigned vectors, and ``arrival_cost`` accumulates their
    distances to the centre before the update.
    """
    centres = centres.withColumn("weight", col("weight") * decay)
    assigned = assign_to_centres(
        as_single_feature_set(vectors), as_single_feature_set(centres)
    )
    costs = assigned.groupBy(CLUSTER).agg(F.sum("centre_distance").alias("cost"))

    vector = vector_fields(assigned)
    factor = when(col("distance") == COSINE, 1 / sqrt(squared_norm(vector))).otherwise(
        1.0
    )
    members = assigned.join(centres.select(*CLUSTER, "distance"), CLUSTER).select(
        *CLUSTER, scale_vector(vector, factor).alias("features")
    )
    weighted_centres = centres.select(
        *CLUSTER, scale_vector(col("centre"), col("weight")).alias("features")
    )
    sums = compute_cluster_sums(members.union(weighted_centres), CLUSTER)

    arrival_count = col("size") - 1
    weight = col("weight") + arrival_count
    new_centre = when(
        arrival_count > 0, scale_vector(col("features"), 1 / weight)
    ).otherwise(col("centre"))
    updates = {
        "centre": new_centre,
        "weight": weight,
        "arrivals": col("arrivals") + arrival_count,
        "arrival_cost": col("arrival_cost") + zeroifnull("cost"),
    }
    joined = centres.join(sums, CLUSTER).join(costs, CLUSTER, "left")
    return joined.withColumns(updates).select(centres.columns)
