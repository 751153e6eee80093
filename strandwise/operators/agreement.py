"""Compare clusterings of the same entries using contingency tables."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    grouping_id,
    inline,
    isnotnull,
    log,
    sort_array,
    struct,
    try_divide,
    when,
)

from strandwise.functions.numbers import snap_to_zero

# ``grouping_id`` values for the aggregation levels of a contingency table of labels a and b.
_CELLS, _BY_A, _BY_B, _WHOLE = range(4)


def pairwise_agreement(
    assignments: DataFrame, model_col: str = "model_id"
) -> DataFrame:
    """Compute the Rand and adjusted Rand index for each model pair sharing at least two entries.

    Entries with the same cluster in every model are pre-aggregated before models are paired.
    """
    labels = sort_array(collect_list(struct(model_col, "cluster"))).alias("labels")
    label_counts = assignments.groupBy("entry").agg(labels).groupBy("labels").count()
    contingency = (
        label_counts.select("count", "labels", inline("labels").alias("model_a", "a"))
        .select("count", "model_a", "a", inline("labels").alias("model_b", "b"))
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b", "a", "b")
        .agg(F.sum("count").alias("count"))
    )
    size = col("size").cast("decimal(18, 0)")
    both, a, b, pairs = (
        _sum_at_level(level, size * (size - 1))
        for level in (_CELLS, _BY_A, _BY_B, _WHOLE)
    )
    rand_index = try_divide((pairs - a - b + both + both).cast("double"), pairs)
    expected = a.cast("double") * b / pairs
    is_undefined = (a == b) & ((a == 0) | (a == pairs))
    adjusted_index = (both - expected) / ((a + b).cast("double") / 2 - expected)
    scores = _with_margins(contingency, "model_a", "model_b").agg(
        F.max("size").alias("entries"),
        snap_to_zero(rand_index).alias("rand_index"),
        snap_to_zero(when(is_undefined, 1.0).otherwise(adjusted_index)).alias(
            "adjusted_rand_index"
        ),
    )
    return scores.filter(col("entries") >= 2)


def family_agreement(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each model's purity and normalized mutual information against known ``family_id`` labels."""
    labelled = assignments.join(labels.filter(isnotnull("family_id")), "entry")
    contingency = labelled.groupBy("model_id", "cluster", "family_id").count()
    num_entries = F.max("size")
    num_clusters, num_families = (
        count_if(col("level") == level) for level in (_BY_A, _BY_B)
    )
    joint_entropy, cluster_entropy, family_entropy = (
        log(num_entries) - _sum_at_level(level, col("size") * log("size")) / num_entries
        for level in (_CELLS, _BY_A, _BY_B)
    )
    mutual_info = cluster_entropy + family_entropy - joint_entropy
    nmi = when(
        num_clusters * num_families > 1,
        2 * mutual_info / (cluster_entropy + family_entropy),
    )
    return _with_margins(
        contingency.toDF("model_id", "a", "b", "count"), "model_id"
    ).agg(
        num_entries.alias("entries"),
        num_clusters.alias("clusters"),
        num_families.alias("families"),
        (_sum_at_level(_BY_A, col("largest_cell")) / num_entries).alias("purity"),
        snap_to_zero(nmi.otherwise(1.0)).alias("nmi"),
    )


def _with_margins(contingency: DataFrame, *group_cols: str) -> GroupedData:
    """Compute cell, row, column and grand totals as ``size``, grouped by ``group_cols``."""
    grouping_sets = [
        [*group_cols, *label_cols] for label_cols in (["a", "b"], ["a"], ["b"], [])
    ]
    margins = contingency.groupingSets(grouping_sets, *group_cols, "a", "b").agg(
        grouping_id().alias("level"),
        F.sum("count").alias("size"),
        F.max("count").alias("largest_cell"),
    )
    return margins.groupBy(*group_cols)


def _sum_at_level(level: int, value: Column) -> Column:
    return F.sum(when(col("level") == level, value))
