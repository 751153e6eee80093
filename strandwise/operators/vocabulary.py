"""Build vocabularies of the most frequent shingles, using each rank as the feature index.

Shingles are ranked by descending ``term_count``, then in code point order. MLlib's vectorizer
breaks ties arbitrarily, so its terms at the size limit vary by run; this ranking is deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    log2,
    spark_partition_id,
    struct,
    when,
)

from strandwise.errors import SettingError
from strandwise.execution import materialize, shuffle_partitions
from strandwise.functions.numbers import total
from strandwise.functions.text import explode_shingles
from strandwise.operators.ranking import row_number_per_group, top_n_rows
from strandwise.plans.grids import VOCABULARY_SIZE

_CODE_POINTS = 1 << 21
_RARE_COUNT = 32
_TIERS_PER_DOUBLING = 64
_SKETCH_BITS = 14
_MERGE_BUCKETS = 256


def count_shingles(
    sequences: DataFrame, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count shingle occurrences per ``group_cols``, returning ``term`` and ``term_count``."""
    terms = explode_shingles(
        sequences.filter(length("sequence") >= n), *group_cols, term=n
    )
    return terms.groupBy(*group_cols, "term").agg(F.count("*").alias("term_count"))


def rank_terms(counts: DataFrame, max_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``max_size`` most frequent terms with a zero-based ``term_index``."""
    if max_size < 1:
        raise SettingError(f"a vocabulary holds at least one term, not {max_size}")
    order = [desc("term_count"), asc("term")]
    index = (row_number_per_group([], *order) - 1).alias("term_index")
    return top_n_rows(counts, order, max_size).select(
        "term", index, *counts.drop("term").columns
    )


def fit_vocabulary(
    sequences: DataFrame, n: int, max_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build the vocabulary of ``sequences``: ``term``, ``term_index`` and ``term_count``."""
    return rank_terms(count_shingles(sequences, n), max_size)


def rank_terms_by_group(
    counts: DataFrame, group_col: str, max_size: int | None
) -> DataFrame:
    """Rank terms like :func:`rank_terms` per non-null ``group_col``, adding the group's ``width``.

    To avoid sorting a whole group in one task, terms are bucketed into tiers in rank order:
    frequent terms by narrow count ranges, and the many rare terms by count and first character.
    A term's index is the total size of the preceding tiers plus its rank within its own tier.
    """
    count = col("term_count")
    count_bucket = floor(log2(count) * _TIERS_PER_DOUBLING)
    first_code_point = when(count < _RARE_COUNT, F.ascii("term")).otherwise(0)
    tiered = counts.withColumn("tier", first_code_point - count_bucket * _CODE_POINTS)
    group_window = Window.partitionBy(group_col)
    size_limit = lit(max_size).cast("bigint")
    tier_offsets = (
        tiered.groupBy(group_col, "tier")
        .count()
        .select(
            group_col,
            "tier",
            (F.sum("count").over(group_window.orderBy("tier")) - col("count")).alias(
                "ahead"
            ),
            least(F.sum("count").over(group_window), size_limit)
            .cast("int")
            .alias("width"),
        )
        .filter(col("ahead") < col("width"))
    )
    rank_in_tier = row_number_per_group([group_col, "tier"], count.desc(), "term")
    ranked = tiered.join(tier_offsets, [group_col, "tier"]).withColumn(
        "index", col("ahead") + rank_in_tier - 1
    )
    return ranked.filter(col("index") < col("width")).select(
        *counts.columns, col("index").cast("int").alias("term_index"), "width"
    )


def compare_vocabularies(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Label every term in either vocabulary as ``new``, ``gone``, ``same`` or ``moved``."""

    def prefix_columns(vocabulary: DataFrame, prefix: str) -> DataFrame:
        terms = vocabulary.select("term", "term_index", "term_count")
        return terms.toDF("term", f"{prefix}_index", f"{prefix}_count")

    status = (
        when(col("saved_index").isNull(), "new")
        .when(col("fresh_index").isNull(), "gone")
        .when(col("saved_index") == col("fresh_index"), "same")
        .otherwise("moved")
    )
    joined = prefix_columns(saved, "saved").join(
        prefix_columns(fresh, "fresh"), "term", "full"
    )
    return joined.withColumn("status", status)


def estimate_distinct_shingles(
    sequences: DataFrame, shingle_sizes: Sequence[int], group_col: str
) -> DataFrame:
    """Count shingle occurrences and estimate distinct counts with HyperLogLog (about 1% error).

    Each shingle length has one row per ``group_col`` value and one whose ``scope`` is ``all``.
    """
    # Sketch aggregation falls back to sorting when a task has many keys. Range partitioning keeps
    # the number of groups per task low and splits large groups across tasks.
    partitioned = sequences.repartitionByRange(
        shuffle_partitions(sequences.sparkSession), group_col, "entry"
    )
    terms = explode_shingles(
        partitioned, group_col, **{f"term_{n}": n for n in shingle_sizes}
    )
    agg_exprs = [
        struct(
            lit(n).alias("n_shingles"),
            F.count(f"term_{n}").alias("occurrences"),
            hll_sketch_agg(col(f"term_{n}").cast("binary"), _SKETCH_BITS).alias(
                "sketch"
            ),
        )
        for n in shingle_sizes
    ]
    groups = terms.groupBy(group_col).agg(array(*agg_exprs).alias("n"))
    sketches = materialize(
        groups.select(lit(group_col).alias("scope"), group_col, inline("n"))
    )
    overall = sketches.groupBy("n_shingles").agg(
        lit("all").alias("scope"),
        total("occurrences").alias("occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = hll_sketch_estimate("sketch").alias("distinct_estimate")
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.select("n_shingles", "scope", group_col, "occurrences", estimate)


def estimate_frequent_shingles(
    sequences: DataFrame, n: int, inverse_support: int = 10_000
) -> DataFrame:
    """Find shingles with relative frequency >= ``1 / inverse_support`` using a mergeable sketch.

    There are no false negatives, shingles at half the threshold or below are never reported, and
    counts are overestimated by at most half the threshold. Only fixed-size sketches are shuffled.
    """
    # The sketch error is at most 2.625 / max_items_tracked of the total occurrences.
    max_items_tracked = math.ceil(2.625 * 2 * inverse_support)
    # Merge sketches in two stages so that no single task receives every partition's sketch.
    bucketed = sequences.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
    sketches = (
        explode_shingles(bucketed.filter(length("sequence") >= n), "lane", term=n)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
            F.count("*").alias("seen"),
        )
    )
    summary = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * inverse_support}) AS top"
        ),
        F.sum("seen").alias("total_occurrences"),
    )
    candidates = summary.select(
        inline("top").alias("term", "count_estimate"), "total_occurrences"
    )
    return candidates.filter(
        col("count_estimate") >= col("total_occurrences") / inverse_support
    )
