"""Number and rank rows within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from strandwise.execution import materialize, shuffle_partitions

MERGED_LISTS = 16
_ROW_INDEX_MASK = (1 << 33) - 1


def row_number_per_group(group_cols: Sequence[str], *order_by: Column | str) -> Column:
    """Return 1-based row numbers per group. Intended for small, already aggregated groups."""
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit in every task before the shuffle, so skewed groups are safe.
    """
    return df.withColumn(rank_col, row_number_per_group(group_cols, *order_by)).filter(
        col(rank_col) <= n
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows of a shuffled DataFrame, where ``n`` may be large.

    A plain limit sends the top rows of every partition, possibly the whole dataset, to one task.
    Here the per-partition results are first merged in a tree, ``MERGED_LISTS`` at a time.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    index_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    while num_partitions > MERGED_LISTS:
        num_partitions = max(MERGED_LISTS, num_partitions // MERGED_LISTS)
        indexed = df.sortWithinPartitions(*order_by).withColumn(
            "_place", index_in_partition
        )
        df = (
            indexed.filter(col("_place") < n).drop("_place").repartition(num_partitions)
        )
    return df.orderBy(*order_by).limit(n)


def add_distributed_rank(
    df: DataFrame, group_col: str, sort_key: Column, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the same group with a smaller ``sort_key``.

    A window would sort each group in a single task. Instead, rows are range-partitioned evenly,
    ranked within each partition, and offset using a summary with one row per partition and group.
    Ties are spread across partitions by row position, so ``df`` must have a deterministic row
    order, as when it is read from files or a checkpoint.
    """
    keyed = df.select("*", struct(group_col).alias("_group"), sort_key.alias("_key"))
    repartitioned = keyed.repartitionByRange(
        "_group", "_key", monotonically_increasing_id()
    )
    with_partition_id = materialize(
        repartitioned.withColumn("_slice", spark_partition_id())
    )

    local_rank = F.rank().over(Window.partitionBy("_group", "_slice").orderBy("_key"))
    ranked = with_partition_id.withColumn("_place", local_rank)
    partition_stats = ranked.groupBy("_group", "_slice").agg(
        count("*").alias("rows"),
        F.min("_key").alias("first_key"),
        F.max("_key").alias("last_key"),
        F.max("_place").alias("last_place"),
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    continues_tie = col("first_key").eqNullSafe(lag("last_key").over(window))
    partition_stats = partition_stats.withColumns(
        {"_ahead": F.sum("rows").over(window) - col("rows"), "continues": continues_tie}
    )
    last_key_starts_here = ~col("continues") | (col("last_place") > 1)
    last_rank = when(last_key_starts_here, col("_ahead") + col("last_place"))
    previous_rank = F.max(last_rank).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_stats.select(
        "_group",
        "_slice",
        "_ahead",
        when(col("continues"), previous_rank).alias("_carried"),
    )

    rank = coalesce(
        when(col("_place") == 1, col("_carried")), col("_ahead") + col("_place")
    )
    return ranked.join(offsets, ["_group", "_slice"]).select(
        *df.columns, rank.alias(rank_col)
    )
