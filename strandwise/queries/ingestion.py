"""Queries that read, validate and repartition inputs and incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, spark_partition_id

from strandwise.execution import new_scratch_path
from strandwise.functions.settings import base_name
from strandwise.functions.vectors import format_counts, vector_fields
from strandwise.jobs.updates import (
    STATE_COLUMNS,
    Collection,
    LatestResults,
    LiveFeatureSet,
    ShingleCounts,
)
from strandwise.operators.sequences import rebalance, select_sequences
from strandwise.queries.inputs import read_proteins, load_saved_vectorizer
from strandwise.sources import exports
from strandwise.sources.results import RESULT_COLUMNS, union_results
from strandwise.sources.tables import read_table
from strandwise.streaming.replay import split_by_time

# Two partitions per core on a small cluster (3 executors with 3 cores each).
SHARDS = 18


def read_sequence_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived exports to files and parse their records using each file's header."""
    exports_dir = new_scratch_path(spark, "exports")
    exports.write_exports(read_table(spark, folder, "export_lines"), exports_dir)
    return exports.read_sequences(spark, exports_dir).withColumn(
        "file_name", base_name("file_name")
    )


def quarantine_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split export lines into sequence and quarantine tables and return the quarantined rows."""
    output_dir = new_scratch_path(spark, "checked-exports")
    validated_lines = exports.validate_lines(read_table(spark, folder, "export_lines"))
    exports.select_valid_records(validated_lines).write.parquet(
        f"{output_dir}/sequences"
    )
    exports.select_rejected_lines(validated_lines).write.parquet(
        f"{output_dir}/quarantine"
    )
    return spark.read.parquet(f"{output_dir}/quarantine")


def rebalance_sequences(
    spark: SparkSession, folder: str, shards: int = SHARDS
) -> DataFrame:
    """Repartition the proteins evenly and add each row's partition ID as ``shard``."""
    repartitioned = rebalance(
        select_sequences(read_table(spark, folder, "proteins")), shards
    )
    return repartitioned.withColumn("shard", spark_partition_id())


def union_run_results(spark: SparkSession, folder: str) -> DataFrame:
    """Union the results of current and legacy runs."""
    return union_results(
        read_table(spark, folder, "trial_results"),
        read_table(spark, folder, "legacy_results"),
    )


def upsert_latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert results in two time-based batches and return each setting's latest successful one."""
    table = LatestResults(spark, new_scratch_path(spark, "latest-results"))
    for batch in split_by_time(
        read_table(spark, folder, "trial_results"), "finished_at", 2
    ):
        table.load(batch)
    return table.read().select("run_id", "finished_at", *RESULT_COLUMNS)


def merge_protein_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all inserts, updates and deletes into a stored copy of the proteins and return it."""
    collection = Collection(spark, new_scratch_path(spark, "collection"))
    collection.start_from(read_table(spark, folder, "proteins"))
    collection.merge(read_table(spark, folder, "protein_changes"))
    return collection.read().select(*STATE_COLUMNS, "origin", "change_id")


def refresh_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    """Vectorize the proteins with the saved vocabulary, then recompute only the changed entries."""
    vectorizer = load_saved_vectorizer(spark, folder)
    feature_set = LiveFeatureSet(spark, new_scratch_path(spark, "features"), vectorizer)
    feature_set.start_from(read_proteins(spark, folder))
    feature_set.refresh(read_table(spark, folder, "protein_changes"))
    vectors = feature_set.read()
    return vectors.select(
        "entry",
        "entry_name",
        format_counts(vector_fields(vectors)).alias("features"),
        isnotnull("change_id").alias("refreshed"),
    )


def update_vocabulary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the 4-shingle vocabulary without recounting unchanged proteins."""
    counts = ShingleCounts(
        spark, new_scratch_path(spark, "counts"), 4, read_proteins(spark, folder)
    )
    counts.update(read_table(spark, folder, "protein_changes"))
    previous_counts = counts.read_start().withColumnRenamed(
        "term_count", "previous_count"
    )
    return (
        counts.vocabulary()
        .join(previous_counts, "term", "left")
        .fillna(0, ["previous_count"])
    )
