"""Publish a release atomically: collection, vocabulary, vectors, centres and assignments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from strandwise.errors import SchemaError
from strandwise.execution import (
    materialize,
    limit_arrow_batch_size,
    repartition_small_scan,
)
from strandwise.functions.vectors import explode_cells, sparse_vector
from strandwise.jobs.updates import ENTRY_KEY, STATE_COLUMNS
from strandwise.operators.assign import assign_to_centres
from strandwise.operators.blocks import as_single_feature_set
from strandwise.operators.changes import CHANGE_ORDER, latest_per_key
from strandwise.operators.classify import classify_sequences
from strandwise.operators.cluster_reports import CLUSTER
from strandwise.operators.refit import refit_centres
from strandwise.operators.vectorize import Vectorizer, drop_zero_vectors
from strandwise.operators.vocabulary import fit_vocabulary
from strandwise.plans.grids import VOCABULARY_SIZE
from strandwise.sources.feature_sets import FEATURE_COLUMNS
from strandwise.sources.filesystem import list_finished_datasets, mark_finished
from strandwise.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Release:
    """A folder with ``collection``, ``vocabulary``, ``features``, ``centres``, ``assignments``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read one of the release's tables."""
        return read_table(self.spark, self.folder, name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write one of the release's tables and read it back."""
        with limit_arrow_batch_size(self.spark):
            df.write.mode("overwrite").parquet(table_path(self.folder, name))
        return self.read(name)


def current_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest completed release in ``folder``."""
    if not (finished := list_finished_datasets(spark, folder)):
        raise SchemaError(f"there is no finished release in {folder}")
    return Release(spark, f"{folder}/{finished[-1]}")


def build_release(
    sequences: DataFrame,
    changes: DataFrame,
    vectorizer: Vectorizer,
    centres: DataFrame,
    folder: str,
    max_size: int = VOCABULARY_SIZE,
) -> Release:
    """Merge the changes, refit the vocabulary and retrain the k-means models from the old centres.

    ``vectorizer`` and ``centres`` come from the previous release. The assignments hold each entry's
    ``old_cluster``, ``new_cluster`` and ``centre_distance`` per model, null where it has no vector.

    Each release is written to its own folder and committed by a success marker after its last
    table. A failed run leaves the previous release current and intact, and the next run overwrites
    the partial output.
    """
    spark = sequences.sparkSession
    version = max(map(int, list_finished_datasets(spark, folder)), default=0) + 1
    release = Release(spark, f"{folder}/{version:06d}")

    latest_changes = latest_per_key(changes, ENTRY_KEY, CHANGE_ORDER)
    unchanged = sequences.select(STATE_COLUMNS).join(
        latest_changes, ENTRY_KEY, "left_anti"
    )
    merged = unchanged.union(
        latest_changes.filter(~col("withdrawn")).select(STATE_COLUMNS)
    )
    collection = repartition_small_scan(release.store("collection", merged))

    vocabulary = release.store(
        "vocabulary", fit_vocabulary(collection, vectorizer.n, max_size)
    )
    new_vectorizer = Vectorizer(vocabulary, vectorizer.n)
    vectors = drop_zero_vectors(new_vectorizer.transform(collection)).select(
        FEATURE_COLUMNS
    )
    vectors = as_single_feature_set(release.store("features", vectors))

    initial = materialize(remap_centres(centres, vectorizer, new_vectorizer))
    refitted = refit_centres(vectors, as_single_feature_set(initial)).select(
        *CLUSTER, "centre"
    )
    saved = release.store(
        "centres", initial.drop("centre").join(refitted, CLUSTER)[initial.columns]
    )

    added = collection.select(ENTRY_KEY).join(sequences, ENTRY_KEY, "left_anti")
    all_entries = sequences["entry", "sequence"].unionByName(
        added, allowMissingColumns=True
    )
    old = classify_sequences(all_entries, vectorizer, centres)
    old = old.select("model_id", "entry", col("cluster").alias("old_cluster"))
    new = assign_to_centres(vectors, as_single_feature_set(saved))
    new = new.select(
        "model_id", "entry", col("cluster").alias("new_cluster"), "centre_distance"
    )
    release.store("assignments", old.join(new, ["model_id", "entry"], "left"))
    mark_finished(spark, release.folder)
    return release


def remap_centres(centres: DataFrame, old: Vectorizer, new: Vectorizer) -> DataFrame:
    """Reindex centres to a new vocabulary. Shared terms keep their values; new terms start at 0."""
    index_map = old.vocabulary.select("term", col("term_index").alias("position"))
    index_map = index_map.join(new.vocabulary, "term").select("position", "term_index")
    cells = explode_cells(centres.withColumnRenamed("centre", "features"), *CLUSTER)
    cell_list = collect_list(struct("term_index", "value")).alias("cells")
    remapped = cells.join(index_map, "position").groupBy(CLUSTER).agg(cell_list)
    pairs = sort_array(coalesce("cells", array()))
    centre = sparse_vector(lit(new.width), pairs["term_index"], pairs["value"]).alias(
        "centre"
    )
    joined = centres.join(remapped, CLUSTER, "left")
    return joined.select("model_id", "in_file", "distance", "cluster", centre)
