"""Incrementally update stored tables as changes and results arrive.

Every update is atomic and writes only records that are newer than the stored rows, so loads are
idempotent and can be applied in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from strandwise.execution import cached, create_report_df
from strandwise.functions.numbers import finite_or_null
from strandwise.functions.vectors import is_zero, vector_fields
from strandwise.operators.changes import CHANGE_ORDER, latest_per_key, newer_rows
from strandwise.operators.vectorize import Vectorizer, drop_zero_vectors
from strandwise.operators.vocabulary import count_shingles, rank_terms
from strandwise.plans.grids import VOCABULARY_SIZE
from strandwise.sources.feature_sets import FEATURE_COLUMNS
from strandwise.sources.keyed_table import DELETED, KeyedTable
from strandwise.sources.results import SETTING_COLUMNS

ENTRY_KEY = ["entry"]
STATE_COLUMNS = ["entry", "entry_name", "organism", "sequence"]
RESULT_ORDER = ["finished_at", "run_id"]


def _with_null_change_columns(df: DataFrame) -> DataFrame:
    dtypes = {"changed_at": "timestamp_ntz", "change_id": "bigint"}
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


class Collection(KeyedTable):
    """A sequence collection. An entry's ``origin`` is ``kept``, ``revised`` or ``added``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ENTRY_KEY)

    def start_from(self, sequences: DataFrame) -> None:
        """Write the initial snapshot of the collection."""
        snapshot = _with_null_change_columns(sequences.select(STATE_COLUMNS))
        self.create(snapshot.withColumn("origin", lit("kept")))

    def merge(self, changes: DataFrame) -> None:
        """Apply each entry's latest addition, revision or withdrawal."""
        existing = self.read_with_deleted().select("entry", "origin", *CHANGE_ORDER)
        origin = when(col("previous.origin") != "added", "revised").otherwise("added")
        status_cols = origin.alias("origin"), col("withdrawn").alias(DELETED)
        updates = newer_rows(changes, existing, ENTRY_KEY, CHANGE_ORDER)
        self.upsert_any(updates.select(*STATE_COLUMNS, *CHANGE_ORDER, *status_cols))


class LiveFeatureSet(KeyedTable):
    """The non-zero count vectors of a changing collection, using a fixed vocabulary."""

    def __init__(self, spark: SparkSession, folder: str, vectorizer: Vectorizer):
        super().__init__(spark, folder, ENTRY_KEY)
        self.vectorizer = vectorizer

    def start_from(self, sequences: DataFrame) -> None:
        """Write the vectors for the initial snapshot of the collection."""
        vectors = drop_zero_vectors(self.vectorizer.transform(sequences))
        self.create(_with_null_change_columns(vectors.select(FEATURE_COLUMNS)))

    def refresh(self, changes: DataFrame) -> None:
        """Featurize the changed entries only. A withdrawal or a zero vector deletes the entry."""
        existing = self.read_with_deleted().select("entry", *CHANGE_ORDER)
        vectors = self.vectorizer.transform(
            newer_rows(changes, existing, ENTRY_KEY, CHANGE_ORDER)
        )
        is_deleted = col("withdrawn") | is_zero(vector_fields(vectors))
        self.upsert_any(
            vectors.select(*FEATURE_COLUMNS, *CHANGE_ORDER, is_deleted.alias(DELETED))
        )


class ShingleCounts:
    """Incremental ``n``-shingle counts for a collection with the initial snapshot ``start``.

    All shingles are tracked, since one below the vocabulary cutoff may later rank above it. The
    sequences of changed entries are also stored, so their counts can be subtracted when they are
    superseded. With ``expire``, old versions are deleted as in :class:`KeyedTable`, including the
    first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        start: DataFrame | None = None,
        expire: bool = False,
    ):
        if start is None:
            start = create_report_df(spark, [], "entry string, sequence string")
        self.n = n
        self.start = _with_null_change_columns(start.select("entry", "sequence"))
        self.counts = KeyedTable(spark, f"{folder}/counts", ["term"], expire=expire)
        self.changed = KeyedTable(spark, f"{folder}/changed", ENTRY_KEY, expire=expire)
        if not self.changed.version():
            self.counts.upsert(count_shingles(self.start, n), version=1)
            self.changed.create(self.start.limit(0))

    def read(self) -> DataFrame:
        """Return the current ``term_count`` of every shingle in the collection."""
        # The changed entries are written last, so their version is the last fully committed update.
        return self.counts.read(self.changed.version())

    def read_start(self) -> DataFrame:
        """Return the counts for the initial snapshot."""
        return self.counts.read(version=1)

    def vocabulary(self, max_size: int = VOCABULARY_SIZE) -> DataFrame:
        """Return the vocabulary that fitting on the current collection would produce."""
        return rank_terms(self.read(), max_size)

    def update(self, changes: DataFrame) -> None:
        """Add the shingle counts of each entry's new sequence and subtract those of its old one."""
        version = self.changed.version() + 1
        with cached(self._replacements(changes)) as replacements:
            if not replacements.count():
                return
            old_counts = count_shingles(
                replacements.select(col("old").alias("sequence")), self.n
            )
            deltas = (
                count_shingles(replacements, self.n)
                .union(old_counts.withColumn("term_count", -col("term_count")))
                .groupBy("term")
                .agg(F.sum("term_count").alias("gain"))
                .filter(col("gain") != 0)
            )
            new_count = zeroifnull("term_count") + col("gain")
            updated_counts = deltas.join(self.read(), "term", "left").select(
                "term", new_count.alias("term_count"), (new_count == 0).alias(DELETED)
            )
            self.counts.upsert(updated_counts, version)
            self.changed.upsert(replacements.drop("old"), version)

    def _replacements(self, changes: DataFrame) -> DataFrame:
        """Return changes newer than the stored rows, each with the ``old`` sequence it replaces."""
        sequence = when(~col("withdrawn"), col("sequence")).alias("sequence")
        batch = changes.select("entry", sequence, *CHANGE_ORDER)
        updates = newer_rows(batch, self.changed.read(), ENTRY_KEY, CHANGE_ORDER)
        originals = self.start.select("entry", col("sequence").alias("original"))
        originals = originals.join(
            batch.select("entry").distinct(), ENTRY_KEY, "left_semi"
        )
        old = when(isnull("previous"), col("original")).otherwise(
            col("previous.sequence")
        )
        return updates.join(originals, ENTRY_KEY, "left").select(
            *batch.columns, old.alias("old")
        )


class LatestResults(KeyedTable):
    """The latest successful result for each setting, across all runs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SETTING_COLUMNS)

    def load(self, results: DataFrame) -> None:
        """Upsert results, ignoring those that failed or are older than the stored result."""
        successful = results.filter(finite_or_null("silhouette_cost").isNotNull())
        if not self.version():
            self.create(latest_per_key(successful, self.key, RESULT_ORDER))
            return
        existing = self.read().select(*self.key, *RESULT_ORDER)
        self.upsert_any(
            newer_rows(successful, existing, self.key, RESULT_ORDER).drop("previous")
        )
