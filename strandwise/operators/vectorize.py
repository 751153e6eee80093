"""Turn sequences into sparse MLlib vectors of shingle counts or shingle presence."""

from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Binarizer, HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from strandwise.errors import EmptyVocabularyError, SchemaError
from strandwise.execution import PackageBroadcast, broadcast_budget, materialize
from strandwise.functions.sparse import SparseRows, slices_by_size, splitmix64
from strandwise.functions.tallies import code_points
from strandwise.functions.text import shingles
from strandwise.functions.vectors import (
    SPARSE,
    is_zero,
    nonzero_positions,
    sparse_vector,
    vector_fields,
)
from strandwise.operators.vocabulary import fit_vocabulary
from strandwise.plans.grids import VOCABULARY_SIZE

_BYTES_AT_ONCE = 1 << 18


class Vectorizer:
    """Adds ``features`` to sequence tables under one fixed vocabulary of ``n``-shingles.

    A vocabulary within the broadcast budget is sent to the tasks, so vectorizing needs no shuffle.
    A larger one is joined to the shingles instead. Streams are vectorized batch by batch.
    """

    def __init__(self, vocabulary: DataFrame, n: int):
        self.vocabulary = vocabulary
        self.n = n
        terms, last, misfits = vocabulary.agg(
            F.count("*"), F.max("term_index"), count_if(length("term") != n)
        ).first()
        if terms and misfits == terms:
            raise SchemaError(f"the vocabulary holds no shingle of {n} characters")
        self.width = 0 if last is None else last + 1
        self._lookup = None
        if terms * 4 * (n + 1) <= broadcast_budget(vocabulary.sparkSession):
            lookup = TermLookup(vocabulary.select("term", "term_index").toArrow(), n)
            self._lookup = PackageBroadcast(vocabulary.sparkSession, lookup)

    @classmethod
    def fit(
        cls, sequences: DataFrame, n: int, max_size: int = VOCABULARY_SIZE
    ) -> "Vectorizer":
        """A vectorizer for the ``max_size`` most frequent shingles of ``sequences``."""
        return cls(materialize(fit_vocabulary(sequences, n, max_size)), n)

    def require_terms(self) -> None:
        """Fail clearly if there is nothing to count."""
        if not self.width:
            raise EmptyVocabularyError(
                f"empty vocabulary: no sequence has {self.n} characters"
            )

    def transform(self, sequences: DataFrame, binary: bool = False) -> DataFrame:
        """Add ``features``. A sequence without any shingle of the vocabulary gets a zero vector."""
        if self._lookup is None:
            return self._transform_by_join(sequences, binary)
        shared, width = self._lookup, self.width

        @arrow_udf(VectorUDT())
        def shingle_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup = shared.load()
            for texts in batches:
                for run in iter_text_slices(texts):
                    yield lookup.count(texts[run], binary).to_arrow(width)

        # Marked so that a filter on the vectors is not pushed down into a second evaluation.
        return sequences.withColumn(
            "features", shingle_vectors.asNondeterministic()("sequence")
        )

    def _transform_by_join(self, sequences: DataFrame, binary: bool) -> DataFrame:
        rows = materialize(sequences.withColumn("_row", monotonically_increasing_id()))
        terms = rows.select("_row", explode(shingles("sequence", self.n)).alias("term"))
        value = lit(1.0) if binary else col("count").cast("double")
        cells = (
            terms.groupBy("_row", "term")
            .count()
            .join(self.vocabulary, "term")
            .groupBy("_row")
            .agg(
                collect_list(struct("term_index", value.alias("value"))).alias("_cells")
            )
        )
        found = sort_array(coalesce("_cells", array()))
        vector = sparse_vector(lit(self.width), found["term_index"], found["value"])
        joined = rows.join(cells, "_row", "left")
        return joined.withColumn("features", _as_mllib(vector)).drop("_row", "_cells")


def _as_mllib(vector: Column) -> Column:
    """SQL has no cast from a struct to an MLlib vector, but its JSON parser can build one."""
    layout = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector.alias("vector"))), layout)["vector"]


def binarize_counts(counts: DataFrame) -> DataFrame:
    """Set every count in the sparse ``features`` to 1, in the JVM."""
    marked = Binarizer(inputCol="features", outputCol="_present").transform(counts)
    # MLlib makes a vector dense where that is smaller, which only a tiny vocabulary allows.
    vector = vector_fields(marked, "_present")
    values = vector["values"]
    sparse = sparse_vector(
        size(values), nonzero_positions(vector), array_remove(values, 0.0)
    )
    present = when(vector["type"] == SPARSE, col("_present")).otherwise(
        _as_mllib(sparse)
    )
    return marked.withColumn("features", present).drop("_present")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts to vectorize and hand on one by one, as vectors are many times their size."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_AT_ONCE
    )


class TermLookup:
    """Counts the terms of one vocabulary in a batch of texts, inside a task."""

    def __init__(self, vocabulary: pa.Table, n: int):
        vocabulary = vocabulary.filter(pc.equal(pc.utf8_length(vocabulary["term"]), n))
        self.n = n
        self.terms = code_points(vocabulary["term"]).reshape(-1, n)
        self.positions = vocabulary["term_index"].to_numpy()

    @cached_property
    def _table(self) -> tuple[np.ndarray, pd.Index, np.ndarray]:
        """Factors under which no two terms hash alike, the table of hashes, and each one's term."""
        for attempt in count():
            factors = splitmix64(np.arange(self.n, dtype=np.uint64) + attempt * self.n)
            places, hashes = pd.factorize(_hash_windows(self.terms, factors))
            owners = np.empty(len(hashes), np.intp)
            owners[places] = np.arange(len(places))
            if np.array_equal(self.terms[owners[places]], self.terms):
                return factors, pd.Index(hashes), owners

    def count(
        self, texts: pa.Array | pa.ChunkedArray, binary: bool = False
    ) -> SparseRows:
        """The vectors of one of the :func:`text_runs`."""
        texts = texts.fill_null("")
        row = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
        hits = np.empty(0, np.int64)
        if len(row) >= self.n:
            factors, table, owners = self._table
            points = code_points(texts)
            windows = np.lib.stride_tricks.sliding_window_view(points, self.n)
            places = table.get_indexer(_hash_windows(windows, factors))
            known = np.flatnonzero(
                (places >= 0) & (row[: len(windows)] == row[self.n - 1 :])
            )
            term = owners[places[known]]
            found = self.terms.take(term, axis=0)
            same = np.logical_and.reduce(
                [points[known + i] == found[:, i] for i in range(self.n)]
            )
            hits = ((row[known] << 32) | self.positions[term])[same]
        cells, counts = np.unique(hits, return_counts=True)
        offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << 32)
        values = np.ones(len(cells)) if binary else counts.astype(float)
        return SparseRows(offsets, (cells & 0xFFFFFFFF).astype(np.int32), values)


def _hash_windows(windows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One number for each row of code points."""
    return sum(
        points * factor for points, factor in zip(windows.T, factors, strict=True)
    )


def hash_shingles(
    sequences: DataFrame, n: int, width: int = VOCABULARY_SIZE
) -> DataFrame:
    """Add ``features`` that count every shingle at the position given by a hash of its text."""
    hasher = HashingTF(inputCol="_shingles", outputCol="features", numFeatures=width)
    cut = sequences.withColumn("_shingles", shingles("sequence", n))
    return hasher.transform(cut).drop("_shingles")


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """The rows with at least one non-zero feature; the cosine is undefined for the others."""
    return vectors.where(~is_zero(vector_fields(vectors)))


def featurize(
    sequences: DataFrame, n: int, binary: bool = False, max_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary and replace ``sequence`` by ``features``, leaving out zero vectors."""
    vectors = Vectorizer.fit(sequences, n, max_size).transform(sequences, binary)
    return drop_zero_vectors(vectors).drop("sequence")
