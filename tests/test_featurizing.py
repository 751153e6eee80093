"""Tests for vocabulary fitting, vectorization and the featurization job."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import SparseVector

from strandwise.errors import SchemaError, DimensionError
from strandwise.functions.text import shingles
from strandwise.operators import vectorize
from strandwise.operators.classify import classify_sequences
from strandwise.operators.vectorize import TermLookup, Vectorizer, featurize
from strandwise.operators.vocabulary import fit_vocabulary
from strandwise.plans.grids import FeatureSetting, feature_grid
from strandwise.queries.inputs import read_vocabulary_centres
from tests import brute_force as brute
from tests.awkward_tables import SEQUENCES
from tests.building import make_sequences, table

TINY_SEQUENCES = ["ACDACD", "ACDE", "WWWWW", "WWWY", "KLM", "AC", "", None]


def collect_features(vectors_df) -> dict:
    return {row.entry: row.features for row in vectors_df.collect()}


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_vocabulary_ranks_by_count_then_term(spark):
    vocabulary = (
        fit_vocabulary(make_sequences(spark, TINY_SEQUENCES), 3)
        .orderBy("term_index")
        .collect()
    )
    assert [row.term for row in vocabulary] == [
        "WWW",
        "ACD",
        "CDA",
        "CDE",
        "DAC",
        "KLM",
        "WWY",
    ]
    assert [row.term_count for row in vocabulary] == [4, 3, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_tie_breaking_at_max_size_is_independent_of_partitioning(spark, partitions):
    vocabulary_df = fit_vocabulary(
        make_sequences(spark, SEQUENCES).repartition(partitions), 3, 20
    )
    terms = [row.term for row in vocabulary_df.orderBy("term_index").collect()]
    assert terms == brute.ranked_terms(SEQUENCES, 3)[:20]


def test_drops_sequences_with_no_vocabulary_terms(spark):
    assert collect_features(
        featurize(make_sequences(spark, TINY_SEQUENCES), 3, max_size=3)
    ) == {
        "s000": SparseVector(3, {1: 2, 2: 1}),
        "s001": SparseVector(3, {1: 1}),
        "s002": SparseVector(3, {0: 3}),
        "s003": SparseVector(3, {0: 1}),
    }


@pytest.mark.parametrize("binary", [False, True])
def test_vectors_match_mllib_count_vectorizer(spark, binary):
    sequences_df = make_sequences(spark, SEQUENCES)
    terms = brute.ranked_terms(SEQUENCES, 4)[:25]
    model = CountVectorizerModel.from_vocabulary(
        terms, "cut", "features", binary=binary
    )
    expected_df = model.transform(
        sequences_df.withColumn("cut", shingles("sequence", 4))
    )
    actual_df = Vectorizer.fit(sequences_df, 4, 25).transform(sequences_df, binary)
    assert collect_features(actual_df) == collect_features(expected_df)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("AB\n\0é😀", max_size=12), max_size=8),
    st.integers(1, 9),
)
def test_term_lookup_counts_only_vocabulary_shingles(texts, n):
    terms = brute.ranked_terms(texts, n)[::2]
    columns = {
        "term": pa.array(terms, pa.string()),
        "term_index": np.arange(len(terms)),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vectorize, "_BYTES_AT_ONCE", 16)
        counts = TermLookup(pa.table(columns), n).count(pa.array(texts, pa.string()))
    expected = [
        [brute.shingle_counts(text, n)[term] for term in terms] for text in texts
    ]
    assert counts.to_dense(len(terms)).tolist() == expected


def test_vectorizer_rejects_shingle_length_mismatch(spark):
    with pytest.raises(SchemaError, match="4 characters"):
        Vectorizer(fit_vocabulary(make_sequences(spark, TINY_SEQUENCES), 3), 4)


def test_classify_rejects_model_and_vocabulary_dimension_mismatch(
    spark, awkward_tables
):
    sequences_df = make_sequences(spark, TINY_SEQUENCES)
    centres = read_vocabulary_centres(spark, awkward_tables)
    with pytest.raises(DimensionError, match="width 8, the vocabulary 7"):
        classify_sequences(sequences_df, Vectorizer.fit(sequences_df, 3), centres)


@pytest.mark.parametrize("max_size", [2, 100])
def test_binarize_counts_returns_sparse_binary_vectors(spark, max_size):
    counts_df, expected_df = (
        featurize(make_sequences(spark, TINY_SEQUENCES), 2, binary, max_size)
        for binary in (False, True)
    )
    actual = collect_features(vectorize.binarize_counts(counts_df))
    assert actual == collect_features(expected_df) and set(
        map(type, actual.values())
    ) == {SparseVector}


def make_grouped_sequences(spark):
    rng = np.random.default_rng(0)
    groups = ["large"] * 40 + [None, None, "", "Large"]
    rows = [
        (
            f"s{i:02d}",
            group,
            "".join(rng.choice(list("ABC😀"), 90, p=[0.6, 0.2, 0.1, 0.1])),
        )
        for i, group in enumerate(groups)
    ]
    rows.append(("short", "empty", "AB"))
    return rows, table(spark, "entry string, kind string, sequence string", rows)


def test_long_texts_are_vectorized_in_small_batches(spark, monkeypatch):
    original_count = TermLookup.count

    def count_with_batch_limit(lookup, texts, *args):
        if len(texts) > 3:
            raise MemoryError("too many long texts at once")
        return original_count(lookup, texts, *args)

    monkeypatch.setattr(TermLookup, "count", count_with_batch_limit)
    vectorizer = Vectorizer.fit(make_sequences(spark, ["ACA"]), 2)
    vectors_df = vectorizer.transform(
        make_sequences(spark, ["AC" * 50_000] * 12).coalesce(1)
    )
    assert [list(row.features) for row in vectors_df.collect()] == [
        [50_000, 49_999]
    ] * 12
