"""Tests for column expressions and executor-side array operations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.feature import NGram
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import col, concat, lit

from strandwise.errors import SchemaError, SettingError
from strandwise.functions import settings as names
from strandwise.functions import sparse as sparse_module
from strandwise.functions import vectors
from strandwise.functions.sparse import SparseRows
from strandwise.functions.text import char_tokens, shingle_count, shingles
from strandwise.operators.partials import Partial
from strandwise.plans.grids import FeatureSetting
from tests.awkward_tables import MALFORMED, SEQUENCES, VECTOR, ZERO
from tests.building import (
    VECTOR_SCHEMA,
    compressed,
    dense,
    make_sequences,
    sparse,
    table,
)

VALUES = st.sampled_from([0.0, 0.0, 0.0, 1.0, 2.0, -3.0, 0.5])


def evaluate(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def stored(spark, features):
    return table(
        spark, VECTOR_SCHEMA, [("set", "entry", None, vector) for vector in features]
    )


def test_tokens_are_code_points(spark):
    tokens = evaluate(make_sequences(spark, SEQUENCES), char_tokens("sequence"))
    assert tokens == [list(text or "") for text in SEQUENCES]


@pytest.mark.parametrize("n", [1, 3, 5])
def test_shingles_match_mllib_ngrams(spark, n):
    tokens_df = make_sequences(spark, SEQUENCES).withColumn(
        "tokens", char_tokens("sequence")
    )
    ngrams_df = NGram(n=n, inputCol="tokens", outputCol="ngrams").transform(tokens_df)
    rows = ngrams_df.select(
        shingles("sequence", n), shingle_count("sequence", n), "ngrams"
    ).collect()
    for actual_shingles, count, ngrams in rows:
        assert [
            " ".join(shingle) for shingle in actual_shingles
        ] == ngrams and count == len(ngrams)


def test_zero_shingle_length_raises(spark):
    with pytest.raises(SettingError):
        shingles("sequence", 0)


def test_validation_distinguishes_malformed_zero_and_usable_vectors(spark):
    usable = [
        sparse(3, [0, 2], [0.0, -1.0]),
        dense([0.0, 2.0]) | {"size": -1, "indices": [None]},
    ]
    df = stored(spark, [None, *MALFORMED, *ZERO, *usable])
    vector_col = col("features")
    expected_malformed = [False] * (1 + len(MALFORMED))
    assert evaluate(df, vectors.is_well_formed(vector_col)) == expected_malformed + [
        True
    ] * (len(ZERO) + 2)
    assert (
        evaluate(df, vectors.is_usable(vector_col))
        == expected_malformed + [False] * len(ZERO) + [True] * 2
    )


def test_vector_functions_match_for_sparse_and_dense_inputs(spark):
    points = [[0, 3, 0, -2], [1, 0, 0, 0], [0, 0, 0, 0], [1, 2, 3, 4]]
    df = stored(
        spark, [encode(point) for encode in (compressed, dense) for point in points]
    )
    vector_col = col("features")
    expected = np.array(points * 2, float)
    assert evaluate(df, vectors.to_dense(vector_col)) == list(
        map(DenseVector, expected)
    )
    assert evaluate(df, vectors.vector_width(vector_col)) == [4] * 8
    assert evaluate(df, vectors.nonzero_count(vector_col)) == [2, 1, 0, 4] * 2
    assert evaluate(df, vectors.value_sum(vector_col)) == list(expected.sum(axis=1))
    assert evaluate(df, vectors.weighted_sum(vector_col)) == list(
        expected @ np.arange(4)
    )
    assert evaluate(df, vectors.squared_norm(vector_col)) == list(
        (expected**2).sum(axis=1)
    )


@pytest.mark.parametrize("schema", ["other int", "features array<double>"])
def test_schema_error_names_missing_or_mistyped_vector_column(spark, schema):
    with pytest.raises(SchemaError, match="features"):
        vectors.vector_fields(table(spark, schema, []))


def test_feature_settings_round_trip_through_file_name(spark):
    grid = [
        (n, bool(flags & 1), bool(flags & 2)) for n in (1, 12) for flags in range(4)
    ]
    df = table(spark, "n int, binary boolean, dense boolean", grid)
    name_col = names.feature_set_name(col("n"), col("dense"), col("binary"))
    path_col = concat(lit("/7-shingles/sparse/binary-vectors/"), name_col)
    parsed_cols = (
        names.shingle_size(path_col),
        names.is_binary_set(path_col),
        ~names.is_sparse_set(path_col),
    )
    assert evaluate(df, name_col) == [FeatureSetting(*setting).name for setting in grid]
    assert list(map(tuple, df.select(*parsed_cols).collect())) == grid


def test_model_labels(spark):
    labels = {
        "<class 'pyspark.ml.clustering.KMeans'>": "KMeans",
        "<class 'pyspark.ml.clustering.BisectingKMeans'>": "BisectingKMeans",
        "GaussianMixture": "GaussianMixture",
        "kmeans": None,
        None: None,
    }
    df = table(spark, "model string", [(text,) for text in labels])
    assert evaluate(df, names.model_label(col("model"))) == list(labels.values())


@st.composite
def matrix_pairs(draw):
    width = draw(st.integers(1, 80))
    return [
        draw(arrays(float, (draw(st.integers(1, 40)), width), elements=VALUES))
        for _ in "ab"
    ]


@settings(deadline=None, database=None)
@given(matrix_pairs())
def test_sparse_arithmetic_matches_dense_arithmetic(matrices):
    a, b = matrices
    rows = SparseRows.from_dense(a)
    width = a.shape[1]
    labels = np.arange(len(a)) % 3
    expected_sums = np.eye(5)[labels].T @ a
    assert np.array_equal(rows.dots(SparseRows.from_dense(b)), a @ b.T)
    assert np.array_equal(rows.times(b.T), a @ b.T)
    assert np.array_equal(rows.transposed_times(a[:, :2], width), a.T @ a[:, :2])
    assert np.array_equal(rows.squares, (a * a).sum(axis=1))
    assert np.array_equal(rows.sum_by(labels, 5).to_dense(width), expected_sums)
    assert np.array_equal(
        rows.sum_by(labels, 5, np.full(len(a), 2.0)).to_dense(width), expected_sums / 2
    )
    assert np.array_equal(rows.take(labels).to_dense(width), a[labels])
    assert np.array_equal(
        SparseRows.add([rows, rows.take(labels)]).to_dense(width), a + a[labels]
    )


@settings(deadline=None, database=None)
@given(matrix_pairs())
def test_from_arrow_reads_sliced_array_of_sparse_and_dense_vectors(matrices):
    points = matrices[0]
    mixed_vectors = pa.array(
        [(dense, compressed)[i % 2](point) for i, point in enumerate(points)], VECTOR
    )
    rows = SparseRows.from_arrow(mixed_vectors[1:])
    restored_rows = SparseRows.from_arrow(rows.to_arrow(points.shape[1]))
    assert rows.values.all() and np.array_equal(
        restored_rows.to_dense(points.shape[1]), points[1:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 255, 256, 65535, 65536, -1, 0.5, 1e300]), max_size=5)
)
def test_pack_round_trip_is_lossless(values):
    rows = SparseRows.from_dense(
        np.array([values], float), np.int32([0, 9, 300, 65536, 70000])
    )
    restored_rows = Partial.unpack(Partial(np.ones(1), rows).pack()).rows
    for expected, actual in zip(rows.arrays, restored_rows.arrays, strict=True):
        assert expected.dtype == actual.dtype and np.array_equal(expected, actual)


def test_sum_by_aggregates_many_labels_in_chunks(monkeypatch):
    monkeypatch.setattr(sparse_module, "_TABLE_CELLS", 16)
    points = np.random.default_rng(0).integers(0, 3, (30, 9)).astype(float)
    labels = np.arange(30) % 11
    sums = SparseRows.from_dense(points).sum_by(labels, 13, np.full(30, 4.0))
    assert np.array_equal(sums.to_dense(9), np.eye(13)[labels].T @ points / 4)
