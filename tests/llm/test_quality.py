from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strandwise.llm import QualityModel, fit_quality_model, queries, score_quality
from strandwise.llm.quality_features import NUM_FEATURES, document_features
from strandwise.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text

TEXTS = ["The cat sat, the end.\nThe end", "", "1 2 2 !!"]


@pytest.fixture
def model():
    return QualityModel(np.random.default_rng(0).normal(0, 0.2, (NUM_FEATURES, 4)))


@pytest.fixture
def features():
    return document_features(pa.array(TEXTS), pa.array([[5, -9]] * len(TEXTS)))


def test_linear_time_margins_match_explicit_pairwise_sum(model, features):
    for margin, (start, end) in zip(
        model.margins(features)[0], pairwise(features.offsets), strict=True
    ):
        scaled = (
            model.parameters[features.columns[start:end]]
            * features.values[start:end, None]
        )
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(scaled, 2)
        )
        assert margin == pytest.approx(scaled[:, 0].sum() + interactions)


def test_gradient_matches_finite_difference(model, features):
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(parameters):
        margins = replace(model, parameters=parameters).margins(features)[0]
        return (np.logaddexp(0, margins) - labels * margins).sum()

    active_features, gradient = model.gradient(features, labels)
    step = np.random.default_rng(1).normal(0, 1e-6, model.parameters.shape)
    loss_delta = (
        compute_loss(model.parameters + step) - compute_loss(model.parameters - step)
    ) / 2
    assert (gradient * step[active_features]).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_learns_interaction_between_words_and_metadata(spark):
    rows = [
        (n, ["red", "tan"][n % 2], "ab"[n // 2 % 2], (n ^ n // 2) % 2)
        for n in range(400)
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, site string, quality int"
    )
    fitted_model = fit_quality_model(df, df, metadata_cols=["site"], max_examples=300)
    assert all(
        round(row.score) == row.quality
        for row in score_quality(df, fitted_model).collect()
    )
    refitted_model = fit_quality_model(
        df.repartition(5), df, metadata_cols=["site"], max_examples=300
    )
    assert np.array_equal(fitted_model.parameters, refitted_model.parameters)


def test_held_out_accuracy_is_high_without_label_leakage(spark, tables):
    labels_df = read_table(spark, tables, "labels")
    scores = collect_by_doc_id(queries.quality_scores(spark, tables))
    held_out = [row for row in labels_df.collect() if scores[row.doc_id].held_out]
    assert (
        np.mean([scores[row.doc_id].predicted == row.quality for row in held_out])
        > 0.95
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    flipped_df = labels_df.withColumn(
        "quality", F.abs(is_held_out.cast("int") - col("quality"))
    )
    rescored = collect_by_doc_id(
        queries.with_quality_scores(read_table(spark, tables, "documents"), flipped_df)
    )
    assert all(rescored[doc_id].score == row.score for doc_id, row in scores.items())


def test_training_and_scoring_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(200_000, 1), "twice", "twice", "nameless"]
    df = documents(spark, texts, [*range(len(texts) - 3), 50, 50, None])
    label_rows = [
        (0, 0),
        (4, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (9, 1),
        (50, 1),
        (6, 7),
        (77, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    scored_df = score_quality(
        df, fit_quality_model(df, labels_df, metadata_cols=["key"])
    )
    scores = [row.score for row in scored_df.select("score").collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]


def test_empty_training_set_produces_neutral_scores(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(
        empty_df, empty_df.withColumn("quality", lit(1))
    )
    assert score_quality(empty_df, untrained_model).collect() == []
    for row in score_quality(
        documents(spark, EDGE_CASE_TEXTS), untrained_model
    ).collect():
        assert row.score == pytest.approx(0.5, abs=0.01)
