"""Tests for clustering agreement metrics, family suggestions and per-cluster sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from strandwise.operators import assign, partials
from strandwise.operators import cluster_sums as sums_module
from strandwise.operators.agreement import family_agreement, pairwise_agreement
from strandwise.operators.cluster_sums import compute_cluster_sums
from strandwise.operators.families import suggest_families
from tests.building import (
    make_blobs,
    collect_column,
    collect_sorted_rows,
    table,
    make_vectors,
)


def make_labelled_vectors(spark, points, labels):
    rows = [(f"e{i:04d}", int(label)) for i, label in enumerate(labels)]
    return make_vectors(spark, points).join(
        table(spark, "entry string, cluster int", rows), "entry"
    )


def make_assignments(spark, *clusterings):
    rows = [
        (m, f"e{i}", c)
        for m, labels in enumerate(clusterings)
        for i, c in enumerate(labels)
    ]
    return table(spark, "model_id bigint, entry string, cluster int", rows)


def test_pairwise_agreement_with_degenerate_clusterings(spark):
    agreement_df = pairwise_agreement(
        make_assignments(spark, [0, 0, 0], [4, 4, 4], [0, 1, 2], [2, 1, 0], [0])
    )
    scores = {(a, b): metrics for a, b, *metrics in collect_sorted_rows(agreement_df)}
    assert scores[0, 1] == scores[2, 3] == [3, 1, 1] and scores[0, 2] == [3, 0, 0]
    assert len(scores) == 6


def test_family_agreement_with_single_family(spark):
    labels_df = table(
        spark, "entry string, family_id bigint", [("e0", 1), ("e1", 1), ("e2", None)]
    )
    scores = collect_sorted_rows(
        family_agreement(make_assignments(spark, [3, 3, 0], [0, 1, 1]), labels_df)
    )
    assert scores == [(0, 2, 1, 1, 1, 1), (1, 2, 2, 1, 1, 0)]


def test_suggest_families_recovers_held_out_labels(spark):
    points, true_labels = make_blobs([60, 30, 10], spread=1)
    labelled_rows = [
        (f"e{i:04d}", int(family)) for i, family in enumerate(true_labels) if i % 5
    ]
    labels_df = table(spark, "entry string, family_id bigint", labelled_rows)
    suggestions_df = suggest_families(make_vectors(spark, points), labels_df)
    assert list(collect_column(suggestions_df, "family_id")) == list(true_labels[::5])


def test_merge_fan_in_is_bounded_for_skewed_clusters(spark, configure, monkeypatch):
    points, labels = make_blobs([990, 10])
    merge_by_key = partials.merge_by_key
    add_partials = partials.add_partials
    max_partials_per_key = []

    def add_with_fan_in_check(partial_sums):
        if len(partial_sums) > 3:
            raise AssertionError(f"one task merges {len(partial_sums)} partials")
        return add_partials(partial_sums)

    def spy_merge_by_key(partials_df, _, *sizes):
        max_partials_per_key.append(
            partials_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return merge_by_key(partials_df, add_with_fan_in_check, *sizes)

    monkeypatch.setattr(partials, "FAN_IN", 3)
    monkeypatch.setattr(sums_module, "merge_by_key", spy_merge_by_key)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    sums_df = compute_cluster_sums(
        make_labelled_vectors(spark, points, labels).repartition(10), ["cluster"]
    )
    largest_cluster = sums_df.filter("cluster = 0").first()
    assert max_partials_per_key == [10] and largest_cluster.size == 990
    assert largest_cluster.features["values"] == approx(points[:990].sum(axis=0))
