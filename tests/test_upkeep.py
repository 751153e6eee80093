"""Tests for hold-out validation, model persistence and release builds."""

import numpy as np
import pytest
from pytest import approx

from strandwise.errors import SchemaError, TooFewVectorsError
from strandwise.jobs import release as release_job
from strandwise.jobs.release import build_release, current_release
from strandwise.jobs.saving import fit_and_save
from strandwise.operators.holdout import prediction_strength
from strandwise.plans.grids import FeatureSetting, Trial
from strandwise.queries.inputs import (
    read_proteins,
    load_saved_vectorizer,
    read_vocabulary_centres,
)
from strandwise.sources.tables import read_table
from tests.building import make_blobs, table, make_vectors

COUNTS = FeatureSetting(3).path("/data")
PLAN_SCHEMA = """run_id bigint, data_root string, shingle_sizes array<int>, ks array<int>,
    binary_flags array<boolean>, dense_flags array<boolean>, distances array<string>,
    models array<string>"""


@pytest.fixture(params=["tiny_tables", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run(query, spark, folder: str, *sort_cols: str):
    return (
        query(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def kmeans_plus_plus_cost(pairwise_distances: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    min_distances = pairwise_distances[rng.integers(len(pairwise_distances))]
    for _ in range(k - 1):
        if min_distances.any():
            centre_index = rng.choice(
                len(pairwise_distances), p=min_distances / min_distances.sum()
            )
            min_distances = np.minimum(min_distances, pairwise_distances[centre_index])
    return min_distances.sum()


def test_prediction_strength_is_perfect_only_for_true_k(spark, no_room_to_broadcast):
    result_df = prediction_strength(
        make_vectors(spark, make_blobs([80, 60, 70])[0]), ks=[3, 5]
    )
    strength_by_k = dict(result_df.select("k", "strength").distinct().collect())
    assert strength_by_k[3] == 1 and strength_by_k[5] < 0.8


@pytest.mark.parametrize(
    ("model", "distance"),
    [("KMeans", "cosine"), ("BisectingKMeans", "cosine"), ("GaussianMixture", "N/A")],
)
def test_model_is_not_saved_with_too_few_distinct_vectors(
    spark, tmp_path, model, distance
):
    vectors_df = make_vectors(spark, [[1, 0], [0, 1]] * 4)
    with pytest.raises(TooFewVectorsError):
        fit_and_save(vectors_df, Trial("set", distance, 3, model), f"{tmp_path}/model")
    assert not list(tmp_path.iterdir())


def test_interrupted_build_leaves_current_release_unchanged(
    spark, awkward_tables, tmp_path, monkeypatch
):
    changes_df = read_table(spark, awkward_tables, "protein_changes")
    releases_dir = str(tmp_path)
    previous_models = load_saved_vectorizer(
        spark, awkward_tables
    ), read_vocabulary_centres(spark, awkward_tables)
    with pytest.raises(SchemaError):
        current_release(spark, releases_dir)
    first_release = build_release(
        read_proteins(spark, awkward_tables),
        changes_df,
        *previous_models,
        releases_dir,
        max_size=5,
    )
    for name in ("vocabulary", "centres"):
        saved_df = read_table(spark, awkward_tables, f"saved_{name}")
        assert dict(first_release.read(name).dtypes) == dict(saved_df.dtypes)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(release_job, "refit_centres", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        build_release(
            read_proteins(spark, awkward_tables),
            changes_df,
            *previous_models,
            releases_dir,
            max_size=9,
        )
    assert (
        current_release(spark, releases_dir) == first_release
        and first_release.read("vocabulary").count() == 5
    )
