"""Tests for k-means, bisecting k-means, mixtures and projections on data with known ground truth."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.sql import functions as F
from pytest import approx

from strandwise.errors import SchemaError, TooFewVectorsError
from strandwise.execution import BUDGET_SETTING
from strandwise.functions.sparse import NO_ROWS, SparseRows
from strandwise.models import CentreModel
from strandwise.operators import blocks as blocks_module
from strandwise.operators import partials
from strandwise.operators.assign import (
    assign_clusters,
    assign_to_centres,
    assign_to_components,
    assign_to_leaves,
    renumber_clusters,
)
from strandwise.operators.blocks import VectorBlocks
from strandwise.operators.kmeans import (
    IterationConfig,
    fit_kmeans,
    refine_centres,
    kmeans,
)
from strandwise.operators.sampling import CandidateSampler
from strandwise.operators.seeding import Seeder
from strandwise.plans.grids import Trial
from strandwise.sources.saved_models import models_table
from tests.building import make_blobs, collect_column, make_vectors

DISTANCES = ["euclidean", "cosine"]
SKEWED_CLUSTER_SIZES = [60_000, 30, 30, 30]
RANDOM_POINTS = (
    np.random.default_rng(3).poisson(0.7, (240, 15)) + np.eye(15)[np.arange(240) % 15]
)


def predict_labels(model, vectors_df) -> list[int]:
    return list(
        collect_column(renumber_clusters(assign_clusters(model, vectors_df)), "cluster")
    )


def fit_from_centres(spark, points, centres, iteration_config):
    initial_model = CentreModel(
        "euclidean", points.shape[1], SparseRows.from_dense(centres)
    )
    with VectorBlocks.of(make_vectors(spark, points)) as blocks:
        return refine_centres(blocks, {0: ("set", initial_model)}, iteration_config)[0]


@pytest.mark.parametrize("distance", DISTANCES)
def test_kmeans_recovers_ground_truth_clusters(spark, distance):
    points, true_labels = make_blobs([200, 40, 90, 15])
    vectors_df = make_vectors(spark, points)
    assert predict_labels(kmeans(vectors_df, 4, distance), vectors_df) == list(
        true_labels
    )


def test_kmeans_matches_mllib_with_same_initial_centres(spark):
    points_rdd = spark.sparkContext.parallelize(RANDOM_POINTS, 2)
    initial_centres = RANDOM_POINTS[:5] + 0.01
    mllib_model = KMeans.train(
        points_rdd, 5, 20, epsilon=0.0, initialModel=KMeansModel(list(initial_centres))
    )
    actual = fit_from_centres(
        spark, RANDOM_POINTS, initial_centres, IterationConfig(tolerance=0)
    )
    assert actual.moved.to_dense(15) == approx(np.array(mllib_model.clusterCenters))


def test_large_outliers_form_singleton_clusters(spark):
    points = np.vstack(
        [make_blobs([3000])[0], 5000 * np.eye(12)[[5]], 900 * np.eye(12)[[7]]]
    )
    vectors_df = make_vectors(spark, points)
    assert list(np.bincount(predict_labels(kmeans(vectors_df, 3), vectors_df))) == [
        3000,
        1,
        1,
    ]


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Return skewed data with three rare clusters (1 in 2,000 vectors each) of typical norm."""
    path = str(tmp_path_factory.mktemp("lopsided") / "vectors")
    make_vectors(spark, make_blobs(SKEWED_CLUSTER_SIZES, spread=0.05)[0]).write.parquet(
        path
    )
    return spark.read.parquet(path)


def test_kmeans_recovers_rare_clusters_across_seeds(lopsided):
    trials = [
        Trial("set", distance, 4, seed=seed)
        for distance in DISTANCES
        for seed in range(42, 47)
    ]
    with VectorBlocks.of(lopsided) as blocks:
        for fit in fit_kmeans(blocks, trials).values():
            assert sorted(fit.sizes, reverse=True) == SKEWED_CLUSTER_SIZES


def test_sample_weights_match_cluster_sizes_across_distance_scales():
    sizes = [50_000, 700, 700, 700]
    offsets = np.array([1, 1e2, 1e4, 1e6])
    points, true_labels = make_blobs(sizes, spread=0.01)
    points[np.arange(len(true_labels)), true_labels] += offsets[true_labels]
    rows = SparseRows.from_dense(points)
    sampler = CandidateSampler.for_clusters("euclidean", 1, 4)
    candidates = NO_ROWS
    while candidates is not None:
        sample = sampler.weigh(sampler.draw(rows, candidates), candidates)
        candidates = sampler.more_candidates(sample)
    assert len(sample.rows) < 1000
    assert np.bincount(
        sample.rows.to_dense(12).argmax(axis=1), sample.weights
    ) == approx(sizes)


def test_partition_count_scales_with_data_size(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "MAX_TASK_CELLS", 1300)
    for row_count, expected_partitions in ((200, 2), (1000, 10)):
        with VectorBlocks.of(
            make_vectors(spark, make_blobs([row_count])[0]), tasks=1
        ) as blocks:
            assert blocks.sets["set"].partitions == expected_partitions


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    vectors_df = make_vectors(spark, RANDOM_POINTS)
    shuffled_df = vectors_df.orderBy(F.hash("entry")).repartition(7)
    expected, actual = (
        kmeans(df, 5, "cosine").means.to_dense(15) for df in (vectors_df, shuffled_df)
    )
    assert np.array_equal(expected, actual)
    assert not np.array_equal(
        expected, kmeans(vectors_df, 5, "cosine", seed=1).means.to_dense(15)
    )


def test_fit_is_stable_under_floating_point_noise(spark):
    clean_df, noisy_df = (
        make_vectors(spark, RANDOM_POINTS * factor) for factor in (1, 1 - 1e-15)
    )
    assert predict_labels(kmeans(clean_df, 5), clean_df) == predict_labels(
        kmeans(noisy_df, 5), noisy_df
    )


@pytest.mark.filterwarnings("error")
def test_initialization_with_orthogonal_vectors_is_stable_under_noise():
    points = np.eye(200)
    points[:160] += 3 * np.kron(np.eye(40, 50), np.ones((4, 4)))
    points[:160] *= np.random.default_rng(0).uniform(1, 2, (160, 200))
    sampler = CandidateSampler.for_clusters("cosine", 42, 3)

    def initialize_centres(rows: np.ndarray) -> np.ndarray:
        sample = sampler.weigh(
            sampler.draw(SparseRows.from_dense(rows), NO_ROWS), NO_ROWS
        )
        return Seeder(sample, sampler).centres(3).to_dense(200)

    noise = np.random.default_rng(1).normal(1, 1e-15, points.shape)
    clean_centres = initialize_centres(points)
    noisy_centres = initialize_centres(points * noise)
    assert clean_centres == approx(noisy_centres)


def test_tree_aggregation_over_many_blocks_preserves_fit(spark, configure, monkeypatch):
    vectors_df = make_vectors(spark, RANDOM_POINTS)
    iteration_config = IterationConfig(max_iterations=3)
    expected = kmeans(vectors_df, 5, schedule=iteration_config).means.to_dense(15)
    monkeypatch.setattr(blocks_module, "MAX_TASK_CELLS", 400)
    monkeypatch.setattr(partials, "FAN_IN", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    configure(BUDGET_SETTING, 1)
    assert kmeans(vectors_df, 5, schedule=iteration_config).means.to_dense(
        15
    ) == approx(expected)


def test_empty_cluster_is_reseeded_or_keeps_its_centre(spark):
    points = np.array([[3.9], [3.9], [4.1], [9.9], [10.1], [10.1]])
    centres = np.array([[1.0], [7.0], [13.0]])
    assert fit_from_centres(spark, points, centres, IterationConfig()).sizes.all()
    fit_without_refill = fit_from_centres(
        spark, points, centres, IterationConfig(refill=False)
    )
    assert (
        list(fit_without_refill.sizes) == [3, 0, 3]
        and fit_without_refill.moved.values[1] == 7
    )


@pytest.mark.parametrize("fit", [kmeans])
def test_fit_raises_on_empty_input(spark, fit):
    with pytest.raises(TooFewVectorsError):
        fit(make_vectors(spark, []), 2)


@pytest.mark.parametrize(
    ("fit", "assign"),
    [
        (kmeans, assign_to_centres),
    ],
)
def test_saved_model_reproduces_cluster_assignments(spark, tmp_path, fit, assign):
    vectors_df = make_vectors(spark, make_blobs([50, 30, 20])[0])
    model = fit(vectors_df, 3)
    models_table(spark, {"set": {7: model}}).write.parquet(str(tmp_path / "model"))
    saved_model_df = spark.read.parquet(str(tmp_path / "model"))
    expected = collect_column(assign_clusters(model, vectors_df), "cluster")
    assert list(collect_column(assign(vectors_df, saved_model_df), "cluster")) == list(
        expected
    )
    with pytest.raises(SchemaError, match="model 7"):
        assign(vectors_df, saved_model_df.filter("cluster IS DISTINCT FROM 0"))


def test_fit_iterations_do_not_leak_shuffle_files(
    spark, monkeypatch, no_room_to_broadcast
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(blocks_module, "MAX_TASK_CELLS", 1300)
    with VectorBlocks.of(make_vectors(spark, make_blobs([100, 100])[0])) as blocks:
        existing_files = list_shuffle_files()
        trial = Trial("set", "euclidean", 2)
        assert fit_kmeans(blocks, [trial])[trial].sizes.tolist() == [100, 100]
        assert existing_files and not list_shuffle_files() - existing_files
