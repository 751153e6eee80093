"""Check queries with no SQL equivalent against model invariants and approximation error bounds."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from strandwise.plans.grids import DEFAULT_FEATURES, FeatureSetting
from strandwise.queries import (
    clustering,
    feature_sets,
    features,
    ingestion,
    saved_models,
    streams,
)
from tests import brute_force as brute

COUNTS = {n: FeatureSetting(n).path("/data") for n in (3, 4, 5)}
PRESENCE = FeatureSetting(3, binary=True).path("/data")
NARROW = FeatureSetting(1, dense=True).path("/data")


@pytest.fixture(params=["tables", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run(query, spark, folder: str, *sort_cols: str) -> pd.DataFrame:
    return (
        query(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def narrow_points(folder: str) -> np.ndarray:
    num_features = len(brute.read_rows(folder, "saved_mixtures")[0]["mean"])
    return brute.read_stored_points(folder, NARROW, num_features)[1]


def proteins_by_entry(folder: str) -> list[dict]:
    return sorted(brute.read_rows(folder, "proteins"), key=lambda row: row["entry"])


def one_cluster_cost(points: np.ndarray, distance: str) -> float:
    return brute.distances_to_own_mean(points, np.zeros(len(points)), distance)[0].sum()


@pytest.mark.parametrize(
    ("query", "in_file", "k", "distance"),
    [
        (clustering.kmeans_euclidean, PRESENCE, 7, "euclidean"),
        (clustering.kmeans_cosine, COUNTS[4], 4, "cosine"),
    ],
    ids=["euclidean", "cosine"],
)
def test_kmeans(spark, folder, query, in_file, k, distance):
    rows = run(query, spark, folder, "entry")
    entries, points = brute.read_stored_points(folder, in_file)
    centre_distances, is_nearest = brute.distances_to_own_mean(
        points, rows.cluster, distance
    )
    shuffled_labels = np.random.default_rng(0).permutation(rows.cluster)

    assert list(rows.entry) == entries
    assert rows.cluster.nunique() == k and brute.is_numbered_by_first_entry(
        rows.cluster
    )
    assert rows.centre_distance.to_numpy() == approx(
        centre_distances, rel=1e-9, abs=1e-7
    )
    assert is_nearest.mean() >= 0.95
    assert (
        centre_distances.sum()
        < brute.distances_to_own_mean(points, shuffled_labels, distance)[0].sum()
    )


@pytest.mark.parametrize(
    ("query", "in_file", "distance"),
    [
        (clustering.bisecting_kmeans_euclidean, COUNTS[5], "euclidean"),
        (clustering.bisecting_kmeans_cosine, COUNTS[3], "cosine"),
    ],
    ids=["euclidean", "cosine"],
)
def test_bisecting_kmeans(spark, folder, query, in_file, distance):
    rows = run(query, spark, folder, "entry")
    entries, points = brute.read_stored_points(folder, in_file)
    internal_nodes = {path[:depth] for path in rows.path for depth in range(len(path))}

    assert list(rows.entry) == entries
    assert (
        len(set(zip(rows.path, rows.cluster, strict=True)))
        == rows.cluster.nunique()
        == 8
    )
    assert len(internal_nodes) == 7 and internal_nodes.isdisjoint(rows.path)
    assert brute.is_numbered_by_first_entry(rows.cluster)
    centre_distances = brute.distances_to_own_mean(points, rows.cluster, distance)[0]
    assert rows.centre_distance.to_numpy() == approx(
        centre_distances, rel=1e-9, abs=1e-7
    )
    for node in internal_nodes:
        in_subtree = rows.path.str.startswith(node)
        child_labels = rows.path[in_subtree].str[len(node)]
        assert (
            brute.distances_to_own_mean(points[in_subtree], child_labels, distance)[
                1
            ].mean()
            >= 0.9
        )


def test_seed_stability(spark, folder):
    rows = run(clustering.kmeans_seed_stability, spark, folder, "seed", "entry")
    entries, points = brute.read_stored_points(folder, COUNTS[3])
    best_fit = rows[rows.is_best]

    assert (
        list(rows.seed.unique()) == [42, 43, 44, 45, 46]
        and list(best_fit.entry) == entries
    )
    assert best_fit.seed.iloc[0] == rows.seed[rows.fit_cost.round(6).idxmin()]
    for _, fit in rows.groupby("seed"):
        centre_distances, is_nearest = brute.distances_to_own_mean(
            points, fit.cluster, "cosine"
        )
        assert fit.cluster.nunique() == 4 and brute.is_numbered_by_first_entry(
            fit.cluster
        )
        assert is_nearest.mean() >= 0.95
        assert fit.fit_cost.unique() == approx([centre_distances.sum()])
        assert fit.agreement.unique() == approx(
            [brute.adjusted_rand(fit.cluster, best_fit.cluster)]
        )


def test_reclustering_removes_only_tiny_clusters(spark, folder):
    rows = run(clustering.recluster_without_tiny_clusters, spark, folder, "entry")
    entries, points = brute.read_stored_points(folder, COUNTS[3])
    is_retained = rows.removed_in_pass.isna()
    num_remaining = len(rows)

    assert list(rows.entry) == entries and is_retained.equals(rows.cluster.notna())
    for expected_pass, (pass_number, removed) in enumerate(
        rows.groupby("removed_in_pass"), 1
    ):
        assert pass_number == expected_pass and len(removed) < num_remaining / 100
        num_remaining -= len(removed)
    sizes = rows.cluster.value_counts()
    assert len(sizes) == 2 and (
        sizes.min() >= num_remaining / 100 or rows.removed_in_pass.max() == 9
    )
    assert brute.is_numbered_by_first_entry(rows.cluster[is_retained])
    assert (
        brute.distances_to_own_mean(
            points[is_retained], rows.cluster[is_retained], "euclidean"
        )[1].mean()
        >= 0.95
    )


def test_kmeans_per_organism(spark, folder):
    rows = run(clustering.kmeans_per_organism, spark, folder, "entry")
    proteins = [
        row for row in proteins_by_entry(folder) if len(row["sequence"] or "") >= 3
    ]
    all_is_nearest = []

    assert list(rows.entry) == [row["entry"] for row in proteins]
    assert list(rows.organism) == [row["organism"] for row in proteins]
    for _, group in rows.groupby("organism", dropna=False):
        counts = [brute.shingle_counts(proteins[i]["sequence"], 3) for i in group.index]
        points = brute.to_dense_matrix(counts)
        directions = {row.tobytes() for row in brute.unit(points).round(12)}
        centre_distances, is_nearest = brute.distances_to_own_mean(
            points, group.cluster, "cosine"
        )
        assert group.cluster.nunique() == min(4, len(directions))
        assert brute.is_numbered_by_first_entry(group.cluster)
        assert group.centre_distance.to_numpy() == approx(centre_distances, abs=2e-9)
        all_is_nearest.extend(is_nearest)
    assert np.mean(all_is_nearest) >= 0.95


def test_refined_centres_match_twenty_lloyd_iterations(spark, folder):
    exact_fit = run(
        clustering.refine_saved_centres, spark, folder, "model_id", "cluster"
    )
    approx_fit = run(clustering.approx_kmeans_refit, spark, folder, "model_id", "entry")

    for model_id, model in brute.read_saved_models(folder, "saved_centres").items():
        points, saved_centres = brute.points_and_centres(folder, model)
        distance, k = model[0]["distance"], len(model)
        centres = brute.lloyd(points, saved_centres, distance)
        labels = brute.nearest(points, centres, distance)
        costs = np.bincount(
            labels, brute.gaps(points, centres, distance).min(axis=1), k
        )
        shifts = np.diag(brute.gaps(saved_centres, centres, distance))
        rows = exact_fit[exact_fit.model_id == model_id]
        assignments = approx_fit[approx_fit.model_id == model_id]
        assert list(rows["size"]) == list(np.bincount(labels, minlength=k))
        assert rows.cluster_cost.to_numpy() == approx(costs, rel=1e-9, abs=1e-6)
        assert rows.centre_shift.to_numpy() == approx(shifts, rel=1e-9, abs=1e-8)
        assert len(assignments) == len(points)
        if len(points):
            centre_distances = brute.distances_to_own_mean(
                points, assignments.cluster, distance
            )[0]
            assert assignments.centre_distance.to_numpy() == approx(
                centre_distances, rel=1e-9, abs=1e-6
            )
            assert centre_distances.sum() <= 1.02 * costs.sum()


def test_saved_mixture_assignments_and_likelihoods_match_reference(spark, folder):
    assignments = run(
        saved_models.assign_mixture_components, spark, folder, "model_id", "entry"
    )
    totals = run(saved_models.mixture_log_likelihood, spark, folder, "model_id")

    for model_id, model in brute.read_saved_models(folder, "saved_mixtures").items():
        mixture = brute.parse_saved_mixture(model)
        entries, points = brute.read_stored_points(
            folder, model[0]["in_file"], len(model[0]["mean"])
        )
        log_densities = np.logaddexp.reduce(
            brute.weighted_log_densities(points, *mixture), axis=1
        )
        responsibilities = brute.memberships(points, *mixture)
        rows = assignments[assignments.model_id == model_id]
        total = totals[totals.model_id == model_id]
        # One hand-built vector is an exact tie; round so floating-point error cannot break it.
        expected_labels = responsibilities.round(13).argmax(axis=1)
        assert list(rows.entry) == entries and list(rows.cluster) == list(
            expected_labels
        )
        assert rows.probability.to_numpy() == approx(
            responsibilities.max(axis=1), rel=1e-9
        )
        assert rows.log_density.to_numpy() == approx(log_densities, rel=1e-9)
        mean_log_density = log_densities.mean() if entries else np.nan
        expected = [
            model_id,
            len(model),
            len(entries),
            log_densities.sum(),
            mean_log_density,
        ]
        assert list(total.iloc[0]) == approx(expected, rel=1e-9, nan_ok=True)


def test_refined_mixtures_match_reference_expectation_maximization(spark, folder):
    refined = run(
        clustering.refine_saved_mixtures, spark, folder, "model_id", "cluster"
    )

    for model_id, model in brute.read_saved_models(folder, "saved_mixtures").items():
        rows = refined[refined.model_id == model_id]
        mixture = brute.parse_saved_mixture(model)
        points = brute.read_stored_points(
            folder, model[0]["in_file"], len(model[0]["mean"])
        )[1]
        if not len(points):
            assert rows.empty
            continue
        history = [brute.log_likelihood(points, *mixture)]
        while len(history) == 1 or (
            len(history) <= 100 and abs(history[-1] - history[-2]) >= 0.01
        ):
            responsibilities = brute.memberships(points, *mixture)
            mixture = brute.estimate_mixture(points, responsibilities, 0.01, mixture)
            history.append(brute.log_likelihood(points, *mixture))
        labels = brute.weighted_log_densities(points, *mixture).argmax(axis=1)
        assert set(rows["rounds"]) == {len(history) - 1}
        assert rows.log_likelihood.unique() == approx(history[-1:], rel=1e-7)
        assert rows.weight.to_numpy() == approx(mixture[0], rel=1e-7, abs=1e-9)
        assert rows.mean_sum.to_numpy() == approx(mixture[1].sum(axis=1), rel=1e-7)
        assert list(rows["size"]) == list(np.bincount(labels, minlength=len(model)))


def test_fitted_mixture_matches_sample_moments(spark, folder):
    rows = run(clustering.gaussian_mixture_fit, spark, folder, "cluster", "i", "j")
    points = brute.min_max_scale(narrow_points(folder))
    shape = 4, points.shape[1], points.shape[1]
    weights = rows.weight.to_numpy().reshape(shape)[:, 0, 0]
    means = rows["mean"].to_numpy().reshape(shape)[:, :, 0]
    covariances = rows.covariance.to_numpy().reshape(shape)
    total_covariance = np.tensordot(weights, covariances, 1) + np.cov(
        means.T, aweights=weights, bias=True
    )
    single_gaussian = brute.estimate_mixture(points, np.ones((len(points), 1)), 1e-6)
    mixture = weights, means, covariances + 1e-6 * np.eye(shape[1])

    assert weights.sum() == approx(1) and list(weights) == sorted(weights, reverse=True)
    assert np.array_equal(covariances, covariances.mT)
    assert np.linalg.eigvalsh(covariances).min() > -1e-12
    assert weights @ means == approx(points.mean(axis=0), abs=1e-9)
    assert total_covariance == approx(np.cov(points.T, bias=True), abs=1e-9)
    assert brute.log_likelihood(points, *mixture) > brute.log_likelihood(
        points, *single_gaussian
    )


def test_soft_memberships_are_consistent_with_fitted_mixture(spark, folder):
    rows = run(clustering.mixture_from_sequences, spark, folder, "entry", "cluster")
    proteins = proteins_by_entry(folder)
    terms = brute.ranked_terms((row["sequence"] for row in proteins), 3)[:64]
    counts = (brute.shingle_counts(row["sequence"], 3) for row in proteins)
    matrix = np.array(
        [[term_counts[term] for term in terms] for term_counts in counts], float
    )
    is_nonzero = matrix.any(axis=1)
    points = brute.min_max_scale(matrix[is_nonzero])
    posteriors = rows.probability.to_numpy().reshape(-1, 4)
    mixture = brute.estimate_mixture(points, posteriors, 1e-6)
    single_gaussian = brute.estimate_mixture(points, np.ones((len(points), 1)), 1e-6)

    assert list(rows.entry[::4]) == [
        proteins[i]["entry"] for i in np.flatnonzero(is_nonzero)
    ]
    assert posteriors.min() >= 0 and posteriors.sum(axis=1) == approx(1)
    assert brute.log_likelihood(points, *mixture) > brute.log_likelihood(
        points, *single_gaussian
    )
    assert (
        np.mean(
            brute.weighted_log_densities(points, *mixture).argmax(axis=1)
            == posteriors.argmax(axis=1)
        )
        >= 0.8
    )


def test_principal_components(spark, folder):
    rows = run(feature_sets.reduce_feature_width, spark, folder, "entry", "component")
    entries, points = brute.read_stored_points(folder, PRESENCE)
    scores = rows.score.to_numpy().reshape(len(entries), -1)
    centred = points - points.mean(axis=0)
    variances = scores.var(axis=0)
    max_explained_variance = np.linalg.eigvalsh(centred @ centred.T)[-16:].sum() / len(
        entries
    )
    components = np.linalg.lstsq(centred, scores[:, variances > 1e-6])[0]

    assert list(rows.entry.unique()) == entries and scores.shape[1] >= min(
        16, points.shape[1]
    )
    assert scores.mean(axis=0) == approx(0, abs=1e-9) and np.all(
        np.diff(variances) <= 1e-9
    )
    assert (
        0.95 * max_explained_variance
        <= variances.sum()
        <= max_explained_variance * (1 + 1e-12)
    )
    assert components.T @ components == approx(np.eye(components.shape[1]), abs=1e-6)


def assert_valid_trials(rows: pd.DataFrame, folder: str) -> None:
    assert not rows.duplicated(["in_file", "distance", "k", "model"]).any()
    for (in_file, distance), trials in rows.groupby(["in_file", "distance"]):
        points = brute.read_stored_points(folder, in_file)[1]
        assert (trials.mean_cluster_size * trials.k).to_numpy() == approx(len(points))
        assert trials.eval(
            "min_cluster_size <= mean_cluster_size <= max_cluster_size"
        ).all()
        assert trials.silhouette_cost.between(-1, 1).all()
        if distance != "N/A":
            assert trials.distance_cost.between(
                0, one_cluster_cost(points, distance)
            ).all()
            assert trials.min_cluster_size.min() >= 1


def test_full_grid(spark, tiny_tables):
    rows = run(clustering.clustering_experiment_job, spark, tiny_tables, "k")

    assert len(rows) == 432 and set(rows.in_file) == {
        s.path("/data") for s in DEFAULT_FEATURES
    }
    assert rows.has_distance_cost.all() and not rows.has_log_likelihood.any()
    assert_valid_trials(rows, tiny_tables)
    for _, trials in rows[rows.model == "BisectingKMeans"].groupby(
        ["in_file", "distance"]
    ):
        assert trials.distance_cost.is_monotonic_decreasing


def test_resumed_grid(spark, tiny_tables):
    rows = run(clustering.resume_clustering_experiment, spark, tiny_tables, "in_file")

    assert list(rows.attempt) == [1] * 12 + [2] * 12
    assert_valid_trials(rows, tiny_tables)


def test_mixture_sweep_skips_high_dimensional_feature_sets(spark, tables):
    rows = run(clustering.mixture_experiment_job, spark, tables, "in_file", "k")
    fitted = rows[rows.in_file == NARROW]
    skipped = rows[rows.in_file != NARROW]
    points = brute.min_max_scale(narrow_points(tables))
    single_gaussian = brute.estimate_mixture(points, np.ones((len(points), 1)), 1e-6)
    metric_cols = [
        "silhouette_cost",
        "log_likelihood",
        "min_cluster_size",
        "mean_cluster_size",
    ]

    assert list(rows.k) == list(range(2, 20)) * 7 and set(rows.distance_cost) == {0}
    assert set(fitted.status) == {"fitted"} and fitted.has_log_likelihood.all()
    assert set(skipped.status) == {"too_wide"} and not skipped.has_log_likelihood.any()
    assert skipped[metric_cols].isna().all(axis=None)
    assert fitted.log_likelihood.min() > brute.log_likelihood(points, *single_gaussian)
    assert_valid_trials(fitted, tables)


def test_mixtures_on_high_dimensional_feature_sets(spark, tiny_tables):
    rows = run(clustering.mixture_on_wide_features, spark, tiny_tables, "in_file", "k")

    assert list(rows.k) == list(range(2, 20)) * 6 and set(rows.status) == {"fitted"}
    assert rows.width.min() > 1000 and rows.variance_kept.between(0.01, 1).all()
    assert np.isfinite(rows[["log_likelihood", "bic"]]).all(axis=None)
    assert_valid_trials(rows, tiny_tables)


def test_single_trial(spark, folder):
    (row,) = clustering.single_trial_from_sequences(spark, folder).collect()
    counts = [
        brute.shingle_counts(row["sequence"], 3) for row in proteins_by_entry(folder)
    ]
    points = brute.to_dense_matrix(
        [term_counts for term_counts in counts if term_counts]
    )

    assert (row.total_rows, row.dropped_rows) == (
        len(counts),
        len(counts) - len(points),
    )
    assert row.one_cluster_cost == approx(one_cluster_cost(points, "cosine"))
    assert 0 < row.distance_cost < row.one_cluster_cost
    assert 1 <= row.min_cluster_size <= row.mean_cluster_size == len(points) / 4
    assert -1 <= row.silhouette_cost <= 1 and 0 < row.cosine_silhouette <= 1


@pytest.mark.parametrize("name", ["tiny_tables", "awkward_tables"])
def test_selects_k_by_silhouette_and_elbow(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = run(clustering.sequences_to_chosen_k, spark, folder, "n_shingles", "k")
    lengths = [len(row["sequence"] or "") for row in proteins_by_entry(folder)]

    assert list(zip(rows.n_shingles, rows.k, strict=True)) == list(
        product((3, 4, 5), range(2, 20))
    )
    for n, trials in rows.set_index("k").groupby("n_shingles"):
        second_differences = trials.distance_cost.diff().diff().shift(-1)
        assert set(trials.vectors) == {sum(length >= n for length in lengths)}
        assert list(trials.index[trials.is_best_silhouette]) == [
            trials.silhouette_cost.idxmax()
        ]
        assert list(trials.index[trials.is_elbow]) == [second_differences.idxmax()]


def test_approx_radii_and_silhouettes(spark, folder):
    radii = run(
        saved_models.approx_cluster_radius, spark, folder, "model_id", "cluster"
    )
    estimates = run(saved_models.approx_euclidean_silhouette, spark, folder, "model_id")
    models = brute.read_saved_models(folder, "saved_centres")

    assert (
        set(radii.model_id) == set(estimates.model_id)
        and len(estimates) >= len(models) - 1
    )
    for model_id, num_vectors, estimate in estimates.itertuples(index=False):
        points, centres = brute.points_and_centres(folder, models[model_id])
        distance = models[model_id][0]["distance"]
        labels = brute.nearest(points, centres, distance)
        exact_silhouette = np.nan
        if len(set(labels)) > 1:
            pairwise_distances = np.sqrt(brute.gaps(points, points, "euclidean"))
            exact_silhouette = brute.silhouettes(pairwise_distances, labels).mean()
        assert num_vectors == len(points) and estimate == approx(
            exact_silhouette, abs=0.03, nan_ok=True
        )
        for row in radii[radii.model_id == model_id].itertuples():
            members = points[labels == row.cluster]
            sorted_distances = np.sort(
                brute.gaps(members, centres, distance)[:, row.cluster]
            )
            assert row.size == len(sorted_distances)
            for quantile, radius in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                min_rank = (quantile - 0.005) * row.size
                max_rank = (quantile + 0.005) * row.size
                ranks = np.floor(min_rank), np.ceil(max_rank) + 1
                low, high = sorted_distances[
                    np.clip(ranks, 1, row.size).astype(int) - 1
                ]
                assert low - 1e-6 <= radius <= high + 1e-6


def test_approx_distinct_shingles(spark, folder):
    rows = features.approx_distinct_shingles(spark, folder).collect()
    proteins = proteins_by_entry(folder)

    assert len(rows) == 3 * (len({row["organism"] for row in proteins}) + 1)
    for row in rows:
        counts = Counter()
        for protein in proteins:
            if row.scope == "all" or protein["organism"] == row.organism:
                counts.update(brute.shingle_counts(protein["sequence"], row.n_shingles))
        assert row.occurrences == counts.total()
        assert row.distinct_estimate == approx(
            len(counts), rel=0.05, abs=3 if counts else 0
        )


def test_approx_frequent_shingles(spark, folder):
    rows = features.approx_frequent_shingles(spark, folder).collect()
    counts = Counter()
    for protein in proteins_by_entry(folder):
        counts.update(brute.shingle_counts(protein["sequence"], 5))
    total = counts.total()

    assert {term for term in counts if counts[term] >= total / 10_000} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.total_occurrences == total and counts[row.term] >= total / 20_000
        assert abs(row.count_estimate - counts[row.term]) <= total / 20_000


def test_hashed_vectors_count_every_shingle(spark, folder):
    rows = run(features.hashed_shingle_vectors, spark, folder, "entry")
    proteins = [
        row for row in proteins_by_entry(folder) if len(row["sequence"] or "") >= 5
    ]
    counts = [brute.shingle_counts(row["sequence"], 5) for row in proteins]
    features_by_sequence = {}

    assert list(rows.entry) == [row["entry"] for row in proteins]
    assert rows.nonzeros.sum() >= 0.98 * sum(map(len, counts))
    for row, protein, term_counts in zip(
        rows.itertuples(), proteins, counts, strict=True
    ):
        indices, values = np.array(
            [pair.split(":") for pair in row.features.split(" ")], int
        ).T
        assert np.all(np.diff([-1, *indices, 1 << 18]) > 0)
        assert row.value_sum == values.sum() == term_counts.total()
        assert row.nonzeros == len(indices) <= len(term_counts)
        assert (
            features_by_sequence.setdefault(protein["sequence"], row.features)
            == row.features
        )


def test_shards_are_balanced(spark, folder):
    rows = run(ingestion.rebalance_sequences, spark, folder, "entry")
    proteins = pd.DataFrame(proteins_by_entry(folder))[
        ["entry", "entry_name", "sequence"]
    ]
    shard_sizes = np.bincount(rows.shard, minlength=18)

    assert rows.drop(columns="shard").equals(proteins)
    assert len(shard_sizes) == 18 and np.ptp(shard_sizes) <= 1


def test_online_kmeans_processes_each_change_exactly_once(spark, folder):
    rows = run(streams.stream_online_kmeans, spark, folder, "model_id", "cluster")
    terms = {row["term"] for row in brute.read_rows(folder, "saved_vocabulary")}
    change_ids = {
        row["change_id"]
        for row in brute.read_rows(folder, "protein_changes")
        if not row["withdrawn"]
        and terms & set(brute.shingle_counts(row["sequence"], 3))
    }

    assert len(rows) == len(brute.read_rows(folder, "saved_centres", in_file=COUNTS[3]))
    assert set(rows.groupby("model_id").arrivals.sum()) == {len(change_ids)}
    assert (rows.centre_shift > 0).equals(rows.arrivals > 0)
    assert rows.weight.to_numpy() == approx(100 + rows.arrivals)
