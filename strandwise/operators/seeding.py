"""Initialize cluster centres from a weighted sample that represents all vectors."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import cached_property

import numpy as np

from strandwise.functions.settings import COSINE, EUCLIDEAN
from strandwise.functions.sparse import CELL_BYTES, NO_ROWS, SparseRows
from strandwise.models import CentreModel, distances
from strandwise.operators.blocks import ModelRequest, VectorBlocks
from strandwise.operators.partials import Partial
from strandwise.operators.sampling import (
    NUM_LOCAL_TRIALS,
    CandidateSampler,
    WeightedSample,
    greedy_kmeans_plus_plus,
)
from strandwise.plans.grids import Trial

EXTRA_DIRECTIONS = 16
SAMPLE_ITERATIONS = 15
# Above this size, reached only for k in the hundreds, a pairwise matrix is not worth the cost.
MAX_PAIRWISE_SAMPLE_SIZE = 4096
_DUPLICATE_TOLERANCE = 1e-9
_MIN_DIRECTION_NORM = 1e-4
_EPSILON = 1e-300


def initialize_centres(
    blocks: VectorBlocks, trials: Iterable[Trial], among_vectors: bool = False
) -> dict[Trial, SparseRows]:
    """Return the initial centres for each trial.

    All trials share their passes, and those with the same feature set and sampler share a sample.
    If ``among_vectors`` is set, centres are input vectors, with their keys, instead of means.
    """
    key_by_trial, ks_by_key = {}, defaultdict(set)
    for trial in trials:
        if not np.isfinite(blocks.sets[trial.in_file].mean_square):
            raise FloatingPointError(f"the squared lengths in {trial.in_file} overflow")
        key_by_trial[trial] = _get_sample_key(trial)
        ks_by_key[key_by_trial[trial]].add(trial.k)

    def seed_centres(seeder: Seeder, ks: list[int]) -> Partial:
        """Stack the initial centres for all ``ks``, recording each centre's k in the stats."""
        centres = list(map(seeder.members if among_vectors else seeder.centres, ks))
        return Partial(
            np.repeat(ks, list(map(len, centres))), SparseRows.stack(centres)
        )

    pending, seeded = {}, {}
    for (in_file, sampler), ks in ks_by_key.items():
        if seeder := blocks.seeders.get((in_file, sampler)):
            seeded[in_file, sampler] = seed_centres(seeder, sorted(ks))
            continue
        size_bytes = sum(map(blocks.sets[in_file].bytes_of_sums, ks))
        pending[in_file, sampler] = ModelRequest(
            in_file, (sampler, sorted(ks), NO_ROWS), size_bytes
        )
    seeded |= _map_samples(blocks, pending, seed_centres)
    partials = {trial: seeded[key] for trial, key in key_by_trial.items()}
    return {t: p.rows.take(np.flatnonzero(p.stats == t.k)) for t, p in partials.items()}


def precompute_samples(blocks: VectorBlocks, trials: Iterable[Trial]) -> None:
    """Cache the trials' samples on ``blocks``, so that fitting in batches draws each only once."""
    pending = {}
    for in_file, sampler in map(_get_sample_key, trials):
        summary = blocks.sets[in_file]
        if np.isfinite(summary.mean_square):
            size_bytes = (
                2 * sampler.size * CELL_BYTES * summary.cells // summary.vectors
            )
            pending[in_file, sampler] = ModelRequest(
                in_file, (sampler, [], NO_ROWS), size_bytes
            )
    partials = _map_samples(
        blocks, pending, lambda seeder, _: Partial(seeder.weights, seeder.sample.rows)
    )
    for (in_file, sampler), partial in partials.items():
        sample = WeightedSample(
            partial.rows, partial.stats, np.zeros(len(partial.rows)), False
        )
        blocks.seeders[in_file, sampler] = Seeder(sample, sampler)


def _get_sample_key(trial: Trial) -> tuple[str, CandidateSampler]:
    distance = COSINE if trial.distance == COSINE else EUCLIDEAN
    return trial.in_file, CandidateSampler.for_clusters(distance, trial.seed, trial.k)


def _map_samples(
    blocks: VectorBlocks,
    requests: Mapping[tuple, ModelRequest],
    map_fn: Callable[..., Partial],
) -> dict[tuple, Partial]:
    """Run passes until each sample is final, then call ``map_fn(seeder, ks)`` on the executors."""

    def sample_block(rows: SparseRows, state: tuple) -> Partial:
        sampler, _, candidates = state
        return sampler.draw(rows, candidates)

    def finalize_pass(partial: Partial, state: tuple) -> Partial:
        """Return the result of ``map_fn``, or the next pass's candidates with empty stats."""
        sampler, ks, candidates = state
        sample = sampler.weigh(sampler.merge([partial]), candidates)
        if (next_candidates := sampler.more_candidates(sample)) is not None:
            return Partial(np.empty(0), next_candidates)
        return map_fn(Seeder(sample, sampler), ks)

    pending, results = dict(requests), {}
    while pending:
        largest = max(
            (sampler for _, sampler in pending), key=lambda sampler: sampler.size
        )
        for key, result in blocks.aggregate(
            sample_block, pending, largest.merge, finalize_pass
        ).items():
            request = pending.pop(key)
            if result.stats.size:
                results[key] = result
            else:
                pending[key] = replace(request, model=(*request.model[:2], result.rows))
    return results


class Seeder:
    """Finds initial centres for any k from one sample, or fewer if too few vectors are distinct."""

    def __init__(self, sample: WeightedSample, sampler: CandidateSampler):
        self.sample = sample
        self.lottery = sampler
        self.rows = sample.rows.unit if sampler.distance == COSINE else sample.rows
        self.weights = sample.weights.clip(1)

    def centres(self, k: int) -> SparseRows:
        """Return ``k`` initial centres, each with at least one assigned vector.

        Individual shingle vectors make poor centres because they overlap little with most others.
        Instead, the sample is clustered along its leading singular directions (Kumar and Kannan,
        2010) and the cluster means are used. This saves a third to a half of the iterations.
        """
        rng = self.lottery.random()
        distance = self.lottery.distance
        if len(self.rows) > MAX_PAIRWISE_SAMPLE_SIZE:
            return self._far_apart(k)
        points, weights = self._coordinates[:, : k + EXTRA_DIRECTIONS], self.weights
        if distance == COSINE:
            points, weights = _normalize(points), weights * np.linalg.norm(
                points, axis=1
            )
        restarts = (
            _fit_weighted_kmeans(points, weights, k, distance, rng)
            for _ in range(NUM_LOCAL_TRIALS)
        )
        _, labels = min(restarts, key=lambda result: result[0])
        cluster_weights = np.bincount(labels, self.weights)
        means = self.rows.sum_by(labels, k, cluster_weights[labels] / self.weights)
        if len(set(CentreModel(distance, means.extent, means).assign(self.rows))) == k:
            return means
        return self._far_apart(k)

    def members(self, k: int) -> SparseRows:
        """Greedily choose ``k`` medoids to minimize the cost, then reselect each given the rest."""
        if len(self.rows) > MAX_PAIRWISE_SAMPLE_SIZE:
            return self._far_apart(k)
        dists = distances(self.rows, self.rows, self.lottery.distance)
        chosen = []
        for _ in range(2 * k):
            chosen = chosen[1 - k :]
            min_dists = dists[:, chosen].min(axis=1, initial=np.inf)
            if not (eligible := np.flatnonzero(min_dists >= _DUPLICATE_TOLERANCE)).size:
                break
            costs = self.weights @ np.minimum(dists[:, eligible], min_dists[:, None])
            chosen.append(eligible[costs.argmin()])
        return self.rows.take(chosen)

    @cached_property
    def _coordinates(self) -> np.ndarray:
        sqrt_weights = np.sqrt(self.weights)[:, None]
        eigvals, eigvecs = np.linalg.eigh(
            sqrt_weights * self.rows.dots(self.rows) * sqrt_weights.T
        )
        return (eigvecs * np.sqrt(eigvals.clip(0)) / sqrt_weights)[:, ::-1]

    def _far_apart(self, k: int) -> SparseRows:
        def distances_to(chosen: np.ndarray) -> np.ndarray:
            return distances(self.rows, self.rows.take(chosen), self.lottery.distance)

        return self.rows.take(
            greedy_kmeans_plus_plus(
                distances_to, self.weights, k, self.lottery.random()
            )[0]
        )


def _fit_weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    distance: str,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means to the projected sample and return the cost and labels."""
    squares = (points * points).sum(axis=1, keepdims=True)

    def distances_to(centres: np.ndarray) -> np.ndarray:
        return (
            squares + (centres * centres).sum(axis=1) - 2 * points @ centres.T
        ).clip(0)

    centres = points[
        greedy_kmeans_plus_plus(
            lambda chosen: distances_to(points[chosen]), weights, k, rng
        )[0]
    ]
    labels = None
    for _ in range(SAMPLE_ITERATIONS):
        dists = distances_to(_normalize(centres) if distance == COSINE else centres)
        # Count data produces exact ties. Compare in float32 so rounding error does not break them.
        previous_labels = labels
        labels = dists.astype(np.float32).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        membership = (labels == np.unique(labels)[:, None]) * weights
        centres = (
            membership @ points / membership.sum(axis=1, keepdims=True).clip(_EPSILON)
        )
    return weights @ dists.min(axis=1), labels


def _normalize(points: np.ndarray) -> np.ndarray:
    """L2-normalize projected unit vectors. Those that are only numerical noise stay near zero."""
    return points / np.linalg.norm(points, axis=1, keepdims=True).clip(
        _MIN_DIRECTION_NORM
    )
