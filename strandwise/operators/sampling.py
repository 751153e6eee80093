"""Build a small weighted sample that represents all vectors, including rare and distant groups.

Sampling takes a few passes, as in parallel k-means++ (Bahmani et al., 2012). Each pass assigns
every vector to its nearest candidate, counts each candidate's members, and samples vectors with
probability weighted by distance. New candidates are chosen from the sample until they no longer
halve the cost. A group is therefore found by its contribution to the cost, however small it is.

Each vector's random sampling key is derived from a hash of its entry and content, so the sample is
independent of row order and partitioning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from strandwise.functions.settings import COSINE
from strandwise.functions.sparse import SparseRows, cache_sized_slices, splitmix64
from strandwise.models import CentreModel, distances
from strandwise.operators.partials import Partial

NUM_LOCAL_TRIALS = 4
_NOISY_BITS = 24
_EPSILON = 1e-100


@dataclass(frozen=True, eq=False)
class WeightedSample:
    """Sampled vectors, how many each represents, and their distances to the nearest candidate."""

    rows: SparseRows
    weights: np.ndarray
    gaps: np.ndarray
    exhaustive: bool


@dataclass(frozen=True)
class CandidateSampler:
    """A sampler that draws about ``size`` vectors and adds ``breadth`` candidates per pass.

    Each pass produces a partial whose stats hold (sampling key, distance, nearest candidate) for
    each sampled vector, followed by (member count, duplicate count, cost) for each candidate.
    """

    distance: str
    seed: int
    breadth: int
    size: int

    @classmethod
    def for_clusters(cls, distance: str, seed: int, k: int) -> Self:
        """Return the sampler for ``k`` initial centres. Up to twenty values of k share one."""
        breadth = 4 if k == 2 else -(-k // 20) * 20
        return cls(distance, seed, breadth, 256 if k == 2 else max(512, 4 * breadth))

    def random(self) -> np.random.Generator:
        """Return a new random generator seeded with ``seed``."""
        return np.random.default_rng(self.seed % (1 << 64))

    def draw(self, rows: SparseRows, candidates: SparseRows) -> Partial:
        """Sample one block. With no candidates yet, distances are measured from the origin."""
        if len(candidates):
            labels, dists = CentreModel(
                self.distance, candidates.extent, candidates
            ).nearest(rows)
        else:
            labels = np.zeros(len(rows), int)
            dists = (
                np.ones(len(rows))
                if self.distance == COSINE
                else rows.squares + _EPSILON
            )
        hashes = _hash_rows(rows)
        if rows.keys is not None:
            hashes += rows.keys.view(np.uint64)
        salt = splitmix64(np.array([self.seed % (1 << 64)], np.uint64)) + len(
            candidates
        )
        sampling_keys = -np.log(
            ((splitmix64(hashes ^ splitmix64(salt)) >> 12) + 0.5) / (1 << 52)
        )

        stats = np.column_stack([sampling_keys, dists, labels])
        eligible = np.flatnonzero(dists > 0)
        selected = eligible[self._winners(stats[eligible])]
        totals = [
            np.bincount(labels, w, len(candidates) or 1)
            for w in (None, dists == 0, dists)
        ]
        return Partial(
            np.vstack([stats[selected], np.column_stack(totals)]), rows.take(selected)
        )

    def merge(self, partials: Sequence[Partial]) -> Partial:
        """Merge per-block samples into the sample that a single combined block would produce."""
        stats = np.concatenate([p.stats[: len(p.rows)] for p in partials])
        totals = sum(p.stats[len(p.rows) :] for p in partials)
        selected = self._winners(stats)
        rows = SparseRows.stack([p.rows for p in partials])
        return Partial(np.vstack([stats[selected], totals]), rows.take(selected))

    def _winners(self, stats: np.ndarray) -> np.ndarray:
        """Select ``size`` rows by lowest key / distance, and half as many by lowest key alone."""
        sampling_keys, order = np.unique(stats[:, 0], return_index=True)
        weighted = np.argsort(sampling_keys / stats[order, 1], kind="stable")[
            : self.size
        ]
        return order[np.union1d(weighted, np.arange(min(self.size // 2, len(order))))]

    def weigh(self, partial: Partial, candidates: SparseRows) -> WeightedSample:
        """Split each candidate's exact member count into weights for it and its sampled members."""
        count = len(partial.rows)
        (sampling_keys, dists, labels), (sizes, duplicates, _) = np.split(
            partial.stats.T, [count], axis=1
        )
        labels = labels.astype(int)
        exclusion_odds = np.zeros(count)
        if count >= self.size:
            weighted_threshold = np.sort(sampling_keys / dists)[self.size - 1]
            thresholds = np.maximum(
                sampling_keys[self.size // 2 - 1], weighted_threshold * dists
            )
            exclusion_odds = -1 / np.expm1(-thresholds) - 1
        unsampled = sizes - duplicates - np.bincount(labels, minlength=len(sizes))
        shares = unsampled / (np.bincount(labels, exclusion_odds, len(sizes)) + 1)
        weights = 1 + exclusion_odds * shares[labels]
        if not len(candidates):
            return WeightedSample(
                partial.rows, weights, np.full(count, np.inf), count < self.size
            )
        return WeightedSample(
            SparseRows.stack([candidates, partial.rows]),
            np.concatenate([duplicates + shares, weights]),
            np.concatenate([np.zeros(len(candidates)), dists]),
            count < self.size,
        )

    def more_candidates(self, sample: WeightedSample) -> SparseRows | None:
        """Return the candidates for the next pass, or None if ``sample`` is final."""
        if sample.exhaustive:
            return None

        def distances_to(chosen: np.ndarray) -> np.ndarray:
            return distances(sample.rows, sample.rows.take(chosen), self.distance)

        chosen, dists = greedy_kmeans_plus_plus(
            distances_to, sample.weights, self.breadth, self.random(), sample.gaps
        )
        if not 2 * sample.weights @ dists < sample.weights @ sample.gaps:
            return None
        return sample.rows.take([*np.flatnonzero(sample.gaps == 0), *chosen])


def _hash_rows(rows: SparseRows) -> np.ndarray:
    hashes = np.empty(len(rows.values), np.uint64)
    for span in cache_sized_slices(len(hashes), 4):
        # Round off the low-order bits, which vary with summation order in computed values.
        bits = (
            rows.values[span].view(np.uint64) + (1 << (_NOISY_BITS - 1))
        ) >> _NOISY_BITS
        hashes[span] = splitmix64(
            splitmix64(rows.indices[span].astype(np.uint64)) ^ bits
        )
    return rows.per_row(hashes)


def greedy_kmeans_plus_plus(
    distances_to: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    min_dists: np.ndarray | None = None,
) -> tuple[list[int], np.ndarray]:
    """Choose up to ``k`` distinct points by greedy k-means++, each the best of a few local trials.

    Also returns each point's distance to the nearest chosen point, capped at ``min_dists``.
    """
    min_dists = np.full(len(weights), np.inf) if min_dists is None else min_dists
    scores = weights if np.isinf(min_dists).all() else weights * min_dists
    chosen = []
    while len(chosen) < k and scores.any():
        candidates = rng.choice(len(scores), NUM_LOCAL_TRIALS, p=scores / scores.sum())
        dists = np.minimum(distances_to(candidates), min_dists[:, None])
        costs = weights @ dists
        best = (costs <= costs.min() * (1 + 1e-9)).argmax()
        chosen.append(candidates[best])
        min_dists = dists[:, best]
        min_dists[chosen] = 0
        scores = weights * min_dists
    return chosen, min_dists
