"""Fitted models and their prediction logic for batches of vectors.

``assign`` returns cluster IDs, and ``describe`` returns the columns listed in ``COLUMNS``.
Distances are squared Euclidean or cosine (one minus the similarity), and ties go to the lower ID.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np

from strandwise.functions.settings import COSINE
from strandwise.functions.sparse import ROUGH_ERROR, SparseRows

# Differences below this fraction of the operands' magnitude are treated as round-off error.
RELATIVE_TOLERANCE = 1e-14
UNNUMBERED = -1


def distances(vectors: SparseRows, centres: SparseRows, metric: str) -> np.ndarray:
    """Compute the vector-to-centre distance matrix. A zero centre has cosine distance 1."""
    if metric == COSINE:
        return zero_roundoff(
            1 - vectors.dots(centres) / np.outer(vectors.norms, centres.norms), 1
        )
    scale = vectors.squares[:, None] + centres.squares
    return zero_roundoff(scale - 2 * vectors.dots(centres), scale)


def _distance_bounds(
    vectors: SparseRows, centres: SparseRows, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cheap lower and upper bounds on :func:`distances`. They overlap for any possible tie."""
    cosines = vectors.rough_cosines(centres)
    if metric == COSINE:
        return 1 - cosines - ROUGH_ERROR, 1 - cosines + ROUGH_ERROR
    scale = vectors.squares[:, None] + centres.squares
    cross_scale = 2 * np.outer(vectors.norms, centres.norms)
    approx = scale - cross_scale * cosines
    error = cross_scale * ROUGH_ERROR + 8 * RELATIVE_TOLERANCE * scale
    return approx - error, approx + error


def zero_roundoff(differences: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    """Set differences to 0 where they are negative or within round-off error relative to ``scale``."""
    return np.where(differences <= RELATIVE_TOLERANCE * scale, 0.0, differences)


def _tie_tolerance(
    vectors: SparseRows, min_dists: np.ndarray, metric: str
) -> np.ndarray | float:
    return (
        RELATIVE_TOLERANCE
        if metric == COSINE
        else RELATIVE_TOLERANCE * (vectors.squares + min_dists)
    )


@dataclass(frozen=True, eq=False)
class CentreModel:
    """A k-means model that assigns each vector to the nearest of ``centres``.

    Fitting also sets ``means``, the mean of the vectors assigned to each centre, and distances are
    then reported to those. They equal the centres once the fit has converged.
    """

    COLUMNS: ClassVar[str] = "cluster int, centre_distance double"

    distance: str
    width: int
    centres: SparseRows
    means: SparseRows | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def final_centres(self) -> SparseRows:
        return self.centres if self.means is None else self.means

    def nearest(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centre and the distance to it."""
        return self.nearest_in(distances(vectors, self.centres, self.distance), vectors)

    def nearest_in(
        self, dist_matrix: np.ndarray, vectors: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`nearest`, but use a precomputed distance matrix."""
        min_dists = dist_matrix.min(axis=1)
        tied = (
            dist_matrix
            <= (min_dists + _tie_tolerance(vectors, min_dists, self.distance))[:, None]
        )
        return tied.argmax(axis=1), min_dists

    def assign(self, vectors: SparseRows) -> np.ndarray:
        """Return the same labels as :meth:`nearest`. Large batches resolve most from bounds alone."""
        if not vectors.suits_rough_cosines(self.centres):
            return self.nearest(vectors)[0]
        lower, upper = _distance_bounds(vectors, self.centres, self.distance)
        labels, min_upper = self.nearest_in(upper, vectors)
        if (
            ambiguous := np.flatnonzero((lower <= min_upper[:, None]).sum(axis=1) > 1)
        ).size:
            labels[ambiguous] = self.nearest(vectors.take(ambiguous))[0]
        return labels

    def describe(self, vectors: SparseRows) -> list[np.ndarray]:
        labels, dists = self.nearest(vectors)
        if self.means is not None:
            dists = distances(vectors, self.means, self.distance)[
                np.arange(len(labels)), labels
            ]
        return [labels, dists]


@dataclass(frozen=True, eq=False)
class SplitTree:
    """A bisecting k-means model that routes each vector from root to leaf via the nearer child.

    A node's path has one ``0`` or ``1`` per split above it. ``paths`` lists parents before their
    children and is aligned with ``centres`` and ``means``. ``clusters`` maps leaf paths to IDs.
    """

    COLUMNS: ClassVar[str] = "cluster int, path string, centre_distance double"

    distance: str
    width: int
    paths: tuple[str, ...]
    clusters: Mapping[str, int]
    centres: SparseRows
    means: SparseRows | None = None

    @property
    def k(self) -> int:
        return len(self.clusters)

    @property
    def final_centres(self) -> SparseRows:
        return self.centres if self.means is None else self.means

    def assign(self, vectors: SparseRows) -> np.ndarray:
        if not vectors.suits_rough_cosines(self.centres):
            return self._cluster_of_node[self._descend(vectors)[0]]
        lower, upper = _distance_bounds(vectors, self.centres, self.distance)
        nodes = self._leaves(vectors, lower, upper)
        if (
            ambiguous := np.flatnonzero(nodes != self._leaves(vectors, upper, lower))
        ).size:
            nodes[ambiguous] = self._descend(vectors.take(ambiguous))[0]
        return self._cluster_of_node[nodes]

    def describe(self, vectors: SparseRows) -> list[np.ndarray]:
        nodes, dist_matrix = self._descend(vectors)
        if self.means is not None:
            dist_matrix = distances(vectors, self.means, self.distance)
        paths = np.array(self.paths, object)
        return [
            self._cluster_of_node[nodes],
            paths[nodes],
            dist_matrix[np.arange(len(nodes)), nodes],
        ]

    @cached_property
    def _cluster_of_node(self) -> np.ndarray:
        return np.array([self.clusters.get(path, UNNUMBERED) for path in self.paths])

    def _descend(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        dist_matrix = distances(vectors, self.centres, self.distance)
        return self._leaves(vectors, dist_matrix, dist_matrix), dist_matrix

    def _leaves(
        self, vectors: SparseRows, left_dists: np.ndarray, right_dists: np.ndarray
    ) -> np.ndarray:
        """Return each vector's leaf node, given its distances to the left and right children."""
        node_by_path = {path: node for node, path in enumerate(self.paths)}
        nodes = np.zeros(len(vectors), np.intp)
        for path, node in node_by_path.items():
            if path not in self.clusters:
                left = node_by_path[path + "0"]
                right = node_by_path[path + "1"]
                limit = right_dists[:, right] + _tie_tolerance(
                    vectors, right_dists[:, right], self.distance
                )
                nearer_child = np.where(left_dists[:, left] <= limit, left, right)
                nodes = np.where(nodes == node, nearer_child, nodes)
        return nodes


@dataclass(frozen=True, eq=False)
class Mixture:
    """A full-covariance Gaussian mixture that assigns each vector to its most probable component.

    Densities are computed in log space to avoid underflow for vectors far from all components.
    """

    COLUMNS: ClassVar[str] = (
        "cluster int, probabilities array<double>, log_density double"
    )

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def k(self) -> int:
        return len(self.weights)

    @property
    def width(self) -> int:
        return self.means.shape[1]

    def whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's weighted log density at its mean, and its whitening matrix."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        half_log_dets = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        with np.errstate(divide="ignore"):
            log_peaks = (
                np.log(self.weights)
                - half_log_dets
                - self.width / 2 * math.log(2 * math.pi)
            )
        return log_peaks, np.linalg.inv(cholesky_factors)

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior component probabilities and the log density of each dense point."""
        log_peaks, whiteners = self.whitening()
        log_probs = np.empty((self.k, len(points)))
        points_t = np.ascontiguousarray(points.T)
        for component, whitener in enumerate(whiteners):
            whitened = whitener @ (points_t - self.means[component, :, None])
            log_probs[component] = (
                log_peaks[component] - np.einsum("ij,ij->j", whitened, whitened) / 2
            )
        return softmax_with_logsumexp(log_probs)

    def assign(self, vectors: SparseRows) -> np.ndarray:
        return self.describe(vectors)[0]

    def describe(self, vectors: SparseRows) -> list[np.ndarray]:
        probabilities, log_densities = self.memberships(vectors.to_dense(self.width))
        return [likeliest(probabilities), probabilities.T, log_densities]


def softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the softmax and log-sum-exp of each column."""
    max_logits = logits.max(axis=0)
    exp_logits = np.exp(logits - max_logits)
    totals = exp_logits.sum(axis=0)
    return exp_logits / totals, max_logits + np.log(totals)


def likeliest(probabilities: np.ndarray) -> np.ndarray:
    """Return the argmax of each column. Ties within round-off error go to the first row."""
    return (
        probabilities >= probabilities.max(axis=0) - 100 * RELATIVE_TOLERANCE
    ).argmax(axis=0)


@dataclass(frozen=True, eq=False)
class Projection:
    """A PCA model that projects mean-centred vectors onto the columns of ``directions``."""

    COLUMNS: ClassVar[str] = "scores array<double>"

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    @property
    def width(self) -> int:
        return len(self.mean)

    def scores(self, vectors: SparseRows) -> np.ndarray:
        return vectors.times(self.directions) - self.mean @ self.directions

    def describe(self, vectors: SparseRows) -> list[np.ndarray]:
        return [self.scores(vectors)]


Model = CentreModel | SplitTree | Mixture | Projection
