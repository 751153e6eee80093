"""Lloyd's k-means with Euclidean or cosine distance, fitting many models in shared passes.

MLlib fits one model per pass, broadcasts dense centres that take 2 MiB each at full vocabulary
width, and produces different clusters when the partitioning changes. Here all models of a sweep
are updated together, centres stay sparse, and the result depends only on the data and the seed.
"""

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from strandwise.errors import TooFewVectorsError
from strandwise.functions.settings import COSINE, EUCLIDEAN
from strandwise.functions.sparse import CELL_BYTES, SparseRows
from strandwise.models import CentreModel, zero_roundoff
from strandwise.operators.blocks import (
    ONLY_SET,
    ModelRequest,
    VectorBlocks,
    as_single_feature_set,
)
from strandwise.operators.partials import Partial
from strandwise.operators.seeding import initialize_centres
from strandwise.plans.grids import SEED, Trial


@dataclass(frozen=True)
class IterationConfig:
    """Stopping criteria and empty-cluster handling for a fit.

    A fit stops when every centre moves less than ``tolerance``, or when the remaining iterations,
    at the latest rate of improvement, would lower the cost by less than the fraction ``min_gain``.
    If ``refill`` is set, an empty cluster is reseeded by splitting the highest-cost cluster.
    Otherwise it keeps its centre.
    """

    max_iterations: int = 20
    tolerance: float = 1e-4
    min_gain: float = 0.0
    refill: bool = True


DEFAULT_ITERATION_CONFIG = IterationConfig()


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """A model with its cluster ``sizes`` and ``costs``, and the updated centres in ``moved``."""

    model: CentreModel
    moved: SparseRows
    sizes: np.ndarray
    costs: np.ndarray
    iterations: int = 0
    finished: bool = False

    @classmethod
    def starting_at(cls, model: CentreModel) -> Self:
        return cls(model, model.centres, np.zeros(model.k), np.full(model.k, np.inf))

    @property
    def upcoming(self) -> CentreModel:
        """The model used to assign vectors in the next iteration."""
        return replace(self.model, centres=self.moved, means=None)

    def advanced(self, sums: Partial, schedule: IterationConfig) -> Self:
        """Return the fit after one iteration, given the :func:`member_sums` of ``upcoming``."""
        current = self.upcoming
        iterations = self.iterations + 1
        remaining = schedule.max_iterations - iterations
        sizes, squares, distance_sums = sums.stats.T
        if current.distance == COSINE:
            mass = np.sqrt(sums.rows.squares)
            threshold = schedule.tolerance
            costs = zero_roundoff(sizes - mass, sizes)
        else:
            mass = np.maximum(sizes, 1)
            threshold = schedule.tolerance**2
            costs = zero_roundoff(squares - sums.rows.squares / mass, squares)
        means = sums.rows.divided(sizes)
        if schedule.refill and self.iterations and not sizes.all():
            new_centres = _reseed_empty_clusters(means, sizes, costs)
            return replace(
                self, moved=new_centres, iterations=iterations, finished=not remaining
            )

        new_centres = _select_old_or_new_rows(
            current.centres, means, means.lengths == 0
        )
        # Moving a centre to its cluster mean lowers the cost by the shift times the cluster mass.
        shifts = (distance_sums - costs) / np.where(mass > 0, mass, 1)
        improvement = max(self.costs.sum() - costs.sum(), 0)
        finished = bool(
            not remaining
            or all(map(np.array_equal, new_centres.arrays, current.centres.arrays))
            or np.abs(shifts).max() < threshold
            or improvement * remaining < schedule.min_gain * costs.sum()
        )
        return type(self)(
            replace(current, means=means),
            new_centres,
            sizes,
            costs,
            iterations,
            finished,
        )


def member_sums(
    rows: SparseRows, model: CentreModel, nearest: tuple | None = None
) -> Partial:
    """Sum each cluster's vectors, with their count, total squared norm and total distance as stats.

    For cosine distance, vectors are normalized to unit length before summing. ``nearest`` is an
    optional precomputed result of ``model.nearest(rows)``.
    """
    centres = model.centres
    if nearest is None and rows.suits_rough_cosines(centres):
        nearest = model.assign(rows), None
    labels, min_dists = nearest or model.nearest(rows)
    sizes, squares = (
        np.bincount(labels, weights, model.k) for weights in (None, rows.squares)
    )
    sums = rows.sum_by(
        labels, model.k, rows.norms if model.distance == COSINE else None
    )
    if min_dists is not None:
        distance_sums = np.bincount(labels, min_dists, model.k)
    elif model.distance == COSINE:
        distance_sums = sizes - sums.paired_dots(centres) / centres.norms
    else:
        distance_sums = (
            squares + sizes * centres.squares - 2 * sums.paired_dots(centres)
        )
    return Partial(np.column_stack([sizes, squares, distance_sums]), sums)


def _select_old_or_new_rows(
    old: SparseRows, new: SparseRows, keep_old: np.ndarray
) -> SparseRows:
    if not keep_old.any():
        return new
    return SparseRows.stack([new, old]).take(np.arange(len(new)) + keep_old * len(new))


def _reseed_empty_clusters(
    means: SparseRows, sizes: np.ndarray, costs: np.ndarray
) -> SparseRows:
    """Reseed empty clusters with jittered copies of the highest-cost cluster's mean to split it."""
    empty = sizes == 0
    centres = means.take(np.where(empty, costs.argmax(), np.arange(len(sizes))))
    jitter = np.random.default_rng(0).normal(
        0, 1e-4, len(centres.values)
    ) * centres.per_cell(empty)
    return SparseRows(centres.offsets, centres.indices, centres.values * (1 + jitter))


def refine_centres[K: Hashable](
    blocks: VectorBlocks,
    initial_models: Mapping[K, tuple[str, CentreModel]],
    schedule: IterationConfig = DEFAULT_ITERATION_CONFIG,
) -> dict[K, KMeansFit]:
    """Run Lloyd iterations for each model on its feature set. Unfinished fits share each pass."""
    fits = {
        key: KMeansFit.starting_at(model) for key, (_, model) in initial_models.items()
    }
    while active := {
        key: fit.upcoming for key, fit in fits.items() if not fit.finished
    }:
        requests = {
            key: _build_request(blocks, initial_models[key][0], model)
            for key, model in active.items()
        }
        for key, sums in blocks.aggregate(member_sums, requests).items():
            fits[key] = fits[key].advanced(sums, schedule)
    return fits


def _build_request(
    blocks: VectorBlocks, in_file: str, model: CentreModel
) -> ModelRequest:
    model_bytes = len(model.centres.values) * CELL_BYTES
    return ModelRequest(
        in_file, model, max(model_bytes, blocks.sets[in_file].bytes_of_sums(model.k))
    )


def fit_kmeans(
    blocks: VectorBlocks,
    trials: Iterable[Trial],
    schedule: IterationConfig = DEFAULT_ITERATION_CONFIG,
) -> dict[Trial, KMeansFit]:
    """Fit every trial. A fit has fewer than k clusters only if too few vectors are distinct."""
    initial_models = {
        t: (t.in_file, CentreModel(t.distance, blocks.sets[t.in_file].width, centres))
        for t, centres in initialize_centres(blocks, trials).items()
    }
    return refine_centres(blocks, initial_models, schedule)


def fit_exactly_k(
    blocks: VectorBlocks,
    trials: list[Trial],
    schedule: IterationConfig = DEFAULT_ITERATION_CONFIG,
) -> dict[Trial, KMeansFit]:
    """Like :func:`fit_kmeans`, but raise if any trial ends up with fewer than k clusters."""
    fits = fit_kmeans(
        blocks, [trial for trial in trials if trial.in_file in blocks.sets], schedule
    )
    for trial in trials:
        actual_k = fits[trial].model.k if trial in fits else 0
        if actual_k < trial.k:
            noun = "directions" if trial.distance == COSINE else "vectors"
            raise TooFewVectorsError(
                f"cannot form {trial.k} clusters from {actual_k} distinct {noun}"
            )
    return fits


def kmeans(
    vectors: DataFrame,
    k: int,
    distance: str = EUCLIDEAN,
    seed: int = SEED,
    schedule: IterationConfig = DEFAULT_ITERATION_CONFIG,
) -> CentreModel:
    """Fit one model with ``k`` non-empty clusters to a DataFrame of usable vectors."""
    trial = Trial(ONLY_SET, distance, k, seed=seed)
    with VectorBlocks.of(as_single_feature_set(vectors)) as blocks:
        return fit_exactly_k(blocks, [trial], schedule)[trial].model
