"""K-means that needs fewer full passes by running mini-batch steps between them.

Only vectors near a cluster boundary are reassigned in the next few iterations. Each pass therefore
returns the exact sums along with a bounded sample of boundary vectors. Those iterations then run
on the sample alone, until the centres have moved far enough that interior vectors could be
reassigned. The next full pass corrects any approximation error.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from strandwise.functions.sparse import CELL_BYTES, SparseRows, splitmix64
from strandwise.models import CentreModel, distances
from strandwise.operators.blocks import ModelRequest, VectorBlocks
from strandwise.operators.kmeans import KMeansFit, IterationConfig, member_sums
from strandwise.operators.partials import Partial, add_partials

BOUNDARY_FRACTION = 0.1
BOUNDARY_SAMPLE_SIZE = 4096
LOOKAHEAD_STEPS = 6
LOW_DIMENSION_THRESHOLD = 64
_LOOKAHEAD_CONFIG = IterationConfig(tolerance=1e-6, refill=False)
_EPSILON = 1e-100


class _PassPlan(NamedTuple):
    """A model with its boundary sampling rate and latest centre shifts and cluster sizes."""

    model: CentreModel
    number: int
    rate: float
    drifts: np.ndarray
    sizes: np.ndarray


def refine_centres_with_lookahead[K: Hashable](
    blocks: VectorBlocks,
    initial_models: Mapping[K, tuple[str, CentreModel]],
    schedule: IterationConfig,
) -> dict[K, KMeansFit]:
    """Like ``refine_centres``, but ``schedule`` counts only full passes. Fits always end on one."""
    fits = {
        key: KMeansFit.starting_at(model) for key, (_, model) in initial_models.items()
    }
    while active := {key: fit for key, fit in fits.items() if not fit.finished}:
        requests = {
            key: _build_request(blocks, initial_models[key][0], fit)
            for key, fit in active.items()
        }
        for key, result in blocks.aggregate(
            _compute_sums_and_boundary, requests, _merge, _run_lookahead_steps
        ).items():
            sums, _, centres = _split_partial(result)
            fits[key] = replace(fits[key].advanced(sums, schedule), moved=centres)
    return fits


def _build_request(blocks: VectorBlocks, in_file: str, fit: KMeansFit) -> ModelRequest:
    summary = blocks.sets[in_file]
    model = fit.upcoming
    rate = (
        min(1, BOUNDARY_SAMPLE_SIZE / (BOUNDARY_FRACTION * summary.vectors))
        if fit.iterations
        else 0
    )
    shifts = _compute_centre_shifts(fit.model, model)
    size_bytes = len(model.centres.values) * CELL_BYTES + 2 * summary.bytes_of_sums(
        model.k
    )
    return ModelRequest(
        in_file, _PassPlan(model, fit.iterations, rate, shifts, fit.sizes), size_bytes
    )


def _compute_sums_and_boundary(rows: SparseRows, plan: _PassPlan) -> Partial:
    """Compute the member sums and append the sampled boundary vectors as extra rows.

    A vector's margin is how much closer it is to its own centre than to another. Boundary vectors
    have the smallest margins relative to how far the two centres may move. Extra stats columns hold
    the minimum margin of each cluster's interior vectors against every other centre.
    """
    model = plan.model
    row_indices = np.arange(len(rows))
    dists = distances(rows, model.centres, model.distance)
    labels, min_dists = model.nearest_in(dists, rows)
    margins = np.sqrt(dists) - np.sqrt(min_dists)[:, None]
    margins[row_indices, labels] = np.inf
    shifts = plan.drifts + np.sqrt(dists) / (plan.sizes + 1) + _EPSILON
    relative_margins = (margins / (shifts + shifts[row_indices, labels, None])).min(
        axis=1
    )
    boundary, interior = np.split(
        np.argsort(relative_margins, kind="stable"),
        [int(BOUNDARY_FRACTION * len(rows))],
    )
    min_margins = np.full((model.k, model.k), np.inf)
    np.minimum.at(min_margins, labels[interior], margins[interior])
    sampled = boundary[
        splitmix64(rows.keys[boundary].view(np.uint64) + plan.number) / 2.0**64
        < plan.rate
    ]
    sums = member_sums(rows, model, (labels, min_dists))
    return Partial(
        np.hstack([sums.stats, min_margins]),
        SparseRows.stack([sums.rows, rows.take(sampled)]),
    )


def _split_partial(partial: Partial) -> tuple[Partial, np.ndarray, SparseRows]:
    """Split a partial into its member sums, extra stats and extra rows."""
    k, rows = len(partial.stats), partial.rows
    sums, extra_rows = map(rows.take, np.split(np.arange(len(rows)), [k]))
    return Partial(partial.stats[:, :-k], sums), partial.stats[:, -k:], extra_rows


def _merge(partials: Sequence[Partial]) -> Partial:
    sums, margins, boundary_samples = zip(*map(_split_partial, partials), strict=True)
    total = add_partials(sums)
    stats = np.hstack([total.stats, np.min(margins, axis=0)])
    return Partial(stats, SparseRows.stack([total.rows, *boundary_samples]))


def _run_lookahead_steps(merged: Partial, plan: _PassPlan) -> Partial:
    """Run the lookahead steps and replace the boundary sample with the resulting centres."""
    model, (exact_sums, margins, boundary) = plan.model, _split_partial(merged)
    # In low dimensions a distance can grow by the full centre shift; in high ones, by much less.
    max_shifts = margins * max(1, np.sqrt(model.width / LOW_DIMENSION_THRESHOLD))

    def estimate_boundary_sums(step_model: CentreModel, rate: float) -> Partial:
        sums = member_sums(boundary, step_model)
        return Partial(sums.stats / rate, sums.rows.divided(np.full(model.k, rate)))

    fit = KMeansFit.starting_at(model).advanced(exact_sums, _LOOKAHEAD_CONFIG)
    interior_sums = None
    for _ in range(LOOKAHEAD_STEPS if len(boundary) and not fit.finished else 0):
        shifts = _compute_centre_shifts(model, fit.upcoming)
        if (shifts[:, None] + shifts > max_shifts).any():
            break
        interior_sums = interior_sums or add_partials(
            [exact_sums, estimate_boundary_sums(model, -plan.rate)]
        )
        sums = add_partials(
            [interior_sums, estimate_boundary_sums(fit.upcoming, plan.rate)]
        )
        # Only a full pass may empty or fill a cluster.
        if ((sums.stats[:, 0] > 0.5) != (fit.sizes > 0.5)).any():
            break
        if (fit := fit.advanced(sums, _LOOKAHEAD_CONFIG)).finished:
            break
    return Partial(merged.stats, SparseRows.stack([exact_sums.rows, fit.moved]))


def _compute_centre_shifts(before: CentreModel, after: CentreModel) -> np.ndarray:
    return np.sqrt(distances(before.centres, after.centres, after.distance).diagonal())
