"""Check that optimizations for sweeps over large feature sets do not change results."""

import numpy as np
import pytest
from pytest import approx

from strandwise.functions.sparse import SparseRows
from strandwise.models import CentreModel, SplitTree
from strandwise.operators.kmeans import member_sums

WIDTH = 400
DISTANCES = ["euclidean", "cosine"]


def make_near_ties(scale: float = 1) -> tuple[SparseRows, SparseRows]:
    """Return 1,000 vectors and five centres, with 30 vectors at or very near the midpoint of two centres."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(5, WIDTH))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = rng.normal(size=(1000, WIDTH)) * (rng.random((1000, WIDTH)) < 0.5)
    weights = 0.5 + np.repeat([-1e-10, 0, 1e-10], 10)[:, None]
    points[:30] = weights * centres[1] + (1 - weights) * centres[2]
    return SparseRows.from_dense(points * scale), SparseRows.from_dense(centres * scale)


@pytest.mark.parametrize("scale", [1e-60, 1, 1e9, 1e60])
@pytest.mark.parametrize("distance", DISTANCES)
def test_large_batch_assignments_match_exact_assignments(distance, scale):
    rows, centres = make_near_ties(scale)
    paths = ("", "0", "1", "10", "11")
    leaves = {"0": 0, "10": 1, "11": 2}
    tree = SplitTree(distance, WIDTH, paths, leaves, centres)
    for model in (CentreModel(distance, WIDTH, centres), tree):
        labels = model.assign(rows)
        assert np.array_equal(labels, model.describe(rows)[0])
        assert labels[0] != labels[10] == labels[20]


@pytest.mark.parametrize("distance", DISTANCES)
def test_iteration_computes_exact_distances_only_for_near_ties(monkeypatch, distance):
    rows, centres = make_near_ties()
    model = CentreModel(distance, WIDTH, centres)
    original_dots = SparseRows.dots
    row_counts = []
    expected = member_sums(rows, model, model.nearest(rows))

    def spy_dots(self, other):
        row_counts.append(len(self))
        return original_dots(self, other)

    monkeypatch.setattr(SparseRows, "dots", spy_dots)
    actual = member_sums(rows, model)
    assert 30 <= sum(row_counts) < 40
    assert actual.stats == approx(expected.stats, rel=1e-12)
    assert np.array_equal(actual.rows.to_dense(WIDTH), expected.rows.to_dense(WIDTH))
