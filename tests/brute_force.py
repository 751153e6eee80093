"""Brute-force dense reference implementations for tests, written from the textbook definitions."""

from collections import Counter
from math import comb

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq


def read_rows(folder: str, name: str, **filters) -> list[dict]:
    table = pq.read_table(f"{folder}/{name}.parquet")
    for field, value in filters.items():
        table = table.filter(pc.field(field) == value)
    return table.to_pylist()


def shingle_counts(text: str | None, n: int) -> Counter:
    return Counter(text[i : i + n] for i in range(len(text or "") - n + 1))


def ranked_terms(texts, n: int) -> list[str]:
    totals = Counter()
    for text in texts:
        totals.update(shingle_counts(text, n))
    return sorted(totals, key=lambda term: (-totals[term], term))


def nonzero_cells(vector: dict | None) -> dict[int, float]:
    """Return a vector's non-zero values by index, or an empty dict if it is malformed."""
    if not vector or vector["type"] not in (0, 1) or not vector["values"]:
        return {}
    values, indices = vector["values"], vector["indices"]
    if vector["type"] == 1:
        indices = range(len(values))
    elif not indices or None in indices or len(indices) != len(values):
        return {}
    elif not np.all(np.diff([-1, *indices, vector["size"] or 0]) > 0):
        return {}
    if None in values or not np.isfinite(values).all():
        return {}
    return {index: value for index, value in zip(indices, values, strict=True) if value}


def to_dense_matrix(cells: list[dict]) -> np.ndarray:
    """Convert sparse rows to a dense matrix with one column per distinct key."""
    columns = {key: index for index, key in enumerate(sorted(set().union(*cells)))}
    matrix = np.zeros((len(cells), len(columns)))
    for row, row_cells in zip(matrix, cells, strict=True):
        row[[columns[key] for key in row_cells]] = list(row_cells.values())
    return matrix


def read_usable_cells(folder: str, in_file: str) -> dict[str, dict]:
    rows = sorted(
        read_rows(folder, "feature_vectors", in_file=in_file), key=lambda r: r["entry"]
    )
    return {
        row["entry"]: cells for row in rows if (cells := nonzero_cells(row["features"]))
    }


def read_stored_points(
    folder: str, in_file: str, width: int = 0
) -> tuple[list[str], np.ndarray]:
    """Return a feature set's sorted usable entries and their matrix, at least ``width`` wide."""
    cells = read_usable_cells(folder, in_file)
    return (
        list(cells),
        to_dense_matrix([*cells.values(), dict.fromkeys(range(width), 0)])[:-1],
    )


def read_saved_models(folder: str, name: str) -> dict[int, list[dict]]:
    models = {}
    for row in sorted(read_rows(folder, name), key=lambda row: row["cluster"]):
        models.setdefault(row["model_id"], []).append(row)
    return models


def points_and_centres(folder: str, model: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    cells = read_usable_cells(folder, model[0]["in_file"]).values()
    stacked = to_dense_matrix(
        [*cells, *(nonzero_cells(row["centre"]) for row in model)]
    )
    return stacked[: len(cells)], stacked[len(cells) :]


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def gaps(points: np.ndarray, centres: np.ndarray, distance: str) -> np.ndarray:
    if distance == "cosine":
        return 1 - unit(points) @ unit(centres).T
    squared_norms = np.einsum("ij,ij->i", points, points), np.einsum(
        "ij,ij->i", centres, centres
    )
    return np.maximum(np.add.outer(*squared_norms) - 2 * points @ centres.T, 0)


def nearest(points: np.ndarray, centres: np.ndarray, distance: str) -> np.ndarray:
    return gaps(points, centres, distance).round(11).argmin(axis=1)


def means(points: np.ndarray, labels: np.ndarray, distance: str) -> np.ndarray:
    members = unit(points) if distance == "cosine" else points
    return np.array(
        [members[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def distances_to_own_mean(
    points: np.ndarray, labels, distance: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its cluster mean, and whether that mean is the nearest."""
    labels = np.unique(labels, return_inverse=True)[1]
    distance_matrix = gaps(points, means(points, labels, distance), distance)
    own_distances = distance_matrix[np.arange(len(points)), labels]
    return own_distances, own_distances <= distance_matrix.min(axis=1) + 1e-9


def lloyd(points: np.ndarray, centres: np.ndarray, distance: str) -> np.ndarray:
    centres = centres.copy()
    for _ in range(20 if len(points) else 0):
        labels = nearest(points, centres, distance)
        for label, mean in zip(
            np.unique(labels), means(points, labels, distance), strict=True
        ):
            centres[label] = mean if mean.any() else centres[label]
        if np.array_equal(labels, nearest(points, centres, distance)):
            break
    return centres


def silhouettes(pairwise_distances: np.ndarray, labels) -> np.ndarray:
    labels = np.unique(labels, return_inverse=True)[1]
    one_hot = np.eye(labels.max() + 1)[labels]
    totals = pairwise_distances @ one_hot
    sizes = one_hot.sum(axis=0)
    scores = np.zeros(len(labels))
    for i, label in enumerate(labels):
        if sizes[label] > 1:
            a = totals[i, label] / (sizes[label] - 1)
            b = np.delete(totals[i] / sizes, label).min()
            scores[i] = 0 if a == b else (b - a) / max(a, b)
    return scores


def adjusted_rand(labels_a, labels_b) -> float:
    shared_pairs, pairs_a, pairs_b = (
        sum(comb(size, 2) for size in Counter(labels).values())
        for labels in (zip(labels_a, labels_b, strict=True), labels_a, labels_b)
    )
    expected = pairs_a * pairs_b / comb(len(labels_a), 2)
    return (shared_pairs - expected) / ((pairs_a + pairs_b) / 2 - expected)


def is_numbered_by_first_entry(labels) -> bool:
    return list(pd.unique(np.asarray(labels))) == list(range(len(set(labels))))


def min_max_scale(points: np.ndarray) -> np.ndarray:
    ranges = np.ptp(points, axis=0)
    return np.where(
        ranges > 0, (points - points.min(axis=0)) / np.where(ranges > 0, ranges, 1), 0.5
    )


def weighted_log_densities(
    points: np.ndarray, weights, centres, covariances
) -> np.ndarray:
    log_densities = []
    for weight, centre, covariance in zip(weights, centres, covariances, strict=True):
        offsets = points - centre
        sq_mahalanobis = (offsets * np.linalg.solve(covariance, offsets.T).T).sum(
            axis=1
        )
        log_prior = np.log(weight) if weight else -np.inf
        log_densities.append(
            log_prior
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.column_stack(log_densities)


def log_likelihood(points: np.ndarray, *mixture) -> float:
    return np.logaddexp.reduce(weighted_log_densities(points, *mixture), axis=1).sum()


def memberships(points: np.ndarray, *mixture) -> np.ndarray:
    log_densities = weighted_log_densities(points, *mixture)
    densities = np.exp(log_densities - log_densities.max(axis=1, keepdims=True))
    return densities / densities.sum(axis=1, keepdims=True)


def estimate_mixture(
    points: np.ndarray, responsibilities: np.ndarray, ridge: float, previous=None
):
    centres, covariances = [], []
    for component, point_weights in enumerate(responsibilities.T):
        if previous and point_weights.sum() < 1e-9:
            centres.append(previous[1][component])
            covariances.append(previous[2][component])
        else:
            centres.append(np.average(points, axis=0, weights=point_weights))
            covariance = np.cov(points.T, aweights=point_weights, bias=True)
            covariances.append(covariance + ridge * np.eye(points.shape[1]))
    return responsibilities.mean(axis=0), np.array(centres), np.array(covariances)


def parse_saved_mixture(model: list[dict]):
    fields = "weight", "mean", "covariance"
    weights, centres, flat_covariances = (
        np.array([row[field] for row in model]) for field in fields
    )
    return weights, centres, flat_covariances.reshape(*centres.shape, -1)
