"""Tests for the per-batch k-means computations."""

import tracemalloc

import numpy as np
import pytest

from tillsight.functions import geometry


def test_cluster_totals_are_exact_without_full_distance_matrix():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 9, (3, 10_000)).astype(float).T
    weights = rng.integers(1, 4, 10_000)
    centroids = rng.integers(0, 9, (300, 3)).astype(float)
    tracemalloc.start()
    totals = geometry.cluster_totals(points, weights, centroids.tolist())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    distances = geometry.squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    costs = distances.min(axis=1)
    expected = [
        np.bincount(nearest, weights * values, len(centroids))
        for values in (1, costs, *points.T)
    ]
    assert totals[:, :5] == pytest.approx(np.column_stack(expected))
    assert totals[nearest[costs.argmax()], 5:].tolist() == [
        costs.max(),
        *points[costs.argmax()],
    ]
    assert peak_bytes < 3 * points.nbytes
