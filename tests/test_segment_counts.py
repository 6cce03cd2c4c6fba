"""Comparing numbers of segments: cost and silhouette against plain numpy, and repeatable fits."""

import numpy as np
import pytest

from custseg.operators import segment_counts
from custseg.operators.features import SCALED_COLUMNS
from custseg.plans import segmentation

DDL = "CustomerID int, " + ", ".join(f"{c} double" for c in SCALED_COLUMNS)


def plain_cost_and_silhouette(points, centroids):
    squares = ((points[:, None] - centroids[None]) ** 2).sum(2)
    own = squares.argmin(1)
    pairs = ((points[:, None] - points[None]) ** 2).sum(2)
    values = []
    for i, segment in enumerate(own):
        mates = (own == segment) & (np.arange(len(own)) != i)
        others = [pairs[i, own == other].mean() for other in set(own) - {segment}]
        if not mates.any() or not others:
            values.append(0.0)
            continue
        a, b = pairs[i, mates].mean(), min(others)
        values.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return squares.min(1).sum(), np.mean(values)


def plain_best_cost(points, k, runs=20):
    """The least cost of so many converged runs of k-means++."""
    random, costs = np.random.default_rng(k), []
    for _ in range(runs):
        centroids = points[random.integers(len(points), size=1)]
        while len(centroids) < k:
            squares = ((points[:, None] - centroids[None]) ** 2).sum(2).min(1)
            centroids = np.vstack([centroids, points[random.choice(len(points), p=squares / squares.sum())]])
        for _ in range(200):
            own = ((points[:, None] - centroids[None]) ** 2).sum(2).argmin(1)
            moved = np.array([points[own == i].mean(0) if (own == i).any() else centroids[i] for i in range(k)])
            if np.allclose(moved, centroids, atol=1e-12):
                break
            centroids = moved
        costs.append(((points[:, None] - centroids[None]) ** 2).sum(2).min(1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_matches_pairwise_measures(spark, data_root, folder):
    points = np.array([tuple(row)[1:] for row in segmentation.scaled_rfm_features(spark, f"{data_root}/{folder}").collect()])
    rows = segmentation.compare_segment_counts(spark, f"{data_root}/{folder}").orderBy("Segments").collect()
    assert [row["Segments"] for row in rows] == list(range(2, 9))
    assert all(one["Cost"] >= other["Cost"] for one, other in zip(rows, rows[1:]))
    for row in rows:
        assert len(row["Centroids"]) == row["Segments"]
        cost, silhouette = plain_cost_and_silhouette(points, np.array(row["Centroids"]))
        assert row["Cost"] == pytest.approx(cost, abs=1e-6) and row["Silhouette"] == pytest.approx(silhouette, abs=1e-6)
        assert row["Cost"] <= 1.2 * plain_best_cost(points, row["Segments"])


def test_models_are_the_same_in_any_partitioning(spark):
    random = np.random.default_rng(3)
    rows = [(i, *map(float, point)) for i, point in enumerate(random.gamma(1, 2, (500, 3)))]
    fits = [segment_counts.fit_counts(spark.createDataFrame(rows, DDL).repartition(n), [3, 5], 4) for n in (1, 7, 40)]
    for count in (3, 5):
        assert len({fit[count].centroids.tobytes() for fit in fits}) == 1
