"""How many segments suit the customers: k-means for several counts, compared.

All counts, and several starts for each, are fitted side by side: one pass over
the customers moves the centroids of every model. The starting points are drawn
by a hash of the customer, with chances in proportion to the squared distance
from the points drawn before, and sums are kept in whole numbers. So the models
are the same in any partitioning, and training uses as many tasks as the
customers have partitions. Only centroids and sums reach the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.operators.features import SCALED_COLUMNS
from custseg.operators.kmeans import EmptyProfileError

SEGMENT_COUNTS = tuple(range(2, 9))
#: Fits of each count from different starting points; the best one is kept.
STARTS = 10
#: A fit ends when a round lowers its cost by less than this share, or after so many rounds.
LEAST_GAIN, MOST_ROUNDS = 1e-7, 300
#: Scaled features are summed in whole numbers of 2^-20.
UNIT = 2.0**-20


@dataclass
class Fit:
    """Centroids with the customers nearest to each: their number, mean and summed squared distance."""

    centroids: np.ndarray
    members: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    def moved(self) -> np.ndarray:
        """The members' means; a centroid without members stays."""
        return np.where(self.members[:, None] > 0, self.means, self.centroids)


def _read(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in SCALED_COLUMNS])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(2)


def measure(points: DataFrame, models: Sequence[np.ndarray]) -> list[Fit]:
    """What each set of centroids gives, from one pass over the points."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = [np.zeros(len(model), np.int64) for model in models]
        sums = [np.zeros((len(model), 3), np.int64) for model in models]
        costs = [np.zeros(len(model)) for model in models]
        for batch in batches:
            here = _read(batch)
            whole = np.rint(here / UNIT).astype(np.int64)
            for k, model in enumerate(models):
                distances = _distances(here, model)
                own = distances.argmin(1)
                members[k] += np.bincount(own, minlength=len(model))
                costs[k] += np.bincount(own, distances[np.arange(len(own)), own], len(model))
                np.add.at(sums[k], own, whole)
        rows = [(k, i, int(n), *map(int, total), float(cost)) for k in range(len(models)) for i, (n, total, cost) in enumerate(zip(members[k], sums[k], costs[k])) if n]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["model", "segment", "members", "x", "y", "z", "cost"])

    found = points.select(*SCALED_COLUMNS).mapInArrow(add, "model long, segment long, members long, x long, y long, z long, cost double")
    fits = [Fit(model, np.zeros(len(model), np.int64), np.zeros((len(model), 3)), np.zeros(len(model))) for model in models]
    for row in found.groupBy("model", "segment").agg(*[F.sum(c).alias(c) for c in ("members", "x", "y", "z", "cost")]).collect():
        fit, i = fits[row["model"]], row["segment"]
        fit.members[i], fit.costs[i] = row["members"], row["cost"]
        fit.means[i] = [row[c] * UNIT / row["members"] for c in "xyz"]
    return fits


def draw_points(points: DataFrame, chosen: Sequence[Sequence[tuple]], chance: bool = True) -> list[tuple | None]:
    """One more point for each list of chosen ones; None where all points are chosen.

    It is drawn in proportion to the squared distance from the nearest chosen
    point, or, without chance, is the farthest one.
    """
    drawn = []
    for start, before in enumerate(chosen):
        squares = [sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(SCALED_COLUMNS, point)), F.lit(0.0)) for point in before]
        distance = F.lit(1.0) if not before else squares[0] if len(before) == 1 else F.least(*squares)
        # The least of exponential waiting times with these rates belongs to each point as often as its rate says.
        uniform = (F.shiftrightunsigned(F.xxhash64("CustomerID", F.lit(start), F.lit(len(before))), 11) + 0.5) / F.lit(2.0**53)
        wait = (-F.log(uniform) if chance else F.lit(1.0)) / distance
        key = F.when(distance > 0, F.struct(wait, "CustomerID"))
        drawn.append(F.min_by(F.array(*SCALED_COLUMNS), key).alias(f"start_{start}"))
    return [tuple(point) if point else None for point in points.agg(*drawn).first()]


def settle(points: DataFrame, models: Sequence[np.ndarray]) -> list[Fit]:
    """Move the centroids of all models to their members' means until that gains nothing."""
    fits = measure(points, models)
    moving = list(range(len(models)))
    for _ in range(MOST_ROUNDS):
        if not moving:
            break
        better = measure(points, [fits[k].moved() for k in moving])
        gains = {k: fits[k].cost - fit.cost for k, fit in zip(moving, better)}
        for k, fit in zip(moving, better):
            if gains[k] > 0:
                fits[k] = fit
        moving = [k for k in moving if gains[k] > LEAST_GAIN * fits[k].cost]
    return fits


def fit_counts(points: DataFrame, counts: Sequence[int] = SEGMENT_COUNTS, starts: int = STARTS) -> dict[int, Fit]:
    """The best fit for each number of segments; its cost never rises with the number.

    ``points`` has CustomerID and the three scaled features. There are fewer
    centroids than asked for only when there are fewer different points.
    """
    chosen = [[] for _ in range(starts)]
    for _ in range(max(counts)):
        for before, point in zip(chosen, draw_points(points, chosen)):
            if point:
                before.append(point)
    if not chosen[0]:
        raise EmptyProfileError("there is no customer to segment")
    names = [(count, before[:count]) for count in sorted(counts) for before in chosen]
    fits = settle(points, [np.array(model) for _, model in names])
    best: dict[int, Fit] = {}
    for count in sorted(counts):
        own = [fit for (k, _), fit in zip(names, fits) if k == count]
        best[count] = min(own, key=lambda fit: float(f"{fit.cost:.9e}"))
        fewer = [best[k] for k in best if k < count]
        if fewer and fewer[-1].cost < best[count].cost:
            # All starts ended in poor places: go on from the model with fewer segments.
            grown = [tuple(centroid) for centroid in fewer[-1].centroids]
            while len(grown) < count and (point := draw_points(points, [grown], chance=False)[0]):
                grown.append(point)
            best[count] = settle(points, [np.array(grown)])[0]
    return best


def silhouettes(points: DataFrame, fits: Sequence[Fit]) -> list[float]:
    """Mean silhouette of each fit, with squared distances and without comparing pairs.

    A customer's mean squared distance to the members of a segment follows from
    their number, mean and summed squared distance to the centroid. A customer
    alone in a segment counts 0, as do all when there is one segment.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, count = np.zeros(len(fits)), 0
        for batch in batches:
            here = _read(batch)
            count += len(here)
            for k, fit in enumerate(fits):
                filled = np.flatnonzero(fit.members)
                if len(filled) < 2 or not len(here):
                    continue
                centroids, members = fit.centroids[filled], fit.members[filled]
                distances = _distances(here, centroids)
                shift = fit.means[filled] - centroids
                toward = ((here[:, None, :] - centroids[None, :, :]) * shift[None, :, :]).sum(2)
                mean = np.maximum(distances - 2 * toward + fit.costs[filled] / members, 0)
                rows, own = np.arange(len(here)), distances.argmin(1)
                inner = mean[rows, own] * members[own] / np.maximum(members[own] - 1, 1)
                mean[rows, own] = np.inf
                outer = mean.min(1)
                most = np.maximum(inner, outer)
                known = (members[own] > 1) & (most > 0)
                totals[k] += ((outer - inner)[known] / most[known]).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(fits))), pa.array(totals), pa.array(np.full(len(fits), count))], names=["model", "total", "customers"])

    found = points.select(*SCALED_COLUMNS).mapInArrow(add, "model long, total double, customers long")
    rows = found.groupBy("model").agg((F.sum("total") / F.sum("customers")).alias("mean")).collect()
    return [mean for _, mean in sorted((row["model"], row["mean"]) for row in rows)]


def compare_counts(points: DataFrame, counts: Sequence[int] = SEGMENT_COUNTS) -> DataFrame:
    """Segments, Centroids, Cost and Silhouette for each number of segments."""
    fits = fit_counts(points, counts)
    means = silhouettes(points, list(fits.values()))
    rows = [(count, fit.centroids.tolist(), fit.cost, float(mean)) for (count, fit), mean in zip(fits.items(), means)]
    return points.sparkSession.createDataFrame(rows, "Segments INT, Centroids ARRAY<ARRAY<DOUBLE>>, Cost DOUBLE, Silhouette DOUBLE")
