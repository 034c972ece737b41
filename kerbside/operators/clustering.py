"""k-means clustering of 2D points, using the full dataset in every iteration.

Centres are initialised with Spark's k-means|| and refined with Lloyd's algorithm. That can converge to a local optimum,
with two centres in one natural cluster and one between two others. So on convergence, the two clusters that are
cheapest to merge are merged if relocating the freed centre lowers the total cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, max_by

SEEDING_PASSES = 5


@dataclass(frozen=True)
class Cluster:
    """A cluster's centre, point count and cost (the sum of squared distances to the centre)."""

    x: float
    y: float
    size: int
    cost: float


@dataclass(frozen=True)
class _QuadrantStats:
    """Point count, cost, summed offsets and farthest point for each quadrant around each centre."""

    sizes: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray
    farthest: np.ndarray


def k_means(
    points: DataFrame, k: int, tolerance: float = 0.005, seed: int = 0
) -> list[Cluster]:
    """Group materialised points (`x`, `y`) into `k` non-empty clusters, or one per distinct point if there are fewer.

    Clusters are sorted by centre, and distance ties go to the first. At convergence, moving every centre to the
    mean of its points would lower the total cost by at most the fraction `tolerance`.
    """
    if points.isEmpty():
        return []
    initialiser = KMeans(
        k=max(k, 2),
        initMode="k-means||",
        initSteps=SEEDING_PASSES,
        maxIter=0,
        seed=seed,
    )
    vectors = points.select(array_to_vector(array("x", "y")).alias("features"))
    centres = np.array(initialiser.fit(vectors).clusterCenters()[:k])
    while True:
        centres = np.unique(centres, axis=0)
        stats = _assign_points(points, centres)
        sizes, costs, offsets = (
            values.sum(axis=1) for values in (stats.sizes, stats.costs, stats.offsets)
        )
        if not sizes.all() or (len(centres) < k and costs.any()):
            quadrants_by_cost = np.argsort(-stats.costs, axis=None)[
                : np.count_nonzero(stats.costs)
            ]
            centres = np.vstack(
                [centres[sizes > 0], stats.farthest.reshape(-1, 2)[quadrants_by_cost]]
            )[:k]
            continue
        means = centres + offsets / sizes[:, None]
        min_gain = tolerance * costs.sum()
        if ((offsets**2).sum(axis=1) / sizes).sum() > min_gain and not np.array_equal(
            means, centres
        ):
            centres = means
        elif (relocated := _relocate_centre(centres, stats, min_gain)) is not None:
            centres = relocated
        else:
            return list(
                map(Cluster, *centres.T.tolist(), sizes.tolist(), costs.tolist())
            )


def _relocate_centre(
    centres: np.ndarray, stats: _QuadrantStats, min_gain: float
) -> np.ndarray | None:
    """Merge two clusters and move the freed centre to a quadrant of a third.

    Return the new centres, or None unless the cost is guaranteed to drop by more than `min_gain`.
    """
    gains = (stats.offsets**2).sum(axis=2) / np.maximum(stats.sizes, 1)
    split_idx, quadrant = np.unravel_index(gains.argmax(), gains.shape)
    sizes = stats.sizes.sum(axis=1).astype(float)
    means = centres + stats.offsets.sum(axis=1) / sizes[:, None]
    merge_costs = (
        np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
        * ((means[:, None] - means) ** 2).sum(axis=2)
    )
    merge_costs[split_idx] = merge_costs[:, split_idx] = merge_costs[
        np.diag_indices_from(merge_costs)
    ] = np.inf
    if gains.max() - merge_costs.min() <= min_gain:
        return None
    merge_pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
    merged_centre = np.average(means[merge_pair], axis=0, weights=sizes[merge_pair])
    new_centre = (
        centres[split_idx]
        + stats.offsets[split_idx, quadrant] / stats.sizes[split_idx, quadrant]
    )
    return np.vstack(
        [np.delete(centres, merge_pair, axis=0), merged_centre, new_centre]
    )


def _assign_points(points: DataFrame, centres: np.ndarray) -> _QuadrantStats:
    """Assign each point to its nearest centre and aggregate per-quadrant statistics in a single scan."""

    def assign_nearest_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch[axis].to_numpy() for axis in "xy")
            nearest = np.argmin(
                [
                    (x - centre_x) ** 2 + (y - centre_y) ** 2
                    for centre_x, centre_y in centres
                ],
                axis=0,
            )
            offsets = [x - centres[nearest, 0], y - centres[nearest, 1]]
            yield pa.record_batch(
                [x, y, nearest, *offsets], ["x", "y", "centre", "dx", "dy"]
            )

    assigned = points.select("x", "y").mapInArrow(
        assign_nearest_centre, "x double, y double, centre long, dx double, dy double"
    )
    sq_distance = col("dx") * col("dx") + col("dy") * col("dy")
    quadrants = assigned.groupBy("centre", expr("2 * int(dx > 0) + int(dy > 0)")).agg(
        count("*"),
        F.sum(sq_distance),
        F.sum("dx"),
        F.sum("dy"),
        *(max_by(axis, sq_distance) for axis in "xy"),
    )
    stats = np.zeros((len(centres), 4, 6))
    for centre, quadrant, *values in quadrants.collect():
        stats[centre, quadrant] = values
    return _QuadrantStats(
        stats[..., 0].astype(np.int64), stats[..., 1], stats[..., 2:4], stats[..., 4:]
    )
