"""Deterministic weighted k-means for low-dimensional data.

MLlib's KMeans ignores weights during initialisation and may return fewer clusters than there are distinct points, so
Lloyd's algorithm is implemented here with one aggregation per iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

# Iteration stops when at most this fraction of the total weight would change cluster.
CONVERGENCE_TOLERANCE = 0.002

_MAX_ITERATIONS = 1000
_CANDIDATES_PER_CENTRE = 8


def nearest(centres: list[list[float]]) -> Column:
    """Return the 1-based index of the centre nearest to the array column `point`."""
    if not centres:
        return lit(None).cast("int")
    distances = _squared_distances(centres)
    return array_position(distances, array_min(distances)).cast("int")


def fit_centres(points: DataFrame, k: int) -> list[list[float]]:
    """Fit `k` centres to `points` (point, weight), ordered by descending cluster weight.

    Returns fewer than `k` only if there are too few distinct points.
    """
    centres = _add_missing_centres([], points, k)
    prev_centres, prev_weights = [], []
    for _ in range(_MAX_ITERATIONS):
        if not centres:
            return []
        moved_weight = when(nearest(prev_centres) == col("cluster"), 0).otherwise(
            col("weight")
        )
        cluster_stats = (
            points.withColumn("cluster", nearest(centres))
            .groupBy("cluster")
            .agg(
                _mean_point(len(centres[0])),
                F.sum("weight").alias("weight"),
                F.sum(moved_weight).alias("moved"),
            )
            .collect()
        )
        _, means, weights, moved_weights = zip(*sorted(cluster_stats), strict=True)
        if len(prev_weights) == len(prev_centres) and sum(
            moved_weights
        ) <= CONVERGENCE_TOLERANCE * sum(weights):
            # Convergence is only confirmed for the previous centres, or for the current ones too if no point moved.
            final_centres = prev_centres if sum(moved_weights) else centres
            return [
                final_centres[index]
                for index in np.argsort(np.negative(prev_weights), kind="stable")
            ]
        prev_centres, prev_weights = centres, weights
        centres = _add_missing_centres(list(means), points, len(centres))
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _add_missing_centres(
    centres: list[list[float]], points: DataFrame, k: int
) -> list[list[float]]:
    """Add the missing centres by greedy k-means++ (Arthur and Vassilvitskii, 2007), over all points.

    A few candidates are sampled in proportion to their weighted squared distance from the nearest centre, and the one
    that reduces the cost most is selected.
    """
    while len(centres) < k:
        distance = (
            array_min(_squared_distances(centres))
            if centres
            else lit(None).cast("double")
        )
        uniform = (pmod(xxhash64(lit(len(centres)), "point"), lit(2**32)) + 0.5) / 2**32
        sampling_key = -log(uniform) / (col("weight") * coalesce(distance, lit(1.0)))
        # The mean of identical points can have floating-point error, which should not create another centre.
        eligible = points.filter(isnull(distance) | (distance > 1e-24))
        candidates = [
            row.point
            for row in eligible.orderBy(sampling_key, "point").take(
                _CANDIDATES_PER_CENTRE
            )
        ]
        if not candidates:
            break
        scored = points.select(
            "weight",
            distance.alias("before"),
            _squared_distances(candidates).alias("after"),
        )
        costs = scored.selectExpr(
            *(
                f"sum(weight * least(before, after[{n}]))"
                for n in range(len(candidates))
            )
        ).first()
        centres = [*centres, candidates[np.argmin(costs)]]
    return centres


def _mean_point(dimensions: int) -> Column:
    means = (f"sum(point[{axis}] * weight) / sum(weight)" for axis in range(dimensions))
    return expr(f"array({', '.join(means)}) AS mean")


def _squared_distances(centres: list[list[float]]) -> Column:
    def squared_distance_to(centre: list[float]) -> Column:
        return expr(
            " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
        )

    return array(*map(squared_distance_to, centres))
