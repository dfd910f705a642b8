"""Per-group Mahalanobis distances from minimum covariance determinant (MCD) estimates, in pure Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group with the smallest covariance
determinant. It is found with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): keep the points
nearest to the current estimate, then refit. Each step is one aggregation. Points are pre-aggregated into narrow
distance buckets (`shell`), which reduces a group of any size to a few hundred rows before the nearest are selected.

Two forms of regularisation handle degenerate groups (Boudt et al., 2020). A floor is added to every variance, because
most points may have the same value for a coordinate. Each group is also shrunk toward the pooled estimate by a
fixed-weight prior, which dominates in a group of three and is negligible in a group of millions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, left, lit, sqrt

from forumlake.operators.ranking import first_per_group
from forumlake.operators.skew import skew_join
from forumlake.sources.scratch import ScratchSpace, materialize

SUPPORT_FRACTION = 0.75
PRIOR_POINTS = 100

# Coordinates are quantised to integers at this many steps per floor, so their sums do not depend on row order.
_STEPS = 8
_SHELLS_PER_DOUBLING = 8
_REWEIGHTING_LEVEL = 0.975
_TOLERANCE = 0.02
_MAX_ITERATIONS = 30


def chi_square_quantile(level: float, dimensions: int) -> float:
    """Return the chi-square quantile at `level`, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions * (1 - variance + NormalDist().inv_cdf(level) * variance**0.5) ** 3
    )


def with_robust_distance(
    df: DataFrame,
    floors: Sequence[float],
    support: float = SUPPORT_FRACTION,
    prior_points: int = PRIOR_POINTS,
) -> DataFrame:
    """Add a `distance` column with the robust Mahalanobis distance of each row's `point` within its `group`.

    `point` must be an array without nulls and `group` a non-null string. `floors` gives the minimum standard deviation
    of each coordinate, and `support` is the fraction of each group assumed to be inliers. `df` is scanned many times,
    so materialize it first.
    """
    estimator = _RobustCovarianceEstimator(len(floors), support)
    coordinates = [
        f"rint(point[{i}] * {_STEPS / floor}D) AS x{i}"
        for i, floor in enumerate(floors)
    ]
    points = df.selectExpr("*", *coordinates)
    with ScratchSpace(df.sparkSession, "covariances") as scratch:
        # Avoid a literal group name: Spark would drop the join key and plan a nested loop join.
        pooled = points.withColumn("group", left("group", lit(0)))
        pooled_model = estimator.fit(
            pooled, estimator.median_balls(pooled), scratch
        ).first()
        if pooled_model is None:
            return df.withColumn("distance", lit(0.0))
        group_estimator = _RobustCovarianceEstimator(
            len(floors), support, pooled_model, prior_points
        )
        median_models = scratch.save(group_estimator.median_balls(points))
        pooled_params = {
            name: lit(pooled_model[name])
            for name in median_models.drop("group", "start").columns
        }
        initial_models = median_models.unionByName(
            median_models.withColumns(pooled_params | {"start": lit(1)})
        )
        models = materialize(
            group_estimator.fit(points, initial_models, scratch), "covariances"
        )
    return group_estimator.measure(points, models).select(
        *df.columns, sqrt("squared_distance").alias("distance")
    )


@dataclass(frozen=True)
class _RobustCovarianceEstimator:
    """MCD estimator for points with coordinates `x<i>`. Models are stored as one row per `group` and `start`.

    A model holds its mean in `m<i>` and the upper triangle of its inverse covariance in `v<i>_<j>`. A fitted model
    also holds its covariance in `c<i>_<j>` and its `log_determinant`.
    """

    dimensions: int
    support: float
    prior: Row | None = None
    prior_points: int = 0

    @property
    def _axes(self) -> range:
        return range(self.dimensions)

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._axes, 2))

    def median_balls(self, points: DataFrame) -> DataFrame:
        """Return a robust initial model per group: a spherical covariance centred on the exact coordinate medians."""
        medians = points.groupBy("group").agg(
            *(expr(f"median(x{i}) AS m{i}") for i in self._axes)
        )
        return medians.selectExpr(
            "*",
            "0 AS start",
            *(f"{(i == j) / _STEPS**2}D AS v{i}_{j}" for i, j in self._cells),
        )

    def fit(
        self, points: DataFrame, initial_models: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Run C-steps until the determinants converge, then refit each group's best model on its inliers."""
        models = scratch.save(
            initial_models.withColumn("log_determinant", lit(float("inf")))
        )
        support_size = f"{self.support}D * sum(n) OVER (PARTITION BY group, start)"
        preceding_count = "sum(n) OVER (PARTITION BY group, start ORDER BY shell) - n"
        weight_expr = (
            f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n))"
        )
        for _ in range(_MAX_ITERATIONS):
            buckets = self._sums(
                points,
                models,
                f"floor({_SHELLS_PER_DOUBLING} * log2(1 + squared_distance))",
            )
            models, metrics = scratch.save_and_measure(
                self._estimate(buckets, weight_expr, self.support),
                gain=expr("max(before - log_determinant)"),
            )
            if (metrics["gain"] or 0) < _TOLERANCE:
                break
        best_models = scratch.save(
            first_per_group(models, ["group"], ["log_determinant", "start"])
        )
        is_outlier = f"int(squared_distance > {chi_square_quantile(_REWEIGHTING_LEVEL, self.dimensions)})"
        return self._estimate(
            self._sums(points, best_models, is_outlier), "1 - shell", _REWEIGHTING_LEVEL
        )

    def measure(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Join each point to every model of its group and add the Mahalanobis `squared_distance`."""
        terms = (
            f"{1 if i == j else 2} * v{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._cells
        )
        squared_distance = expr(f"greatest(0, {' + '.join(terms)})")
        return skew_join(points, models, "group").withColumn(
            "squared_distance", squared_distance
        )

    def _sums(
        self, points: DataFrame, models: DataFrame, bucket_expr: str
    ) -> DataFrame:
        agg_exprs = ["count(*) AS n", *(f"sum(x{i}) AS s{i}" for i in self._axes)]
        agg_exprs += [f"sum(x{i} * x{j}) AS s{i}_{j}" for i, j in self._cells]
        keys = (
            "group",
            "start",
            expr("log_determinant AS before"),
            expr(f"{bucket_expr} AS shell"),
        )
        return self.measure(points, models).groupBy(*keys).agg(*map(expr, agg_exprs))

    def _estimate(
        self, buckets: DataFrame, weight_expr: str, level: float
    ) -> DataFrame:
        """Estimate models from weighted bucket sums. `level` is the central fraction of normal data that is kept."""
        sum_columns = [
            "n",
            *(f"s{i}" for i in self._axes),
            *(f"s{i}_{j}" for i, j in self._cells),
        ]
        totals = (
            buckets.selectExpr("*", f"{weight_expr} AS weight")
            .groupBy("group", "start", "before")
            .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in sum_columns))
        )
        prior = self.prior.asDict() if self.prior else {}
        group_stats = totals.selectExpr(
            "*",
            f"n / (n + {self.prior_points}) AS trust",
            *(
                f"coalesce(try_divide(s{i}, n), 0) - {prior.get(f'm{i}', 0)}D AS d{i}"
                for i in self._axes
            ),
        )

        def covariance_expr(i: int, j: int) -> str:
            within = f"{self._inflation(level)}D * coalesce(try_divide(s{i}_{j} - try_divide(s{i} * s{j}, n), n), 0)"
            return f"trust * {within} + (1 - trust) * ({prior.get(f'c{i}_{j}', 0)}D + trust * d{i} * d{j}) AS c{i}_{j}"

        means = (f"{prior.get(f'm{i}', 0)}D + trust * d{i} AS m{i}" for i in self._axes)
        covariances = (covariance_expr(*cell) for cell in self._cells)
        return self._inverted(
            group_stats.selectExpr("group", "start", "before", *means, *covariances)
        )

    def _inflation(self, level: float) -> float:
        """Return the consistency factor for the variance of normal data trimmed to its central fraction `level`."""
        dof = self.dimensions + 2
        variance = 2 / (9 * dof)
        cube_root = (chi_square_quantile(level, self.dimensions) / dof) ** (1 / 3)
        return level / NormalDist(1 - variance, variance**0.5).cdf(cube_root)

    def _inverted(self, models: DataFrame) -> DataFrame:
        """Invert the regularised covariance with the sweep operator. The determinant is the product of the pivots."""
        size = self.dimensions
        regularised = (
            f"c{min(i, j)}_{max(i, j)} + {(i == j) * _STEPS**2}"
            for i in self._axes
            for j in self._axes
        )
        pivot = f"a.cells[k * {size + 1}]"
        in_row = f"place DIV {size} = k"
        in_column = f"place % {size} = k"
        cross_term = f"a.cells[place - place % {size} + k] * a.cells[k * {size} + place % {size}]"
        sweep_step = (
            f"transform(a.cells, (cell, place) -> CASE WHEN {in_row} AND {in_column} THEN -1 / cell"
            f" WHEN {in_row} OR {in_column} THEN cell / {pivot} ELSE cell - {cross_term} / {pivot} END)"
        )
        result = (
            f"aggregate(sequence(0, {size - 1}), struct(array({', '.join(regularised)}) AS cells, 0D AS log_determinant),"
            f" (a, k) -> struct({sweep_step} AS cells, a.log_determinant + ln({pivot}) AS log_determinant))"
        )
        inverse = (f"-swept.cells[{i * size + j}] AS v{i}_{j}" for i, j in self._cells)
        return models.withColumn("swept", expr(result)).selectExpr(
            *models.columns, "swept.log_determinant", *inverse
        )
