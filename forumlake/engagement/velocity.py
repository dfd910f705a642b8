"""Engagement velocity: a post's engagement points divided by its age in hours."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, expr, row_number

from forumlake.functions.numbers import (
    exact_sum,
    fraction_sort_key,
    half_up_quotient,
    rescale,
)
from forumlake.functions.posts import is_question
from forumlake.functions.times import epoch_seconds, moment

# Points per unit of each counter.
WEIGHTS = {"view_count": 1, "answer_count": 10, "score": 5}
WEIGHTS_WITH_COMMENTS = WEIGHTS | {"comment_count": 3}


def points(weights: dict[str, int] = WEIGHTS) -> Column:
    """Return the weighted sum of a post's counters as a bigint, treating nulls as 0."""
    return expr(
        " + ".join(
            f"coalesce({counter}, 0) * {weight}L" for counter, weight in weights.items()
        )
    )


def score_posts(
    posts: DataFrame, as_of: datetime | Column, weights: dict[str, int] = WEIGHTS
) -> DataFrame:
    """Keep posts with positive points and age, adding `points`, `hours_old`, `velocity` and `velocity_cents`.

    Age is measured in whole seconds and rounded to a millionth of an hour. Velocity is points divided by that age,
    rounded half-up to two decimals; `velocity_cents` holds it in integer hundredths, for exact sums and comparisons.
    Pass a column of whole-second timestamps as `as_of` to use a per-row reference time.
    """
    as_of_col = (
        as_of if isinstance(as_of, Column) else moment(as_of.replace(microsecond=0))
    )
    age_seconds = epoch_seconds(as_of_col) - epoch_seconds("creation_date")
    micro_hours = col("micro_hours")
    return (
        posts.filter(col("creation_date") < as_of_col)
        .withColumns(
            {
                "points": points(weights),
                "micro_hours": half_up_quotient(age_seconds * 10**6, 3600),
            }
        )
        .filter("points > 0")
        .withColumn(
            "velocity_cents", half_up_quotient(col("points") * 10**8, micro_hours)
        )
        .withColumn("hours_old", half_up_quotient(micro_hours, 10**4) / 100)
        .withColumn("velocity", col("velocity_cents") / 100)
        .drop("micro_hours")
    )


def score_questions(
    posts: DataFrame, as_of: datetime | Column, weights: dict[str, int] = WEIGHTS
) -> DataFrame:
    """Apply `score_posts` to questions only, renaming `id` to `question_id`."""
    return score_posts(posts.filter(is_question()), as_of, weights).withColumnRenamed(
        "id", "question_id"
    )


def total_cents() -> Column:
    """Return an aggregate expression for the exact sum of `velocity_cents`, aliased as `total_cents`."""
    return exact_sum("velocity_cents").alias("total_cents")


def mean_velocity(count_col: str = "questions") -> Column:
    """Compute a group's mean velocity from `total_cents` and the row count in `count_col`."""
    return expr(f"try_divide(double(total_cents), {count_col} * 100)")


def engagement_velocity(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each scored question with its counters, age and velocity."""
    return score_questions(posts, as_of).selectExpr(
        "question_id",
        "title",
        "tags",
        "creation_date",
        "hours_old",
        "view_count",
        "answer_count",
        "score",
        "velocity AS engagement_velocity_score",
    )


def velocity_with_comments(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each question's points, age and velocity, including three points per comment."""
    return score_questions(posts, as_of, WEIGHTS_WITH_COMMENTS).selectExpr(
        "question_id", "points", "hours_old", "velocity AS engagement_velocity_score"
    )


def velocity_index(scored: DataFrame) -> DataFrame:
    """Min-max scale question velocities to 10..100. The bounds come from a scalar subquery to avoid shuffling rows."""
    bounds = scored.agg(
        expr("struct(min(velocity) AS min_score, max(velocity) AS max_score)")
    ).scalar()
    return (
        scored.withColumn("extremes", bounds)
        .selectExpr(
            "question_id", "velocity AS engagement_velocity_score", "extremes.*"
        )
        .withColumn(
            "scaled_score",
            rescale("engagement_velocity_score", "min_score", "max_score"),
        )
    )


def velocity_per_type(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate scored posts into `posts` and `total_cents` by `post_type` and any additional `group_cols`."""
    return scored.groupBy(*group_cols, "post_type").agg(
        count("*").alias("posts"), total_cents()
    )


def post_type_sort_order() -> list[Column]:
    """Return sort keys for `velocity_per_type` rows: exact mean velocity descending, then name with nulls last."""
    return [
        fraction_sort_key("total_cents", "posts").desc(),
        asc_nulls_last("post_type"),
    ]


def top_post_types(scored: DataFrame) -> DataFrame:
    """Rank post types (at most nine, including null) by the mean velocity of their scored posts."""
    return velocity_per_type(scored).select(
        "post_type",
        "posts",
        mean_velocity("posts").alias("avg_velocity"),
        row_number().over(Window.orderBy(*post_type_sort_order())).alias("type_rank"),
    )
