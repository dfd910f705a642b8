"""Data quality checks on values: score outliers, daily volume anomalies and counter drift."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from forumlake.functions.posts import is_question
from forumlake.operators.counting import count_distinct_ids
from forumlake.operators.unions import union_all
from forumlake.threads.structure import answers
from forumlake.threads.votes import count_votes

OUTLIER_STDDEVS = 3
HISTORY_DAYS, MIN_HISTORY_DAYS = 7, 3


@dataclass(frozen=True)
class Moments:
    """The exact count, sum and sum of squares of an integer column."""

    count: int
    total: int
    squares: int

    @staticmethod
    def aggregates(column: str) -> list[Column]:
        decimal_col = col(column).cast("decimal(18,0)")
        return [F.count("*"), F.sum(decimal_col), F.sum(decimal_col * decimal_col)]

    @classmethod
    def of(cls, agg_values: Iterable) -> Self:
        return cls(*(int(value or 0) for value in agg_values))

    @property
    def spread(self) -> int:
        """The variance multiplied by the squared count."""
        return self.count * self.squares - self.total**2

    @property
    def highest_usual(self) -> int:
        """The outlier threshold: the largest integer at most three standard deviations above the mean."""
        return (self.total + math.isqrt(OUTLIER_STDDEVS**2 * self.spread)) // max(
            1, self.count
        )


def velocity_outliers(engagement_velocity: DataFrame) -> DataFrame:
    """Return the rows of `engagement_velocity` that score more than three standard deviations above the mean.

    The first pass computes exact sums to derive an exact outlier threshold; the second pass filters on it.
    """
    cents_df = engagement_velocity.selectExpr(
        "*", "bigint(rint(engagement_velocity_score * 100)) AS cents"
    )
    moments = Moments.of(cents_df.agg(*Moments.aggregates("cents")).first())
    scaled_deviation = col("cents") * float(moments.count) - float(moments.total)
    z_score = try_divide(scaled_deviation, lit(math.sqrt(moments.spread))).alias(
        "z_score"
    )
    outliers = cents_df.filter(col("cents") > moments.highest_usual)
    return outliers.select("question_id", "engagement_velocity_score", z_score)


def row_count_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Return daily row counts per table, flagging those over three standard deviations from the rolling mean.

    The window covers the previous seven non-empty days. The comparison uses squared integers, so rounding errors
    never flag a day that is exactly at the threshold.
    """
    row_dates = union_all(
        df.selectExpr(
            f"'raw_{name}' AS table_name", "CAST(creation_date AS date) AS row_date"
        )
        for name, df in tables.items()
    )
    date_window = Window.partitionBy("table_name").orderBy("row_date")
    history_window = date_window.rowsBetween(-HISTORY_DAYS, -1)
    decimal_count = col("row_count").cast("decimal(15,0)")
    num_history_days = F.count("*").over(history_window)
    return (
        row_dates.filter("row_date IS NOT NULL")
        .groupBy("table_name", "row_date")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "n": when(num_history_days >= MIN_HISTORY_DAYS, num_history_days),
                "total": F.sum(decimal_count).over(history_window),
                "squares": F.sum(decimal_count * decimal_count).over(history_window),
                "empty_days_before": datediff(
                    "row_date", lag("row_date").over(date_window)
                )
                - 1,
            }
        )
        .selectExpr(
            "*",
            "n * squares - total * total AS spread",
            "n * row_count - total AS distance",
        )
        .selectExpr(
            "table_name",
            "row_date",
            "row_count",
            "double(total) / n AS history_mean",
            "sqrt(spread) / n AS history_stddev",
            f"(distance * distance > {OUTLIER_STDDEVS**2} * spread) IS TRUE AS is_anomaly",
            "empty_days_before",
        )
    )


def find_counter_drift(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return one row per stored score, comment count or answer count that differs from its recomputed value."""
    answer_counts = (
        answers(posts)
        .groupBy(expr("question_id AS post_id"))
        .agg(F.count("*").alias("answers"))
    )
    unpivot_expr = """stack(3,
        'score', bigint(score), coalesce(up_votes - down_votes, 0),
        'comment_count', bigint(comment_count), coalesce(comments, 0),
        'answer_count', bigint(answer_count), if(is_question, coalesce(answers, 0), NULL)
    ) AS (counter_name, stored_value, counted_value)"""
    return (
        posts.withColumns({"post_id": col("id"), "is_question": is_question()})
        .join(count_votes(votes), "post_id", "left")
        .join(count_distinct_ids("post_id", {"comments": comments}), "post_id", "left")
        .join(answer_counts, "post_id", "left")
        .selectExpr("post_id", unpivot_expr)
        .withColumn("difference", expr("coalesce(stored_value, 0) - counted_value"))
        .filter("difference <> 0")
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count nulls in every column, and empty values in string and binary columns.

    A spike indicates that an export dropped a field.
    """

    def build_column_stats(field: StructField) -> Column:
        column = col(f"`{field.name}`")
        can_be_empty = isinstance(field.dataType, StringType | BinaryType)
        empty_count = (
            count_if(octet_length(column) == 0)
            if can_be_empty
            else lit(None).cast("bigint")
        )
        name = lit(field.name)
        null_count = count_if(column.isNull())
        return struct(
            name.alias("column_name"),
            null_count.alias("null_rows"),
            empty_count.alias("empty_rows"),
        )

    profiles = union_all(
        df.agg(
            lit(f"raw_{name}"), F.count("*"), array(*map(build_column_stats, df.schema))
        ).toDF("name", "rows", "columns")
        for name, df in tables.items()
    )
    return profiles.selectExpr(
        "name AS table_name", "rows AS row_count", "inline(columns)"
    ).select("table_name", "column_name", "row_count", "null_rows", "empty_rows")


def check_time_order(
    users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """For each foreign key, count the rows dated before the creation date of the user or post they reference.

    Such rows count toward activation and shorten waiting times. Rows are pre-aggregated by day before the join, so
    each user or post matches at most one row per foreign key and day.
    """

    def compute_days_early(
        parents: DataFrame, foreign_keys: dict[str, DataFrame]
    ) -> DataFrame:
        children = union_all(
            df.toDF("id", "time").selectExpr(
                f"'{name}' AS foreign_key", "id", "CAST(time AS date) AS day"
            )
            for name, df in foreign_keys.items()
        )
        daily_counts = (
            children.groupBy("foreign_key", "id", "day").count().join(parents, "id")
        )
        return daily_counts.select(
            "foreign_key", "count", datediff("creation_date", "day").alias("early")
        )

    user_references = {
        "posts.owner_user_id": posts.select("owner_user_id", "creation_date"),
        "comments.user_id": comments.select("user_id", "creation_date"),
        "votes.user_id": votes.select("user_id", "creation_date"),
    }
    post_references = {
        "posts.parent_id": answers(posts).select("question_id", "answered_at"),
        "comments.post_id": comments.select("post_id", "creation_date"),
        "votes.post_id": votes.select("post_id", "creation_date"),
    }
    return (
        union_all(
            [
                compute_days_early(users, user_references),
                compute_days_early(posts, post_references),
            ]
        )
        .filter("early IS NOT NULL")
        .groupBy("foreign_key")
        .agg(
            expr("sum(count) AS compared_rows"),
            expr("sum(if(early > 0, count, 0)) AS early_rows"),
            expr("greatest(max(early), 0) AS most_days_early"),
        )
    )
