"""Activity events and per-user facts shared by the activation and retention reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, when

from forumlake.functions.times import moment, month_start
from forumlake.operators.unions import union_all
from forumlake.sources.dump import Dump

FIRST_WEEK_DAYS = 7
ACTIVATION_DAYS = 30
RETENTION_DAYS = 30

ACTIVITY_KINDS = ("post", "comment", "vote")


def union_activities(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Union posts, comments and votes into (user_id, activity_at, kind, id) events.

    Rows with a null user or timestamp are dropped. Duplicates are kept.
    """
    events = union_all(
        df.selectExpr(
            f"{user_column} AS user_id",
            "creation_date AS activity_at",
            f"'{kind}' AS kind",
            "id",
        )
        for kind, df, user_column in [
            ("post", posts, "owner_user_id"),
            ("comment", comments, "user_id"),
            ("vote", votes, "user_id"),
        ]
    )
    return events.filter("user_id IS NOT NULL AND activity_at IS NOT NULL")


def read_activity(spark: SparkSession, source: str) -> DataFrame:
    """Read activity events from a dump."""
    return union_activities(
        *Dump(spark, source).read_many("posts", "comments", "votes")
    )


def read_users_posts_activity(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read users, posts and activity events from a dump."""
    users, posts, comments, votes = Dump(spark, source).read_many(
        "users", "posts", "comments", "votes"
    )
    return users, posts, union_activities(posts, comments, votes)


def signups(users: DataFrame) -> DataFrame:
    """Select every account as (user_id, signup_date, cohort_month)."""
    return users.select(
        col("id").alias("user_id"),
        col("creation_date").alias("signup_date"),
        month_start("creation_date").alias("cohort_month"),
    )


def filter_new_users(users: DataFrame, as_of: datetime) -> DataFrame:
    """Return the users who signed up in the week before `as_of`."""
    signup_at = col("creation_date")
    return users.filter(
        (signup_at >= moment(as_of - timedelta(days=FIRST_WEEK_DAYS)))
        & (signup_at < moment(as_of))
    )


def build_user_lifecycles(
    users: DataFrame, activity: DataFrame, activation_days: int = ACTIVATION_DAYS
) -> DataFrame:
    """Return one row per account with its first and last activity and three non-null flags.

    `activated`: the first activity is at most `activation_days` calendar days after sign-up. Activity before sign-up
    also counts, since votes are often timestamped at midnight and merged accounts keep their older posts.
    `stayed`: the last activity is more than 30 calendar days after sign-up.
    `retained`: both `activated` and `stayed`.

    Activity is aggregated to one row per user before the join to avoid skew from bots.
    """
    activity_ranges = activity.groupBy("user_id").agg(
        F.min("activity_at").alias("first_activity_date"),
        F.max("activity_at").alias("last_activity_date"),
    )
    return (
        signups(users)
        .join(activity_ranges, "user_id", "left")
        .selectExpr(
            "*",
            "datediff(first_activity_date, signup_date) AS days_to_activity",
            f"(days_to_activity <= {int(activation_days)}) IS TRUE AS activated",
            f"(datediff(last_activity_date, signup_date) > {RETENTION_DAYS}) IS TRUE AS stayed",
            "activated AND stayed AS retained",
        )
    )


def first_activity(activity: DataFrame) -> DataFrame:
    """Return each active user's first post, comment and vote, and which came first, breaking ties in that order."""
    column_by_kind = {kind: f"first_{kind}_at" for kind in ACTIVITY_KINDS}
    first_timestamps = activity.groupBy("user_id").agg(
        *(
            expr(f"min(activity_at) FILTER (WHERE kind = '{kind}')").alias(name)
            for kind, name in column_by_kind.items()
        )
    )
    earliest_at = least(*column_by_kind.values())
    earliest_kind = coalesce(
        *(when(col(name) == earliest_at, kind) for kind, name in column_by_kind.items())
    )
    return first_timestamps.withColumns(
        {"first_activity_at": earliest_at, "activity_type": earliest_kind}
    )
