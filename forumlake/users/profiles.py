"""Per-user engagement profiles and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    unix_date,
)

from forumlake.functions.numbers import floor_quotient
from forumlake.functions.posts import is_answer, is_question
from forumlake.functions.times import duration, epoch_seconds
from forumlake.operators.counting import count_distinct_ids
from forumlake.sources.schemas import EDIT_TYPES
from forumlake.users.activity import union_activities

IDLE_MINUTES = 30


def contribution_counts(
    users: DataFrame, posts: DataFrame, **detail_tables: DataFrame
) -> DataFrame:
    """Return each user's question and answer counts, total post score and distinct id count per named detail table."""
    post_stats = posts.groupBy(col("owner_user_id").alias("user_id")).agg(
        count_if(is_question()).alias("questions"),
        count_if(is_answer()).alias("answers"),
        F.sum("score").alias("post_score"),
    )
    return (
        users.selectExpr("id AS user_id")
        .join(post_stats, "user_id", "left")
        .join(count_distinct_ids("user_id", detail_tables), "user_id", "left")
        .fillna(0, ["questions", "answers", "post_score", *detail_tables])
    )


def activity_summary(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    history: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Summarize each user's contributions, edits, distinct badges, active days, longest streak and last activity."""
    edits = history.filter(col("post_history_type_id").isin(EDIT_TYPES))
    badge_counts = badges.groupBy("user_id").agg(
        count_distinct("badge_name").alias("badge_kinds")
    )
    return (
        contribution_counts(
            users, posts, comment_count=comments, vote_count=votes, edit_count=edits
        )
        .join(badge_counts, "user_id", "left")
        .join(
            compute_streaks(union_activities(posts, comments, votes)), "user_id", "left"
        )
        .fillna(0, ["badge_kinds", "active_days", "longest_streak"])
    )


def compute_streaks(activity: DataFrame) -> DataFrame:
    """Compute each active user's number of active days, longest streak of consecutive days and last activity time.

    Uses the gaps-and-islands pattern: the date minus its row number is constant within a streak. The window has one
    row per user and day, so partition size is bounded by the date range.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        activity.groupBy("user_id", col("activity_at").cast("date").alias("day"))
        .agg(F.max("activity_at").alias("last_at"))
        .withColumn("run", unix_date("day") - row_number)
        .groupBy("user_id", "run")
        .agg(count("*").alias("days"), F.max("last_at").alias("last_at"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            F.max("last_at").alias("last_activity_at"),
        )
    )


def sessionize(
    posts: DataFrame, comments: DataFrame, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Group each user's posts and comments into numbered sessions, split by more than `idle_minutes` of inactivity.

    Events in the same fixed time bucket of that length always share a session, so they are pre-aggregated before the
    shuffle. This limits even a bot to one row per bucket, or 17,520 rows a year with 30-minute buckets.
    """
    idle_seconds = idle_minutes * 60
    post_events = posts.selectExpr(
        "id", "owner_user_id AS user_id", "creation_date", "true AS is_post"
    )
    comment_events = comments.selectExpr(
        "id", "user_id", "creation_date", "false AS is_post"
    ).distinct()
    time_buckets = (
        post_events.unionByName(comment_events)
        .filter("user_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy(
            "user_id",
            floor_quotient(epoch_seconds("creation_date"), idle_seconds).alias("slot"),
        )
        .agg(
            F.min("creation_date").alias("started_at"),
            F.max("creation_date").alias("ended_at"),
            count_if("is_post").alias("post_count"),
            count_if(~col("is_post")).alias("comment_count"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_gap = col("started_at") - lag("ended_at").over(user_window)
    return (
        time_buckets.withColumn(
            "opens",
            coalesce(idle_gap > duration(timedelta(seconds=idle_seconds)), lit(True)),
        )
        .withColumn("session_number", count_if("opens").over(user_window).cast("int"))
        .groupBy("user_id", "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("post_count").alias("post_count"),
            F.sum("comment_count").alias("comment_count"),
        )
    )
