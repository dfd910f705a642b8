"""Activation rates and time to activation for monthly sign-up cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    first,
    lit,
    sequence,
    try_divide,
    when,
)

from forumlake.functions.numbers import parse_integer, basis_points, percentage
from forumlake.users.activity import ACTIVATION_DAYS, build_user_lifecycles

UPLIFT_TARGET_PCT = 20
MID_REPUTATION, HIGH_REPUTATION = 1000, 5000


def activation_status(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each user's cohort, days to first activity and 30-day activation flag, for outreach to inactive users."""
    return build_user_lifecycles(users, activity).select(
        "user_id",
        "signup_date",
        "cohort_month",
        "first_activity_date",
        "days_to_activity",
        col("activated").cast("int").alias("activated_30d"),
    )


def activation_rate(
    users: DataFrame, activity: DataFrame, activation_days: int = ACTIVATION_DAYS
) -> DataFrame:
    """Compute each monthly cohort's size and the percentage of users activated within `activation_days`.

    Users without a sign-up date form a null cohort.
    """
    return with_activation_pct(
        build_user_lifecycles(users, activity, activation_days)
        .groupBy("cohort_month")
        .agg(
            count("*").alias("total_users"),
            count_if("activated").alias("activated_users"),
        )
    )


def with_activation_pct(cohorts: DataFrame) -> DataFrame:
    """Add `activation_rate_pct`, computed from `activated_users` and `total_users`."""
    return cohorts.withColumn(
        "activation_rate_pct", percentage("activated_users", "total_users")
    )


def activation_uplift(
    cohorts: DataFrame, target_pct: int = UPLIFT_TARGET_PCT
) -> DataFrame:
    """Compare each non-null cohort from `activation_rate` with the earliest cohort and the uplift target.

    Rates are compared as integer basis points. The unpartitioned window holds only one row per calendar month.
    """
    rate, baseline = col("rate"), col("baseline")
    return (
        cohorts.filter("cohort_month IS NOT NULL")
        .withColumn("rate", basis_points("activated_users", "total_users"))
        .withColumn("baseline", first(rate).over(Window.orderBy("cohort_month")))
        .select(
            "cohort_month",
            "activation_rate_pct",
            (baseline / 100).alias("baseline_pct"),
            ((rate - baseline) / 100).alias("uplift_points"),
            try_divide(rate, baseline).alias("uplift_ratio"),
            when(baseline > 0, rate * 100 >= baseline * (100 + target_pct)).alias(
                "target_met"
            ),
        )
    )


def activation_curve(
    users: DataFrame, activity: DataFrame, activation_days: int = ACTIVATION_DAYS
) -> DataFrame:
    """Count new and cumulative activations per cohort for days 0 through `activation_days` after sign-up.

    Activity before sign-up counts on day 0. Users are pre-aggregated, so only the counts are exploded across days.
    """
    first_day = expr("if(activated, greatest(days_to_activity, 0), NULL)").alias(
        "first_day"
    )
    return (
        build_user_lifecycles(users, activity, activation_days)
        .filter("cohort_month IS NOT NULL")
        .groupBy("cohort_month", first_day)
        .agg(count("*").alias("users"))
        .withColumn("day_number", explode(sequence(lit(0), lit(activation_days))))
        .groupBy("cohort_month", "day_number")
        .agg(
            F.sum("users").alias("total_users"),
            expr("sum(if(first_day = day_number, users, 0))").alias("newly_activated"),
            expr("sum(if(first_day <= day_number, users, 0))").alias("activated_users"),
        )
        .withColumn("activated_share", expr("activated_users / total_users"))
    )


def time_to_first_post(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the number of posters and the mean calendar days from sign-up to first post per reputation segment."""
    reputation = parse_integer("reputation")
    segment = (
        when(reputation < MID_REPUTATION, "low")
        .when(reputation < HIGH_REPUTATION, "mid")
        .when(reputation.isNotNull(), "high")
        .otherwise("unknown")
    )
    first_posts = posts.groupBy(col("owner_user_id").alias("id")).agg(
        F.min("creation_date").alias("first_post_at")
    )
    days_to_first_post = datediff("first_post_at", "creation_date")
    return (
        users.join(first_posts, "id", "left")
        .groupBy(segment.alias("segment"))
        .agg(
            count("*").alias("total_users"),
            count(days_to_first_post).alias("posters"),
            avg(days_to_first_post).alias("avg_days_to_first_post"),
        )
    )
