"""User retention metrics: 30-day retention and the early experiences that correlate with it."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    product,
    try_divide,
    year,
)

from forumlake.functions.numbers import percentage
from forumlake.functions.times import moment, month_start
from forumlake.operators.skew import skew_join
from forumlake.sources.scratch import materialize
from forumlake.threads.structure import (
    answers,
    first_question_per_asker,
    questions,
    with_first_reply,
)
from forumlake.users.activity import (
    FIRST_WEEK_DAYS,
    RETENTION_DAYS,
    build_user_lifecycles,
    signups,
)

LAPSE_DAYS = 90


def retention_by_cohort(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute the share of activated users who were active again after day 30, by sign-up month."""
    return _aggregate_retention(build_user_lifecycles(users, activity), "cohort_month")


def early_question_retention(
    users: DataFrame, posts: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compare retention between users who asked their first question within 24 hours after sign-up and all others."""
    first_questions = (
        questions(posts)
        .groupBy(col("asker_id").alias("user_id"))
        .agg(F.min("asked_at").alias("asked_at"))
    )
    asked_early = expr(
        "(asked_at BETWEEN signup_date AND signup_date + INTERVAL 24 HOURS) IS TRUE"
    )
    flagged_users = (
        build_user_lifecycles(users, activity)
        .join(first_questions, "user_id", "left")
        .withColumn("asked_early", asked_early)
    )
    return _aggregate_retention(flagged_users, "asked_early")


def cohort_retention_matrix(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Count the users in each monthly sign-up cohort who were active 0, 1, 2... calendar months later."""
    cohort_users = signups(users).filter("cohort_month IS NOT NULL")
    cohort_sizes = cohort_users.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    # Deduplicate to one row per user and month so that highly active users don't skew the join.
    active_months = activity.select(
        "user_id", month_start("activity_at").alias("active_month")
    ).distinct()
    return (
        active_months.join(cohort_users, "user_id")
        .filter("active_month >= cohort_month")
        .groupBy("cohort_month", "active_month")
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "CAST(months_between(active_month, cohort_month) AS int) AS month_offset",
            "active_users",
            "cohort_size",
            "active_users / cohort_size AS active_share",
        )
    )


def first_answer_retention(
    users: DataFrame, posts: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute the share of askers active over 30 days after their first question, by time to another user's answer."""
    first_questions = with_first_reply(
        first_question_per_asker(questions(posts)), answers(posts)
    )
    wait_band = expr("""CASE WHEN replied_at IS NULL THEN 'never'
                WHEN replied_at <= asked_at + INTERVAL 1 HOUR THEN 'hour'
                WHEN replied_at <= asked_at + INTERVAL 24 HOURS THEN 'day'
                ELSE 'later' END""")
    has_returned = datediff("last_activity_date", "asked_at") > RETENTION_DAYS
    return (
        first_questions.join(
            build_user_lifecycles(users, activity), expr("asker_id = user_id")
        )
        .groupBy(wait_band.alias("wait_band"))
        .agg(count("*").alias("askers"), count_if(has_returned).alias("returned_users"))
        .withColumn("returned_share", expr("returned_users / askers"))
    )


def badge_retention(
    users: DataFrame, badges: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute retention of each badge's first-week recipients, and its lift over all users with a sign-up date."""
    lifecycles = (
        build_user_lifecycles(users, activity)
        .filter("signup_date IS NOT NULL")
        .select("user_id", "signup_date", "stayed")
    )
    lifecycles = materialize(lifecycles, "members")
    baseline_rate = lifecycles.agg(avg(col("stayed").cast("int"))).scalar()
    awards = (
        badges.filter("user_id IS NOT NULL AND badge_name IS NOT NULL")
        .selectExpr("user_id", "badge_name", "CAST(award_date AS date) AS award_day")
        .distinct()
    )
    return (
        skew_join(awards, lifecycles, "user_id", keys_from=badges)
        .filter(datediff("award_day", "signup_date").between(0, FIRST_WEEK_DAYS))
        .select("badge_name", "user_id", "stayed")
        .distinct()
        .groupBy("badge_name")
        .agg(
            count("*").alias("early_holders"), count_if("stayed").alias("stayed_users")
        )
        .withColumn("stayed_share", expr("stayed_users / early_holders"))
        .withColumn("lift", try_divide("stayed_share", baseline_rate))
    )


def survival_curve(
    users: DataFrame, activity: DataFrame, as_of: datetime, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of active users by sign-up year and weeks since sign-up.

    Users inactive for more than `lapse_days` count as `lapsed` in the week of their last activity. All others are
    `censored` in that week and then leave the risk set, which avoids a bias against recent cohorts.
    """
    lifecycles = build_user_lifecycles(
        users, activity.filter(col("activity_at") < moment(as_of))
    )
    has_lapsed = datediff(moment(as_of), "last_activity_date") > lapse_days
    cohort_window = Window.partitionBy("signup_year").orderBy("week")
    at_risk_window = cohort_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        lifecycles.filter("days_to_activity IS NOT NULL")
        .groupBy(
            year("signup_date").alias("signup_year"),
            expr(
                "int(greatest(datediff(last_activity_date, signup_date), 0) DIV 7) AS week"
            ),
        )
        .agg(
            count_if(has_lapsed).alias("lapsed"),
            count_if(~has_lapsed).alias("censored"),
        )
        .withColumn("at_risk", expr("sum(lapsed + censored)").over(at_risk_window))
        .withColumn(
            "surviving_share", product(expr("1 - lapsed / at_risk")).over(cohort_window)
        )
    )


def _aggregate_retention(user_lifecycles: DataFrame, group_col: str) -> DataFrame:
    return (
        user_lifecycles.groupBy(group_col)
        .agg(
            count("*").alias("total_users"),
            count_if("activated").alias("activated_users"),
            count_if("retained").alias("retained_users"),
        )
        .withColumn(
            "retention_rate_pct", percentage("retained_users", "activated_users")
        )
    )
