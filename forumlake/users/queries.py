"""Entry points that run the user reports against the dump at `source`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import AS_OF, TRIAL_SIGNUPS_BEFORE
from forumlake.sources.dump import Dump
from forumlake.users import activation, active_users, funnel, profiles, retention, trial
from forumlake.users.activity import (
    FIRST_WEEK_DAYS,
    union_activities,
    first_activity,
    read_activity,
    read_users_posts_activity,
)


def user_first_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's first post, comment and vote timestamps, and the type of their earliest activity."""
    return first_activity(read_activity(spark, source))


def user_activation_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's cohort, days to first activity and activation flag."""
    users, _, activity = read_users_posts_activity(spark, source)
    return activation.activation_status(users, activity)


def activation_rate_7d(spark: SparkSession, source: str) -> DataFrame:
    """Compute the primary KPI: the 7-day activation rate of each monthly cohort."""
    users, _, activity = read_users_posts_activity(spark, source)
    return activation.activation_rate(users, activity, FIRST_WEEK_DAYS)


def activation_uplift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each cohort's 30-day activation rate with the first cohort and the 20% uplift target."""
    users, _, activity = read_users_posts_activity(spark, source)
    return activation.activation_uplift(activation.activation_rate(users, activity))


def activation_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cohort's cumulative activation over the first 30 days after sign-up."""
    users, _, activity = read_users_posts_activity(spark, source)
    return activation.activation_curve(users, activity)


def time_to_first_post(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean days from sign-up to first post for each reputation segment."""
    return activation.time_to_first_post(
        *Dump(spark, source).read_many("users", "posts")
    )


def retention_30d(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each cohort's activated users who are still active after 30 days."""
    users, _, activity = read_users_posts_activity(spark, source)
    return retention.retention_by_cohort(users, activity)


def early_question_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compare retention between users who ask a question within a day of sign-up and all other users."""
    return retention.early_question_retention(*read_users_posts_activity(spark, source))


def cohort_retention_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count each monthly sign-up cohort's active users in each subsequent month."""
    users, _, activity = read_users_posts_activity(spark, source)
    return retention.cohort_retention_matrix(users, activity)


def user_survival_curve(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the weekly survival curve of each yearly cohort, treating still-active users as right-censored."""
    users, _, activity = read_users_posts_activity(spark, source)
    return retention.survival_curve(users, activity, as_of)


def first_answer_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compare retention by how quickly a user's first question was answered."""
    return retention.first_answer_retention(*read_users_posts_activity(spark, source))


def badge_retention(spark: SparkSession, source: str) -> DataFrame:
    """Measure the association between first-week badges and 30-day retention."""
    users, badges, *activity_tables = Dump(spark, source).read_many(
        "users", "badges", "posts", "comments", "votes"
    )
    return retention.badge_retention(users, badges, union_activities(*activity_tables))


def onboarding_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the users in each cohort who signed up, asked, received an answer and then answered another user."""
    return funnel.onboarding_funnel(*Dump(spark, source).read_many("users", "posts"))


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and stickiness (DAU/MAU) for every day."""
    return active_users.rolling_active_users(read_activity(spark, source))


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate active users per month, per year and overall."""
    return active_users.approx_active_users(read_activity(spark, source))


def user_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly active user growth into new, retained, resurrected and churned users."""
    return active_users.growth_accounting(read_activity(spark, source))


def user_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    """Build one engagement profile per user from posts, comments, votes, edits and badges."""
    tables = Dump(spark, source).read_many(
        "users", "posts", "comments", "votes", "posthistory", "badges"
    )
    return profiles.activity_summary(*tables)


def user_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's posts and comments with a 30-minute inactivity timeout."""
    return profiles.sessionize(*Dump(spark, source).read_many("posts", "comments"))


def onboarding_trial_readout(
    spark: SparkSession, source: str, signed_up_before: datetime = TRIAL_SIGNUPS_BEFORE
) -> DataFrame:
    """Compare activation and retention in each arm of the onboarding experiment with the controls and the targets."""
    users, _, activity = read_users_posts_activity(spark, source)
    return trial.summarize_experiment(
        users,
        activity,
        Dump(spark, source).read("recommendation_exposures"),
        signed_up_before,
    )
