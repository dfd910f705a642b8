"""Fit and apply the models on the dump at `source`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import (
    AS_OF,
    POSTS_TEST_FROM,
    USERS_RECENT_FROM,
    USERS_TEST_FROM,
)
from forumlake.models import first_post, retention, segments
from forumlake.models.question_engagement import EngagementModel
from forumlake.sources.dump import Dump
from forumlake.users.activity import read_users_posts_activity


def retention_model(
    spark: SparkSession,
    source: str,
    test_from: datetime = USERS_TEST_FROM,
    recent_from: datetime = USERS_RECENT_FROM,
) -> DataFrame:
    """Predict the probability of retention past 30 days for each user who was active in their first week."""
    users, _, activity = read_users_posts_activity(spark, source)
    return retention.predict_retention(users, activity, test_from, recent_from)


def retention_model_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare predicted and observed retention, for the training users and for later signups."""
    return retention.calibration(retention_model(spark, source))


def question_engagement_model(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    test_from: datetime = POSTS_TEST_FROM,
) -> DataFrame:
    """Return each question's actual log points and the prediction from its tags, timing and wording."""
    return EngagementModel.fit(
        Dump(spark, source).read("posts"), as_of, test_from
    ).predictions()


def question_engagement_factors(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    test_from: datetime = POSTS_TEST_FROM,
) -> DataFrame:
    """Estimate the multiplicative effect of each feature, such as posting hour or tag count, on a question's points."""
    return EngagementModel.fit(
        Dump(spark, source).read("posts"), as_of, test_from
    ).effects()


def user_segments(spark: SparkSession, source: str) -> DataFrame:
    """Group users with any activity into five behavioural segments."""
    return segments.segment_users(
        *Dump(spark, source).read_many("users", "posts", "comments", "votes")
    )


def post_type_recommender(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend which post type each new user should write first."""
    return first_post.recommend_first_post(
        *read_users_posts_activity(spark, source), as_of
    )


def recommendation_retention_effect(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    test_from: datetime = USERS_TEST_FROM,
) -> DataFrame:
    """Estimate the retention uplift from first-week recommendations and compare it with the 15% goal."""
    return first_post.recommendation_effect(
        *read_users_posts_activity(spark, source), as_of, test_from
    )
