"""Recommendation queries over the dump at `source`. New users are those who joined in the week before `as_of`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import AS_OF, POSTS_TEST_FROM
from forumlake.recommendations import post_types, questions, tags
from forumlake.sources import lookups
from forumlake.sources.dump import Dump


def recommend_post_types(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend the three best-performing post types in each new user's location."""
    users, posts = Dump(spark, source).read_many("users", "posts")
    return post_types.recommend_post_types(
        users, lookups.with_post_type(posts, lookups.post_types(spark)), as_of
    )


def recommend_questions(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend five open questions to each new user, ranked by tag overlap and then velocity."""
    return questions.recommend_questions(
        *Dump(spark, source).read_many("users", "posts"), as_of
    )


def tag_recommender(
    spark: SparkSession, source: str, train_cutoff: datetime = POSTS_TEST_FROM
) -> DataFrame:
    """Recommend to each user five tags that they have not used yet."""
    return tags.recommend_tags(Dump(spark, source).read("posts"), train_cutoff)
