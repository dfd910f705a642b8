"""Built-in engagement queries over the dump at `source`. Post ages are measured at `as_of`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import AS_OF
from forumlake.engagement import breakdowns, tags, topics, velocity
from forumlake.sources.dump import Dump
from forumlake.sources.lookups import post_types, with_post_type


def _scored_questions(spark: SparkSession, source: str, as_of: datetime) -> DataFrame:
    """Read and score the questions in a dump."""
    return velocity.score_questions(Dump(spark, source).read("posts"), as_of)


def velocity_with_comments(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each question's velocity, including points for comments."""
    return velocity.velocity_with_comments(Dump(spark, source).read("posts"), as_of)


def velocity_minmax_scale(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Min-max scale each question's velocity to an index from 10 to 100."""
    return velocity.velocity_index(_scored_questions(spark, source, as_of))


def top_post_types(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank post types by mean velocity."""
    posts_with_type = with_post_type(
        Dump(spark, source).read("posts"), post_types(spark)
    )
    return velocity.top_post_types(velocity.score_posts(posts_with_type, as_of))


def tag_engagement(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute engagement metrics per tag and rank tags by mean velocity."""
    return tags.tag_engagement(_scored_questions(spark, source, as_of))


def tag_lift(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the ratio of each tag's mean velocity to the overall mean."""
    return tags.tag_lift(_scored_questions(spark, source, as_of))


def velocity_by_tag_count(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean velocity by the number of tags on a question."""
    return tags.velocity_by_tag_count(_scored_questions(spark, source, as_of))


def approx_velocity_quantiles(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute approximate median, p90 and p99 velocity per tag."""
    return tags.approx_velocity_quantiles(_scored_questions(spark, source, as_of))


def tag_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly question count, share and growth per tag."""
    return tags.tag_monthly_trend(Dump(spark, source).read("posts"))


def tag_combination_engagement(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute engagement metrics for frequent tag pairs and triples."""
    return topics.tag_combinations(_scored_questions(spark, source, as_of))


def tag_communities(spark: SparkSession, source: str) -> DataFrame:
    """Cluster tags into topics by co-occurrence."""
    return topics.tag_communities(Dump(spark, source).read("posts"))


def answers_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean answers per question by posting hour."""
    return breakdowns.answers_by_hour(Dump(spark, source).read("posts"))


def engagement_cube(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate engagement by tag, month and owner location, with all subtotals."""
    posts, users = Dump(spark, source).read_many("posts", "users")
    return breakdowns.engagement_cube(velocity.score_questions(posts, as_of), users)
