"""Entry points that run the thread and post history reports against the dump at `source`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import HISTORY_AS_OF
from forumlake.sources.dump import Dump
from forumlake.threads import answering, duplicates, history, summary, votes


def question_thread_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the answers, comments, votes and participants in each question's thread."""
    return summary.thread_summary(
        *Dump(spark, source).read_many("posts", "comments", "votes")
    )


def answer_time_by_tag(spark: SparkSession, source: str) -> DataFrame:
    """Compute the number of answered questions and the time to first answer for each tag."""
    return answering.answer_time_by_tag(Dump(spark, source).read("posts"))


def top_answerers_per_tag(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five answerers per tag, for routing questions from new users."""
    return answering.top_answerers_per_tag(
        *Dump(spark, source).read_many("posts", "users")
    )


def approx_tag_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct participants per tag."""
    return answering.approx_tag_audience(
        *Dump(spark, source).read_many("posts", "comments")
    )


def user_expertise_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank users by expertise using PageRank on the asker-answerer graph."""
    return answering.expertise_rank(Dump(spark, source).read("posts"))


def post_score_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each post's daily score from its votes."""
    return votes.score_timeline(*Dump(spark, source).read_many("votes", "posts"))


def vote_age_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of votes by post age."""
    return votes.vote_age_curve(*Dump(spark, source).read_many("votes", "posts"))


def approx_most_voted_posts(spark: SparkSession, source: str) -> DataFrame:
    """Find posts with at least 0.2% of a month's votes, with estimated vote counts."""
    return votes.approx_most_voted_posts(Dump(spark, source).read("votes"))


def post_state_as_of(
    spark: SparkSession, source: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of each post's title, body, tags and closed state."""
    return history.post_state_as_of(Dump(spark, source).read("posthistory"), as_of)


def closure_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return the periods during which each post was closed."""
    return history.closure_spells(Dump(spark, source).read("posthistory"))


def tag_edit_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count how often editors added or removed each tag."""
    return history.tag_edit_changes(Dump(spark, source).read("posthistory"))


def duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Find clusters of questions connected by duplicate links, with the views split across each cluster."""
    return duplicates.duplicate_clusters(
        *Dump(spark, source).read_many("postlinks", "posts")
    )


def duplicate_chain_targets(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each duplicate to the canonical question that readers should be redirected to."""
    return duplicates.duplicate_chain_targets(Dump(spark, source).read("postlinks"))
