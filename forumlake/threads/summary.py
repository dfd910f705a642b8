"""Thread-level engagement metrics, computed from detail rows rather than stored counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, desc_nulls_last, isnotnull

from forumlake.operators.ranking import first_per_group
from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import materialize
from forumlake.threads.structure import thread_posts
from forumlake.threads.votes import count_votes

_COUNT_COLUMNS = ["answers", "comment_count", "up_votes", "down_votes", "participants"]


def thread_summary(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return each thread's answer, comment, vote and participant counts, top answer and accepted-answer flag.

    Each input is reduced to one row per question before the final joins, so a viral thread does not skew them.
    """
    threaded_posts = materialize(
        thread_posts(posts, "score", "accepted_answer_id"), "thread_posts"
    )
    questions_df = threaded_posts.filter("post_id = question_id").select(
        "question_id", "accepted_answer_id"
    )
    answers_df = threaded_posts.filter("post_id <> question_id")
    accepted_answers = questions_df.toDF("question_id", "post_id").join(
        answers_df, ["question_id", "post_id"], "left_semi"
    )
    top_answers = first_per_group(
        answers_df, ["question_id"], [desc_nulls_last("score"), "post_id"]
    )
    vote_counts = (
        count_votes(votes)
        .join(threaded_posts, "post_id")
        .groupBy("question_id")
        .agg(
            F.sum("up_votes").alias("up_votes"), F.sum("down_votes").alias("down_votes")
        )
    )
    return (
        questions_df.join(
            _count_thread_contributions(threaded_posts, comments), "question_id"
        )
        .join(vote_counts, "question_id", "left")
        .join(
            top_answers.selectExpr("question_id", "post_id AS top_answer_id"),
            "question_id",
            "left",
        )
        .join(accepted_answers, "question_id", "left")
        .select(
            "question_id",
            *_COUNT_COLUMNS,
            "top_answer_id",
            isnotnull("post_id").alias("has_accepted_answer")
        )
        .fillna(0, _COUNT_COLUMNS)
    )


def _count_thread_contributions(
    threaded_posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count each thread's answers, comments and distinct participants, including the asker."""
    distinct_comments = comments.select("id", "post_id", "user_id").distinct()
    thread_comments = skew_join(
        distinct_comments,
        threaded_posts.select("post_id", "question_id"),
        "post_id",
        keys_from=comments,
    )
    post_contributions = threaded_posts.selectExpr(
        "question_id", "owner_user_id AS user_id", "post_id <> question_id AS is_answer"
    )
    return (
        union_all(
            [
                post_contributions,
                thread_comments.selectExpr(
                    "question_id", "user_id", "true AS is_comment"
                ),
            ]
        )
        .groupBy("question_id")
        .agg(
            count_if("is_answer").alias("answers"),
            count_if("is_comment").alias("comment_count"),
            count_distinct("user_id").alias("participants"),
        )
    )
