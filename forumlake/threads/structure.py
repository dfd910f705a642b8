"""Questions, answers and the links between them. Answers can be arbitrarily skewed toward a single question."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, when

from forumlake.functions.numbers import parse_integer
from forumlake.functions.posts import is_answer, is_question
from forumlake.operators.ranking import first_per_group
from forumlake.operators.skew import skew_join


def questions(posts: DataFrame) -> DataFrame:
    """Select questions as (question_id, asker_id, asked_at, tags, accepted_answer_id)."""
    return posts.filter(is_question()).selectExpr(
        "id AS question_id",
        "owner_user_id AS asker_id",
        "creation_date AS asked_at",
        "tags",
        "accepted_answer_id",
    )


def answers(posts: DataFrame) -> DataFrame:
    """Select answers as (answer_id, question_id, answerer_id, answered_at, score).

    `question_id` is null if `parent_id` cannot be parsed.
    """
    return (
        posts.filter(is_answer())
        .withColumn("question_id", parse_integer("parent_id"))
        .selectExpr(
            "id AS answer_id",
            "question_id",
            "owner_user_id AS answerer_id",
            "creation_date AS answered_at",
            "score",
        )
    )


def thread_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Map questions and answers to their thread, returning post_id, question_id, owner_user_id and `columns`.

    The parent question is not checked for existence. Self-referencing answers are dropped, so `post_id` equals
    `question_id` only for questions.
    """
    question_id = when(is_question(), col("id")).when(
        is_answer(), nullif(parse_integer("parent_id"), "id")
    )
    threaded_posts = posts.select(
        col("id").alias("post_id"),
        question_id.alias("question_id"),
        "owner_user_id",
        *columns
    )
    return threaded_posts.filter("question_id IS NOT NULL")


def is_own_answer() -> Column:
    """Return whether the asker and answerer are the same known user. The result is never null."""
    return expr("(answerer_id = asker_id) IS TRUE")


def first_question_per_asker(questions_df: DataFrame) -> DataFrame:
    """Return each asker's earliest dated question as (question_id, asker_id, asked_at), breaking ties by lowest id."""
    valid_questions = questions_df.filter(
        "asker_id IS NOT NULL AND asked_at IS NOT NULL"
    ).select("question_id", "asker_id", "asked_at")
    return first_per_group(valid_questions, ["asker_id"], ["asked_at", "question_id"])


def with_first_reply(
    questions_df: DataFrame, answers_df: DataFrame, own_answers: bool = False
) -> DataFrame:
    """Add `replied_at`, the timestamp of each question's first answer at or after `asked_at`, or null if there is none.

    Self-answers are included only if `own_answers` is true.
    """
    replies = answers_df.select(
        "question_id", "answer_id", "answerer_id", "answered_at"
    )
    first_replies = (
        skew_join(replies, questions_df, "question_id")
        .filter(expr("answered_at >= asked_at") & (lit(own_answers) | ~is_own_answer()))
        .groupBy("question_id")
        .agg(F.min("answered_at").alias("replied_at"))
    )
    return questions_df.join(first_replies, "question_id", "left")
