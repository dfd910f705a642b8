"""The onboarding funnel: sign up, ask a question, receive an answer, then answer another user's question."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from forumlake.operators.skew import skew_join
from forumlake.threads.structure import (
    answers,
    is_own_answer,
    first_question_per_asker,
    questions,
    with_first_reply,
)
from forumlake.users.activity import signups


def onboarding_funnel(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the users who reached each step, per sign-up month. Steps must occur in order but have no time limit.

    The funnel follows each user's first question at or after sign-up. A user counts in `gave_back` if they answered
    another user's question after that question's first reply. Checking only their latest such answer avoids a range
    join.
    """
    signups_df = (
        signups(users)
        .filter("signup_date IS NOT NULL")
        .withColumnRenamed("user_id", "asker_id")
    )
    dated_posts = posts.filter("creation_date IS NOT NULL")
    questions_df = questions(dated_posts)
    answers_df = answers(dated_posts)

    user_questions = skew_join(
        questions_df.select("question_id", "asker_id", "asked_at"),
        signups_df,
        "asker_id",
    )
    first_questions = with_first_reply(
        first_question_per_asker(user_questions.filter("asked_at >= signup_date")),
        answers_df,
    )
    latest_answers_to_others = (
        skew_join(
            answers_df.select("question_id", "answer_id", "answerer_id", "answered_at"),
            questions_df,
            "question_id",
        )
        .filter(~is_own_answer())
        .groupBy(col("answerer_id").alias("asker_id"))
        .agg(F.max("answered_at").alias("last_helped_at"))
    )
    return (
        signups_df.join(first_questions, "asker_id", "left")
        .join(latest_answers_to_others, "asker_id", "left")
        .groupBy("cohort_month")
        .agg(
            count("*").alias("signed_up"),
            count("asked_at").alias("asked"),
            count("replied_at").alias("got_answer"),
            expr("count_if(last_helped_at > replied_at)").alias("gave_back"),
        )
    )
