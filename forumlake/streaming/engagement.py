"""Streaming engagement metrics: comments per tag, trending posts and fast answers."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from forumlake.engagement.tags import explode_tags
from forumlake.functions.numbers import parse_integer
from forumlake.functions.posts import is_answer, is_question
from forumlake.operators.skew import skew_join
from forumlake.sources.schemas import DOWN_VOTE, UP_VOTE
from forumlake.sources.scratch import ScratchSpace
from forumlake.sources.warehouse import MONTH_COLUMN, Warehouse, with_month
from forumlake.streaming.micro_batches import (
    process_available,
    append_new_events,
    replace_days,
)
from forumlake.threads.structure import is_own_answer, questions, thread_posts

TREND_DAYS = 7
TREND_UP_VOTES = 5


def track_tag_activity(
    comments: DataFrame,
    posts: DataFrame,
    warehouse: Warehouse,
    table: str = "tag_activity",
) -> DataFrame:
    """Update the comment count and total score per tag and day from the `comments` stream.

    A comment is attributed to the tags of its thread's question. Days affected by a micro-batch are recomputed from
    the state table. The post-to-tags lookup is built from `posts` once and reused across micro-batches. The counts
    are materialized before joining the lookup, so that Spark broadcasts them when they are small.
    """
    state_table = f"{table}_comments"
    scratch = ScratchSpace(warehouse.spark, "comment_counts")

    @cache
    def load_post_tags() -> DataFrame:
        question_tags = (
            questions(posts).filter("tags <> ''").select("question_id", "tags")
        )
        return scratch.save(
            skew_join(thread_posts(posts), question_tags, "question_id").select(
                "post_id", "tags"
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        if affected_days := append_new_events(warehouse, state_table, batch_df):
            counts_by_post = scratch.save(
                warehouse.read(state_table)
                .filter(affected_days.holds("day"))
                .groupBy("post_id", col("day").alias("activity_date"))
                .agg(
                    count("*").alias("comment_count"),
                    F.sum(zeroifnull("score")).alias("score_sum"),
                )
            )
            totals = (
                F.sum(name).alias(name) for name in ("comment_count", "score_sum")
            )
            counts_by_tag = (
                explode_tags(counts_by_post.join(load_post_tags(), "post_id"))
                .groupBy("tag", "activity_date")
                .agg(*totals)
            )
            replace_days(
                warehouse, table, counts_by_tag, "activity_date", affected_days
            )
            scratch.keep_only(load_post_tags())

    columns = "tag string, activity_date date, comment_count bigint, score_sum bigint"
    warehouse.create_if_missing(table, f"{columns}, {MONTH_COLUMN} int")
    with scratch:
        process_available(
            _dated_events(comments.filter("post_id IS NOT NULL"), "post_id", "score"),
            warehouse,
            table,
            process_batch,
        )
    return warehouse.read(table).drop(MONTH_COLUMN)


def track_trending_posts(
    votes: DataFrame, warehouse: Warehouse, table: str = "trending_posts"
) -> DataFrame:
    """Track posts with at least five up votes in a seven-day window that slides daily, from the `votes` stream.

    Windows start at midnight, and those affected by a micro-batch are recomputed. Votes are pre-aggregated by day, so
    only the daily counts are exploded into the seven windows that contain each day.
    """
    state_table = f"{table}_votes"
    overlap_days = TREND_DAYS - 1

    def process_batch(batch_df: DataFrame) -> None:
        if affected_days := append_new_events(warehouse, state_table, batch_df):
            trending_windows = (
                warehouse.read(state_table)
                .filter(affected_days.widened(overlap_days, overlap_days).holds("day"))
                .groupBy("post_id", "day")
                .agg(expr("count_if(is_up) AS up"), expr("count_if(NOT is_up) AS down"))
                # A post has at most one row per day. Repartition by post now to avoid shuffling the 7x exploded rows.
                .repartition("post_id")
                .withColumn("earlier", explode(sequence(lit(0), lit(overlap_days))))
                .groupBy("post_id", date_sub("day", "earlier").alias("period_start"))
                .agg(F.sum("up").alias("up_votes"), F.sum("down").alias("down_votes"))
                .filter(col("up_votes") >= TREND_UP_VOTES)
            )
            replace_days(
                warehouse,
                table,
                trending_windows,
                "period_start",
                affected_days.widened(before=overlap_days),
            )

    columns = "post_id bigint, period_start date, up_votes bigint, down_votes bigint"
    warehouse.create_if_missing(table, f"{columns}, {MONTH_COLUMN} int")
    up_down_votes = votes.filter(
        f"post_id IS NOT NULL AND vote_type_id IN ({UP_VOTE}, {DOWN_VOTE})"
    )
    process_available(
        _dated_events(up_down_votes, "post_id", f"vote_type_id = {UP_VOTE} AS is_up"),
        warehouse,
        table,
        process_batch,
    )
    return warehouse.read(table).drop(MONTH_COLUMN)


def track_fast_answers(
    posts: DataFrame, warehouse: Warehouse, table: str = "fast_answers"
) -> DataFrame:
    """Append answers from the `posts` stream that were posted within 24 hours after their question.

    Questions and answers can arrive out of order, so both are kept in the state table. Any new pair has one post in
    the micro-batch and the other within one day of it.
    """
    state_table = f"{table}_posts"

    def process_batch(batch_df: DataFrame) -> None:
        if affected_days := append_new_events(warehouse, state_table, batch_df):
            candidate_days = affected_days.widened(1, 1)
            candidate_posts = warehouse.read(state_table).filter(
                candidate_days.holds("day")
            )
            questions_df = candidate_posts.filter("question_id IS NULL").selectExpr(
                "id AS question_id",
                "creation_date AS asked_at",
                "owner_user_id AS asker_id",
            )
            answers_df = candidate_posts.filter("question_id IS NOT NULL").selectExpr(
                "id AS answer_id",
                "question_id",
                "creation_date AS answered_at",
                "owner_user_id AS answerer_id",
            )
            fast_answers = (
                skew_join(answers_df, questions_df, "question_id")
                .filter("answered_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOURS")
                .select(
                    "answer_id",
                    "question_id",
                    "asked_at",
                    "answered_at",
                    is_own_answer().alias("self_answer"),
                )
            )
            scan_filter = candidate_days.holds("CAST(answered_at AS date)")
            warehouse.append_new(
                table, with_month(fast_answers, "answered_at"), "answer_id", scan_filter
            )

    columns = "answer_id bigint, question_id bigint, asked_at timestamp_ntz, answered_at timestamp_ntz"
    warehouse.create_if_missing(
        table, f"{columns}, self_answer boolean, {MONTH_COLUMN} int"
    )
    posts_with_question_id = posts.withColumn(
        "question_id", when(is_answer(), parse_integer("parent_id"))
    )
    questions_and_answers = posts_with_question_id.filter(
        is_question() | isnotnull("question_id")
    )
    process_available(
        _dated_events(
            questions_and_answers, "question_id", "creation_date", "owner_user_id"
        ),
        warehouse,
        table,
        process_batch,
    )
    return warehouse.read(table).drop(MONTH_COLUMN)


def _dated_events(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter("creation_date IS NOT NULL").selectExpr(
        "id", "CAST(creation_date AS date) AS day", *columns
    )
