"""Answer metrics: response times, answerer rankings and audience size per tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    zeroifnull,
)

from forumlake.functions.posts import tag_list
from forumlake.functions.sketches import distinct_sketch
from forumlake.operators.pagerank import pagerank
from forumlake.operators.quantiles import exact_percentiles
from forumlake.operators.ranking import top_per_group
from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import materialize
from forumlake.threads.structure import (
    answers,
    questions,
    thread_posts,
    with_first_reply,
)

ANSWERERS_PER_TAG = 5


def answer_time_by_tag(posts: DataFrame) -> DataFrame:
    """Compute time-to-first-answer statistics per tag.

    Includes counts of questions asked, answered and answered within an hour, and the exact median and p90 wait time.
    """
    histogram = materialize(
        with_first_reply(
            questions(posts).filter("asked_at IS NOT NULL"),
            answers(posts),
            own_answers=True,
        )
        .select(
            expr("CAST(replied_at - asked_at AS bigint) AS wait"),
            explode(tag_list()).alias("tag"),
        )
        .groupBy("tag", "wait")
        .count(),
        "waits",
    )
    counts = histogram.groupBy("tag").agg(
        F.sum("count").alias("questions"),
        expr("sum(if(wait IS NOT NULL, count, 0))").alias("answered"),
        expr("sum(if(wait <= 3600, count, 0))").alias("answered_in_hour"),
    )
    percentiles = exact_percentiles(
        histogram, "tag", "wait", {"median_wait_seconds": 50, "p90_wait_seconds": 90}
    )
    return counts.join(percentiles, "tag", "left")


def top_answerers_per_tag(
    posts: DataFrame, users: DataFrame, top_n: int = ANSWERERS_PER_TAG
) -> DataFrame:
    """Return the `top_n` registered answerers per tag, ranked by total score, then answer count, then lowest id."""
    accounts = users.selectExpr("id AS user_id", "display_name")
    all_answers = answers(posts).selectExpr(
        "answer_id", "question_id", "answerer_id AS user_id", "score"
    )
    registered_user_answers = skew_join(all_answers, accounts, "user_id", "left_semi")
    totals = (
        skew_join(
            registered_user_answers,
            questions(posts),
            "question_id",
            keys_from=all_answers,
        )
        .withColumn("tag", explode(tag_list()))
        .groupBy("tag", "user_id")
        .agg(
            count("*").alias("answers"),
            F.sum(zeroifnull("score")).alias("total_score"),
            expr("count_if(answer_id = accepted_answer_id)").alias("accepted_answers"),
        )
    )
    top_answerers = top_per_group(
        totals, ["tag"], [desc("total_score"), desc("answers"), "user_id"], top_n
    )
    return top_answerers.join(accounts, "user_id").select(
        "tag",
        "list_position",
        "user_id",
        "display_name",
        "answers",
        "total_score",
        "accepted_answers",
    )


def approx_tag_audience(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each tag's question count and approximate count of distinct users who asked, answered or commented."""
    tagged_posts = materialize(
        skew_join(
            thread_posts(posts),
            questions(posts).select("question_id", "tags"),
            "question_id",
        ).selectExpr(
            "post_id",
            "tags",
            "owner_user_id AS user_id",
            "post_id = question_id AS is_question",
        ),
        "tagged_posts",
    )
    user_comments = comments.filter("user_id IS NOT NULL").select(
        "id", "post_id", "user_id"
    )
    return (
        union_all(
            [
                tagged_posts,
                skew_join(
                    user_comments, tagged_posts.select("post_id", "tags"), "post_id"
                ),
            ]
        )
        .withColumn("tag", explode(tag_list()))
        .groupBy("tag")
        .agg(
            count_if("is_question").alias("questions"),
            hll_sketch_estimate(distinct_sketch("user_id")).alias("audience"),
        )
    )


def expertise_rank(posts: DataFrame) -> DataFrame:
    """Score user expertise with PageRank on the asker-to-answerer graph, with edges weighted by answer count.

    This identifies mentors: answering users who themselves answer others counts for more than raw answer volume.
    """
    all_answers = answers(posts).select("question_id", "answer_id", "answerer_id")
    edges = (
        skew_join(all_answers, questions(posts), "question_id")
        .filter("asker_id <> answerer_id")
        .groupBy(col("asker_id").alias("source"), col("answerer_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges).selectExpr(
        "node AS user_id",
        "in_weight AS answers_given",
        "out_weight AS answers_received",
        "rank AS expertise",
    )
