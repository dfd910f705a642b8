"""Engagement metrics per tag. `scored` is the output of `score_questions`.

Every report aggregates right after exploding the tags, so partial aggregation reduces a hot tag to one row per task
before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    log1p,
    months_between,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forumlake.engagement.velocity import mean_velocity, total_cents
from forumlake.functions.numbers import fraction_sort_key, quotient
from forumlake.functions.posts import is_question, tag_list
from forumlake.functions.times import month_start
from forumlake.operators.ranking import rank_descending
from forumlake.sources.scratch import materialize

HIGH_ENGAGEMENT_LIFT = 3
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per tag, adding a `tag` column."""
    return posts.withColumn("tag", explode(tag_list()))


def explode_tags_with_overall(posts: DataFrame) -> DataFrame:
    """Like `explode_tags`, but add a null-tag row per post so that the same pass also yields overall totals."""
    return posts.withColumn(
        "tag", explode_outer(array_append(tag_list(), lit(None).cast("string")))
    )


def tag_engagement(scored: DataFrame) -> DataFrame:
    """Compute each tag's question count and its mean score, answer count and velocity.

    Tags are ranked by exact mean velocity, and ties share a rank.
    """
    tag_stats = (
        explode_tags(scored)
        .groupBy("tag")
        .agg(
            count("*").alias("questions"),
            avg("score").alias("avg_score"),
            avg("answer_count").alias("avg_answer_count"),
            total_cents(),
        )
        .withColumn("avg_velocity", mean_velocity())
    )
    bucket = floor(log1p(quotient("total_cents", col("questions"))) * 16)
    exact_mean = fraction_sort_key("total_cents", "questions")
    return rank_descending(
        materialize(tag_stats, "tag_totals"), exact_mean, bucket, "velocity_rank"
    ).drop("total_cents")


def tag_lift(scored: DataFrame) -> DataFrame:
    """Compute the ratio of each tag's mean velocity to the overall mean, flagging 3x or more as high engagement."""
    totals = (
        explode_tags_with_overall(scored)
        .groupBy("tag")
        .agg(count("*").alias("questions"), total_cents())
    )
    totals = materialize(
        totals.withColumn("avg_velocity", mean_velocity()), "tag_totals"
    )
    overall = (
        totals.filter("tag IS NULL")
        .select(struct("questions", "total_cents", "avg_velocity"))
        .scalar()
    )
    is_high_engagement = f"total_cents * overall.questions >= {HIGH_ENGAGEMENT_LIFT} * overall.total_cents * questions"
    return (
        totals.filter("tag IS NOT NULL")
        .withColumn("overall", overall)
        .selectExpr(
            "tag",
            "questions",
            "avg_velocity",
            "overall.avg_velocity AS overall_avg_velocity",
            "try_divide(avg_velocity, overall.avg_velocity) AS lift",
            f"if(overall.total_cents > 0, {is_high_engagement}, NULL) AS high_engagement",
        )
    )


def velocity_by_tag_count(scored: DataFrame) -> DataFrame:
    """Compute mean velocity per tag-count bucket (0, 1, 2, 3-5, 6+) and its ratio to the single-tag mean."""
    tag_count = zeroifnull(array_size(tag_list()))
    bucket = (
        when(tag_count <= 2, tag_count.cast("string"))
        .when(tag_count <= 5, "3-5")
        .otherwise("6+")
    )
    single_tag_velocity = expr("max(if(tag_band = '1', avg_velocity, NULL)) OVER ()")
    return (
        scored.groupBy(bucket.alias("tag_band"))
        .agg(count("*").alias("questions"), total_cents())
        .select("tag_band", "questions", mean_velocity().alias("avg_velocity"))
        .withColumn(
            "ratio_to_single_tag", try_divide("avg_velocity", single_tag_velocity)
        )
    )


def approx_velocity_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate median, p90 and p99 velocity per tag. Unlike the mean, these are robust to viral outliers."""
    estimates = percentile_approx(
        "velocity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        explode_tags(scored)
        .groupBy("tag")
        .agg(
            count("*").alias("questions"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def tag_monthly_trend(posts: DataFrame) -> DataFrame:
    """Compute each tag's monthly question count, share, growth and rolling three-month sum.

    Missing months between a tag's first and last question are zero-filled.
    """
    questions = posts.filter(is_question() & isnotnull("creation_date")).withColumn(
        "month", month_start("creation_date")
    )
    counts = materialize(
        explode_tags_with_overall(questions).groupBy("tag", "month").count(),
        "tag_months",
    )
    monthly_totals = counts.filter("tag IS NULL").selectExpr(
        "month AS posted_month", "count AS all_questions"
    )
    tag_window = Window.partitionBy("tag")
    months_to_next = months_between(
        lead("month").over(tag_window.orderBy("month")), "month"
    ).cast("int")
    month_window = tag_window.orderBy("posted_month")
    previous_count = lag("questions").over(month_window)
    return (
        counts.filter("tag IS NOT NULL")
        .withColumn("span", coalesce(months_to_next, lit(1)))
        .withColumn("later", expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            "tag",
            "add_months(month, later) AS posted_month",
            "if(later = 0, count, 0) AS questions",
        )
        .withColumns(
            {
                "growth": try_divide(col("questions") - previous_count, previous_count),
                "questions_3m": F.sum("questions").over(
                    month_window.rowsBetween(-2, 0)
                ),
            }
        )
        # Safe to broadcast: one row per calendar month, regardless of post volume.
        .join(broadcast(monthly_totals), "posted_month", "left")
        .withColumn("month_share", expr("coalesce(questions / all_questions, 0)"))
        .select(
            "tag", "posted_month", "questions", "month_share", "growth", "questions_3m"
        )
    )
