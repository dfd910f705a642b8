"""Vote metrics: counts per post, score over time and the most voted posts of each month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    unix_date,
    when,
)

from forumlake.functions.times import month_start
from forumlake.sources.schemas import DOWN_VOTE, UP_VOTE

HEAVY_HITTER_SHARE = 0.002
# Inclusive lower bounds, in days, of the post age bands in the vote curve.
AGE_BANDS = (0, 1, 2, 7, 30, 90, 365)


def count_votes(votes: DataFrame, *group_columns: Column) -> DataFrame:
    """Count `up_votes` and `down_votes` by post_id and `group_columns`, after deduplicating votes."""
    up_down_votes = votes.filter(
        col("vote_type_id").isin(UP_VOTE, DOWN_VOTE) & isnotnull("post_id")
    )
    distinct_votes = up_down_votes.select(
        "id", "vote_type_id", "post_id", *group_columns
    ).distinct()
    return distinct_votes.groupBy(distinct_votes.columns[2:]).agg(
        count_if(col("vote_type_id") == UP_VOTE).alias("up_votes"),
        count_if(col("vote_type_id") == DOWN_VOTE).alias("down_votes"),
    )


def score_timeline(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each post's daily vote counts, running score, rolling 7-day score and age.

    The windows run over daily aggregates, so even a viral post has at most one row per day in its partition.
    """
    daily_counts = count_votes(
        votes.filter("creation_date IS NOT NULL"),
        expr("CAST(creation_date AS date) AS vote_date"),
    )
    post_window = Window.partitionBy("post_id").orderBy(unix_date("vote_date"))
    net_votes = expr("sum(up_votes - down_votes)")
    return daily_counts.join(
        posts.selectExpr("id AS post_id", "creation_date"), "post_id"
    ).select(
        "post_id",
        "vote_date",
        "up_votes",
        "down_votes",
        net_votes.over(post_window).alias("running_score"),
        net_votes.over(post_window.rangeBetween(-6, 0)).alias("score_7d"),
        datediff("vote_date", "creation_date").alias("age_days"),
    )


def vote_age_curve(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Count up and down votes by post age band, with the cumulative share of all votes through each band.

    The curve shows how fast engagement decays, and therefore how much velocity metrics favour recent posts. Votes
    dated before their post are counted on day 0.
    """
    age_band = greatest(
        lit(0), *(when(col("age_days") >= min_age, min_age) for min_age in AGE_BANDS)
    )
    total_votes_sql = "sum(up_votes + down_votes)"
    return (
        score_timeline(votes, posts)
        .filter("age_days IS NOT NULL")
        .groupBy(age_band.alias("from_day"))
        .agg(
            F.sum("up_votes").alias("up_votes"), F.sum("down_votes").alias("down_votes")
        )
        .withColumn(
            "cumulative_share",
            expr(
                f"{total_votes_sql} OVER (ORDER BY from_day) / {total_votes_sql} OVER ()"
            ),
        )
    )


def approx_most_voted_posts(
    votes: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find posts with at least `min_share` of a month's vote rows, using one frequent-items sketch per month.

    The sketch is sized to keep the error below a quarter of `min_share`. Filtering at three quarters of `min_share`
    therefore keeps every post that reaches it and excludes every post below half of it.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    return (
        votes.filter("post_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy(month_start("creation_date").alias("vote_month"))
        .agg(
            count("*").alias("month_votes"),
            expr(f"approx_top_k(post_id, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select("vote_month", "month_votes", inline("top"))
        .filter(col("count") >= col("month_votes") * (0.75 * min_share))
        .selectExpr(
            "vote_month", "item AS post_id", "month_votes", "count AS estimated_votes"
        )
    )
