"""Engagement breakdowns by time and location, for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hour, isnotnull, try_divide

from forumlake.engagement.tags import explode_tags_with_overall
from forumlake.engagement.velocity import mean_velocity, total_cents
from forumlake.functions.posts import is_question
from forumlake.functions.times import month_start
from forumlake.operators.skew import skew_join


def answers_by_hour(posts: DataFrame) -> DataFrame:
    """Compute mean answers per question by UTC posting hour, also as a percentage of the overall mean."""
    return (
        posts.filter(is_question() & isnotnull("creation_date"))
        .groupBy(hour("creation_date").alias("posted_hour"))
        .agg(
            count("*").alias("questions"),
            F.sum("answer_count").alias("answers"),
            count("answer_count").alias("counted"),
        )
        .withColumn("avg_answers", try_divide("answers", "counted"))
        .withColumn(
            "overall", expr("try_divide(sum(answers) OVER (), sum(counted) OVER ())")
        )
        .withColumn("pct_of_overall", expr("try_divide(100 * avg_answers, overall)"))
        .select("posted_hour", "questions", "avg_answers", "pct_of_overall")
    )


def engagement_cube(scored: DataFrame, users: DataFrame) -> DataFrame:
    """Cube question count, points and mean velocity by tag, month and owner location. Null dimensions mark subtotals.

    A plain cube would count a question once per tag when rolling up tags, so each question gets an extra null-tag
    row instead. The other subtotals are rolled up from the finest-grain aggregates rather than from the questions.
    """
    locations = users.filter("user_location IS NOT NULL").selectExpr(
        "id AS owner_user_id", "user_location"
    )
    facts = scored.select(
        "question_id",
        "owner_user_id",
        "tags",
        "creation_date",
        "points",
        "velocity_cents",
    )
    base_aggregates = (
        explode_tags_with_overall(skew_join(facts, locations, "owner_user_id", "left"))
        .groupBy(
            "tag",
            month_start("creation_date").alias("posted_month"),
            expr("coalesce(user_location, 'unknown') AS owner_location"),
        )
        .agg(
            count("*").alias("questions"),
            F.sum("points").alias("total_points"),
            total_cents(),
        )
    )
    dimensions = ["tag", "posted_month", "owner_location"]
    return (
        base_aggregates.groupingSets(
            [dimensions, ["tag", "posted_month"], ["tag", "owner_location"], ["tag"]],
            *dimensions
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("questions", "total_points", "total_cents")
            )
        )
        .select(
            *dimensions,
            "questions",
            "total_points",
            mean_velocity().alias("avg_velocity")
        )
    )
