"""Chart data: small tables that can be plotted without further transformation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc_nulls_last, explode, expr

from forumlake.functions.numbers import exact_sum, half_up_quotient, rescale
from forumlake.functions.posts import split_tags
from forumlake.tables.job import TableJob

MAX_BUBBLES = 20


def cohort_chart_job(year: int, name: str = "cohort_chart_data") -> TableJob:
    """Create the job that selects one year's cohort sizes and activation rates for a combined bar and line chart."""

    def transform(activation_rate: DataFrame) -> DataFrame:
        cohorts = activation_rate.filter(F.year("cohort_month") == year)
        return cohorts.select("cohort_month", "total_users", "activation_rate_pct")

    return TableJob(name, "chart", ("activation_rate",), transform)


def tag_bubble_job(
    name: str = "tag_bubble_data", max_bubbles: int = MAX_BUBBLES
) -> TableJob:
    """Create the job that selects the top tags by answers per question and scales velocity to marker size (10-100)."""

    def transform(engagement_velocity: DataFrame) -> DataFrame:
        top_tags = sort_by_ranking(tag_metrics(engagement_velocity)).limit(max_bubbles)
        velocity_column = "avg_engagement_velocity_score"
        min_velocity = expr(f"min({velocity_column}) OVER ()")
        max_velocity = expr(f"max({velocity_column}) OVER ()")
        return top_tags.withColumn(
            "marker_size", rescale(velocity_column, min_velocity, max_velocity)
        )

    return TableJob(name, "chart", ("engagement_velocity",), transform)


def tag_metrics(engagement_velocity: DataFrame) -> DataFrame:
    """Compute the average answer count, score and engagement velocity per tag.

    Unlike the tag reports, this does not clean the split tags, so the empty strings produced by leading and trailing
    pipe delimiters also count as a tag.
    """
    mean_hundredths = half_up_quotient(exact_sum("cents"), count("*"))
    return (
        engagement_velocity.withColumn(
            "cents", expr("bigint(rint(engagement_velocity_score * 100))")
        )
        .withColumn("tag", explode(split_tags()))
        .groupBy("tag")
        .agg(
            avg("answer_count").alias("avg_answercount"),
            avg("score").alias("avg_score"),
            (mean_hundredths / 100).alias("avg_engagement_velocity_score"),
        )
    )


def sort_by_month(cohort_chart: DataFrame) -> DataFrame:
    """Sort the cohort chart data by month. Stored tables are unordered, so callers must sort after reading."""
    return cohort_chart.orderBy("cohort_month")


def sort_by_ranking(tags: DataFrame) -> DataFrame:
    """Sort the bubble chart data by answers per question, descending, breaking ties by tag."""
    return tags.orderBy(desc_nulls_last("avg_answercount"), "tag")
