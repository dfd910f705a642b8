"""Build individual tables from the dump at `source` and return the stored results.

Each call uses a new warehouse in the cluster's shared directory, so a table can be tested without affecting live
tables. To build into a persistent warehouse, run the jobs against it, or use `forumlake.plans.refresh`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forumlake.defaults import AS_OF, FIRST_YEAR
from forumlake.functions.posts import post_type_code
from forumlake.session import map_concurrently
from forumlake.sources.dump import Dump, binary_columns
from forumlake.sources.literals import literal_table
from forumlake.sources.schemas import DUMP_TABLES
from forumlake.sources.warehouse import Warehouse
from forumlake.tables import bronze, charts, gold, silver, tags
from forumlake.tables.standalone import build, derive_table
from forumlake.users.activity import ACTIVATION_DAYS


def bronze_load_all_years(spark: SparkSession, source: str) -> DataFrame:
    """Load all sources in full; report each table's row count, id statistics and binary columns cast to string."""
    dump = Dump(spark, source)
    warehouse = Warehouse.temporary(spark)
    bronze.load_all(dump, warehouse)
    converted = map_concurrently(
        spark,
        lambda name: (name, ",".join(binary_columns(dump.raw(name)))),
        DUMP_TABLES,
    )
    profiles = bronze.profile_tables(warehouse).drop("first_day", "last_day")
    return profiles.join(
        literal_table(spark, converted, "table_name string, converted_columns string"),
        "table_name",
    )


def bronze_load_one_year(
    spark: SparkSession, source: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Load one year of the yearly sources and the rest in full; report row counts, distinct ids and date ranges."""
    warehouse = Warehouse.temporary(spark)
    bronze.load_all(Dump(spark, source), warehouse, year)
    return bronze.profile_tables(warehouse).drop("min_id", "max_id")


def bronze_typed_setup(spark: SparkSession, source: str) -> DataFrame:
    """Create and load the bronze tables with their declared schemas, then profile each year partition."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.selected():
        bronze.load_all(Dump(spark, source), warehouse, declared_types=True)
    return bronze.profile_partitions(warehouse)


def bronze_posts(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze posts table, partitioned by year."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "posts"))


def bronze_users(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze users table, partitioned by sign-up year."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "users"))


def bronze_comments(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze comments table, partitioned by year."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "comments"))


def bronze_votes(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze votes table, partitioned by year."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "votes"))


def bronze_badges(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze badges table, partitioned by award year."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "badges"))


def bronze_postlinks(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze post links table, partitioned by year."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "postlinks"))


def bronze_posthistory(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze post history table, with nanosecond timestamps converted to strings."""
    return build(spark, source, bronze.source_job(Dump(spark, source), "posthistory"))


def post_type_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Build the post type lookup table and return it with the post count for each type."""
    lookup = build(spark, source, bronze.post_type_job(spark))
    return bronze.count_lookup_usage(
        lookup, Dump(spark, source).read("posts"), post_type_code(), "posts"
    )


def post_history_type_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Build the history type lookup table and return it with the event count for each type."""
    lookup = build(spark, source, bronze.history_type_job(spark))
    return bronze.count_lookup_usage(
        lookup,
        Dump(spark, source).read("posthistory"),
        col("post_history_type_id"),
        "events",
    )


def fact_posts(spark: SparkSession, source: str) -> DataFrame:
    """Build the silver fact table of posts, enriched with post type labels."""
    return build(spark, source, silver.fact_posts_job())


def dim_users(spark: SparkSession, source: str) -> DataFrame:
    """Build the silver users dimension."""
    return build(spark, source, silver.dim_users_job())


def post_tag_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Build the post-tag bridge table and the tags table; return the bridge rows with each tag's post count."""
    warehouse = Warehouse.temporary(spark)
    job = tags.post_tags_job()
    post_tags = job.load(warehouse, job.transform(Dump(spark, source).read("posts")))
    return tags.with_tag_sizes(post_tags, tags.tags_job().run(warehouse))


def activation_rate(
    spark: SparkSession, source: str, days: int = ACTIVATION_DAYS
) -> DataFrame:
    """Build the gold table of monthly cohorts and the share of each that activated within `days`."""
    return build(spark, source, gold.activation_rate_job(days=days))


def engagement_velocity(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the gold table that scores each question by views, answers and score per hour of age."""
    return build(spark, source, gold.engagement_velocity_job(as_of=as_of))


def revision_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Build the gold table of revisions by tag, day and editor location."""
    return build(spark, source, gold.revision_metrics_job())


def cohort_chart_data(
    spark: SparkSession, source: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Return one year's cohort sizes and activation rates, sorted by month."""
    return charts.sort_by_month(build(spark, source, charts.cohort_chart_job(year)))


def tag_bubble_data(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 20 tags by answers per question, with marker sizes, sorted by rank."""
    return charts.sort_by_ranking(build(spark, source, charts.tag_bubble_job(), as_of))


def tag_metrics(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the bubble chart averages for all tags, not just the top 20, without writing any tables."""
    return charts.tag_metrics(
        derive_table(Dump(spark, source), "engagement_velocity", as_of)
    )
