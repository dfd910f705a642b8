"""Entry points for running data quality checks on the dump at `source`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.defaults import AS_OF
from forumlake.engagement.velocity import engagement_velocity
from forumlake.quality import alerts, keys, schema, values
from forumlake.sources.dump import Dump
from forumlake.sources.warehouse import Warehouse


def dq_schema(spark: SparkSession, source: str) -> DataFrame:
    """Compare each source's files with the expected schema."""
    return schema.check_schemas(Dump(spark, source))


def dq_null_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in every source."""
    return keys.primary_key_findings(Dump(spark, source).raw_tables())


def dq_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Count rows that reference a missing user or post."""
    return keys.orphan_findings(Dump(spark, source).raw_tables())


def dq_velocity_outliers(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return questions whose velocity is more than three standard deviations above the mean."""
    return values.velocity_outliers(
        engagement_velocity(Dump(spark, source).read("posts"), as_of)
    )


def dq_rowcount_anomaly(spark: SparkSession, source: str) -> DataFrame:
    """Return daily row counts for the main sources, flagging anomalies relative to the preceding week."""
    return values.row_count_anomalies(
        Dump(spark, source).read_named("posts", "users", "comments", "votes")
    )


def dq_counter_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find posts whose denormalized counters, used to compute velocity, do not match the detail rows."""
    return values.find_counter_drift(
        *Dump(spark, source).read_many("posts", "comments", "votes")
    )


def dq_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile null and empty values in every column of every source."""
    return values.profile_columns(Dump(spark, source).raw_tables())


def dq_time_order(spark: SparkSession, source: str) -> DataFrame:
    """Check for rows that predate the creation of the user or post they reference."""
    return values.check_time_order(
        *Dump(spark, source).read_many("users", "posts", "comments", "votes")
    )


def daily_quality_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Report null keys, orphans, outliers, row counts and missed days for each daily batch, with alert flags."""
    tables = Dump(spark, source).read_many(
        "users", "posts", "user_changes", "post_changes"
    )
    return alerts.run_batch_checks(Warehouse.temporary(spark), *tables)
