"""Run and report on end-to-end loads of the dump at `source`, each in a new warehouse on shared cluster storage."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from forumlake.defaults import AS_OF, BACKFILL_YEAR, FIRST_YEAR
from forumlake.operators.unions import union_all
from forumlake.plans import backfill, changes, daily, refresh
from forumlake.plans.journal import Journal
from forumlake.session import map_concurrently
from forumlake.sources.dump import Dump
from forumlake.sources.scratch import materialize
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse
from forumlake.tables import bronze, gold, silver
from forumlake.tables.standalone import derive_table
from forumlake.tables.versioned import (
    METADATA_COLUMNS,
    TARGET_FILE_BYTES,
    VersionedTable,
)


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt when testing failure recovery."""


def full_refresh(
    spark: SparkSession, source: str, year: int = FIRST_YEAR, as_of: datetime = AS_OF
) -> DataFrame:
    """Build all 15 tables and store the quality checks; report each table's layer, row count and control total."""
    return refresh.refresh(source, Warehouse.temporary(spark), year, as_of).filter(
        "layer <> 'quality'"
    )


def full_refresh_resume(
    spark: SparkSession, source: str, stop_after: str = "dim_users"
) -> DataFrame:
    """Simulate a failure after `stop_after` is written but before it is marked finished, then resume the refresh.

    Reports the attempt that finished each table, its write count and its row count.
    """

    def inject_failure(table: str) -> None:
        if table == stop_after:
            raise _SimulatedFailure

    warehouse = Warehouse.temporary(spark)
    with suppress(_SimulatedFailure):
        refresh.refresh(
            source,
            warehouse,
            as_of=AS_OF,
            layers=("bronze", "silver", "gold"),
            after_write=inject_failure,
        )
    summary = refresh.resume_refresh(Warehouse(spark, warehouse.schema))
    return (
        Journal.latest(warehouse)
        .build_history()
        .join(summary.select("table_name", "row_count"), "table_name")
    )


def backfill_one_year(
    spark: SparkSession, source: str, year: int = BACKFILL_YEAR
) -> DataFrame:
    """Load the votes as run 1, backfill one year as run 2, and summarize the result by year."""
    dump = Dump(spark, source)
    warehouse = Warehouse.temporary(spark)
    backfill.load_with_run_id(dump, warehouse, "votes", load_run=1)
    backfill.backfill_year(dump, warehouse, "votes", year, load_run=2)
    return backfill.summarize_loads_by_year(warehouse.read("votes"))


def posts_daily_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert each daily batch in order and return the posts with their year and originating `change_id`."""
    posts = _build_merged_posts(spark, source).read()
    return posts.select(
        *posts.drop(*METADATA_COLUMNS).columns, YEAR_COLUMN, "change_id"
    )


def posts_table_compaction(
    spark: SparkSession, source: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the posts after all daily merges; report each year's row count and its file counts before and after."""
    table = _build_merged_posts(spark, source)
    stats_before = materialize(
        table.storage().selectExpr(YEAR_COLUMN, "files AS files_before"), "storage"
    )
    table.compact(target_bytes)
    row_metrics = table.read().selectExpr(
        YEAR_COLUMN,
        "1L AS row_count",
        "bigint(change_id IS NOT NULL) AS changed_rows",
        "bigint(score) AS score_total",
        "bigint(octet_length(body)) AS body_bytes",
    )
    stats_after = table.storage().selectExpr(
        YEAR_COLUMN, "stored_rows", "files AS files_after", "bytes AS bytes_after"
    )
    metric_columns = [
        *row_metrics.columns[1:],
        "stored_rows",
        "files_before",
        "files_after",
        "bytes_after",
    ]
    totals = (zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    return (
        union_all([row_metrics, stats_before, stats_after])
        .groupBy(YEAR_COLUMN)
        .agg(*totals)
        .filter("row_count > 0")
    )


def users_daily_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all batches and return the users dimension, with each row marked as unchanged, updated or inserted."""
    dump = Dump(spark, source)
    table = VersionedTable(Warehouse.temporary(spark), "dim_users")
    table.start(dump.read("users"))
    daily.apply_batches_together(table, dump, "user_changes")
    return table.read().drop("changed_at", YEAR_COLUMN)


def dim_users_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the SCD Type 2 user history with each version's validity period, so reports can use past locations."""
    history = changes.build_version_history(
        *Dump(spark, source).read_many("users", "user_changes")
    )
    return Warehouse.temporary(spark).replace("dim_users_history", history)


def daily_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the load outcome of every row in each daily posts batch. Nothing is persisted."""
    return changes.audit_change_batches(
        *Dump(spark, source).read_many("posts", "post_changes")
    )


def daily_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build silver and gold, then apply all daily batches; report each cohort's activation before and after."""
    dump = Dump(spark, source)
    warehouse = Warehouse.temporary(spark)
    base_jobs = [
        silver.fact_posts_job(),
        silver.dim_users_job(),
        bronze.source_job(dump, "comments"),
        bronze.source_job(dump, "votes"),
        bronze.post_type_job(spark),
    ]
    gold_jobs = [gold.activation_rate_job(), gold.engagement_velocity_job(as_of=AS_OF)]
    map_concurrently(
        spark, lambda job: job.load(warehouse, derive_table(dump, job.name)), base_jobs
    )
    map_concurrently(spark, lambda job: job.run(warehouse), gold_jobs)
    daily.daily_refresh(warehouse, dump, layers=["gold"])
    return daily.compare_with_previous_activation(warehouse)


def _build_merged_posts(spark: SparkSession, source: str) -> VersionedTable:
    dump = Dump(spark, source)
    table = VersionedTable(Warehouse.temporary(spark), "posts")
    table.start(dump.read("posts"))
    daily.apply_each_batch(table, dump, "post_changes")
    return table
