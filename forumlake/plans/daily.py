"""Scheduled daily job: ingest new batches, refresh the silver, gold and chart tables, and run data quality checks."""

import json
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from forumlake.defaults import AS_OF, FIRST_YEAR, RUN_TIME
from forumlake.plans.inbox import Inbox
from forumlake.plans.journal import Journal
from forumlake.plans.releases import ReleaseManager
from forumlake.quality.keys import orphan_findings, primary_key_findings
from forumlake.quality.values import row_count_anomalies, velocity_outliers
from forumlake.session import map_concurrently
from forumlake.sources.dump import Dump
from forumlake.sources.lookups import with_post_type
from forumlake.sources.warehouse import Warehouse
from forumlake.tables import bronze, charts, gold
from forumlake.tables.job import TableJob
from forumlake.tables.versioned import VersionedTable

# Incrementally loaded tables, mapped to their source feeds.
MERGED_FEEDS = {"fact_posts": "post_changes", "dim_users": "user_changes"}
APPENDED_FEEDS = {"comments": "daily_comments", "votes": "daily_votes"}
DERIVED_LAYERS = ("gold", "chart", "quality")
PREVIOUS_ACTIVATION_TABLE = "activation_rate_previous"


def apply_each_batch(table: VersionedTable, dump: Dump, feed: str) -> list[date]:
    """Merge and checkpoint one daily batch at a time, so an interrupted run resumes at the first unapplied batch."""
    inbox = Inbox(dump, feed, table.warehouse, table.base_name)
    if (changes := inbox.pending_rows()) is None:
        return []
    batch_dates = inbox.open_batches(changes)
    table.quarantine(changes)
    table.merge_by_batch(
        changes, batch_dates, lambda batch: inbox.record([batch], is_complete=False)
    )
    inbox.record()
    return batch_dates


def apply_batches_together(table: VersionedTable, dump: Dump, feed: str) -> list[date]:
    """Merge and checkpoint all pending batches in a single write, with the same result as `apply_each_batch`."""
    inbox = Inbox(dump, feed, table.warehouse, table.base_name)
    return _merge_pending_changes(table, inbox, inbox.pending_rows())


def daily_refresh(
    warehouse: Warehouse,
    dump: Dump,
    chart_year: int = FIRST_YEAR,
    layers: Collection[str] = DERIVED_LAYERS,
    dump_as_of: datetime = AS_OF,
) -> list[date]:
    """Ingest all pending files from the four feeds, rebuild `layers`, and return the merged batch dates.

    Nothing is loaded unless all pending files have their declared columns. Gold is built as of 02:00 on the latest
    batch date, or as of `dump_as_of` if no batch has been applied. It is fully recomputed from a few narrow columns
    rather than updated incrementally, because a changed owner or sign-up can invalidate an activation. Quality checks
    run even when no data arrived, so that outages are detected. Rerun the job to complete an interrupted run.
    """
    spark, batch_dates = warehouse.spark, set()
    journal = Journal.begin(
        warehouse,
        json.dumps({"source": dump.root, "as_of": dump_as_of.isoformat()}),
        "daily",
    )
    with journal.building("deliveries"):
        inboxes = {
            table: Inbox(dump, feed, warehouse, table)
            for table, feed in APPENDED_FEEDS.items()
        }
        for table, feed in MERGED_FEEDS.items():
            inboxes[table] = Inbox(
                dump, feed, warehouse, VersionedTable(warehouse, table).base_name
            )
        pending = dict(
            zip(
                inboxes,
                map_concurrently(spark, Inbox.pending_rows, inboxes.values()),
                strict=True,
            )
        )

    def ingest_table(table: str) -> None:
        inbox, pending_df = inboxes[table], pending[table]
        with journal.building(table):
            if table in APPENDED_FEEDS:
                inbox.append_once(
                    None if pending_df is None else bronze.conform(table, pending_df)
                )
                return
            if table == "fact_posts" and pending_df is not None:
                pending_df = with_post_type(pending_df, warehouse.read("post_type"))
            batch_dates.update(
                _merge_pending_changes(
                    VersionedTable(warehouse, table), inbox, pending_df
                )
            )

    map_concurrently(spark, ingest_table, inboxes)
    _snapshot_previous_activation(
        warehouse,
        deliveries=sum(len(inbox.applied_files()) for inbox in inboxes.values()),
    )
    latest_batch = max(
        (batch for inbox in inboxes.values() for batch in inbox.applied_batches()),
        default=None,
    )
    as_of = datetime.combine(latest_batch, RUN_TIME) if latest_batch else dump_as_of

    def rebuild_table(job: TableJob) -> None:
        with journal.building(job.name):
            if job.layer == "gold":
                ReleaseManager(warehouse, job.name).publish(
                    job.transform(**job.read(warehouse)), as_of
                )
            else:
                job.run(warehouse)

    for stage in _build_stages(as_of, chart_year):
        map_concurrently(
            spark, rebuild_table, [job for job in stage if job.layer in layers]
        )
    return sorted(batch_dates)


def compare_with_previous_activation(warehouse: Warehouse) -> DataFrame:
    """Return `activation_rate` with each cohort's counts from before the last daily refresh (0 for new cohorts)."""
    previous = warehouse.read(
        PREVIOUS_ACTIVATION_TABLE
        if warehouse.exists(PREVIOUS_ACTIVATION_TABLE)
        else "activation_rate"
    )
    previous_counts = previous.selectExpr(
        "cohort_month AS month_before",
        "total_users AS users_before",
        "activated_users AS activated_before",
    )
    comparison = warehouse.read("activation_rate").join(
        previous_counts, expr("cohort_month <=> month_before"), "left"
    )
    return comparison.drop("month_before").fillna(
        0, ["users_before", "activated_before"]
    )


def _merge_pending_changes(
    table: VersionedTable, inbox: Inbox, changes: DataFrame | None
) -> list[date]:
    if changes is None:
        return []
    steps = [inbox.open_batches, table.quarantine, table.merge]
    batch_dates, _, _ = map_concurrently(
        table.warehouse.spark, lambda step: step(changes), steps
    )
    inbox.record(batch_dates)
    return batch_dates


def _build_stages(as_of: datetime, chart_year: int) -> list[list[TableJob]]:
    def build_quality_job(name: str, check) -> TableJob:
        def transform(
            fact_posts: DataFrame, dim_users: DataFrame, **event_tables: DataFrame
        ) -> DataFrame:
            return check({"posts": fact_posts, "users": dim_users} | event_tables)

        return TableJob(name, "quality", (*MERGED_FEEDS, *APPENDED_FEEDS), transform)

    return [
        [
            gold.activation_rate_job(),
            gold.engagement_velocity_job(as_of=as_of),
            build_quality_job("dq_null_keys", primary_key_findings),
            build_quality_job("dq_orphans", orphan_findings),
        ],
        [
            charts.cohort_chart_job(chart_year),
            charts.tag_bubble_job(),
            TableJob(
                "dq_velocity_outliers",
                "quality",
                ("engagement_velocity",),
                velocity_outliers,
            ),
            build_quality_job("dq_rowcount_anomaly", row_count_anomalies),
        ],
    ]


def _snapshot_previous_activation(warehouse: Warehouse, deliveries: int) -> None:
    """Snapshot `activation_rate` once per `deliveries` count, since a rerun may find the table already rebuilt."""
    if not warehouse.exists("activation_rate"):
        return
    if warehouse.exists(PREVIOUS_ACTIVATION_TABLE):
        if (
            not warehouse.read(PREVIOUS_ACTIVATION_TABLE)
            .filter(col("deliveries") == deliveries)
            .isEmpty()
        ):
            return
    current = warehouse.read("activation_rate")
    warehouse.replace(
        PREVIOUS_ACTIVATION_TABLE, current.withColumn("deliveries", lit(deliveries))
    )
