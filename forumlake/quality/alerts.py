"""Data quality alerts for the scheduler: findings for each daily batch and a summary of stored check results."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    zeroifnull,
)

from forumlake.defaults import RUN_TIME
from forumlake.engagement.velocity import WEIGHTS, score_questions
from forumlake.operators.ranking import first_per_group
from forumlake.operators.unions import union_all
from forumlake.quality.values import (
    OUTLIER_STDDEVS,
    HISTORY_DAYS,
    MIN_HISTORY_DAYS,
    Moments,
)
from forumlake.sources.literals import literal_table
from forumlake.sources.scratch import ScratchSpace
from forumlake.sources.warehouse import Warehouse

ALERTS_TABLE = "daily_quality_alerts"

_FINDING_SCHEMA = "batch_date date, check_name string, observed bigint, alert boolean"
_VOLUME_CHECKS = ("user_rows", "post_rows")


def run_batch_checks(
    warehouse: Warehouse,
    users: DataFrame,
    posts: DataFrame,
    user_changes: DataFrame,
    post_changes: DataFrame,
) -> DataFrame:
    """Run six checks per batch date on its rows and the resulting table state; store and return all findings.

    Checks start at the earliest date that has no findings or has gained rows since it was checked. Posts are scanned
    once regardless of the number of dates. The checks are idempotent and never drop rows.
    """
    warehouse.create_if_missing(ALERTS_TABLE, _FINDING_SCHEMA)
    existing_df = warehouse.read(ALERTS_TABLE)
    # Safe to collect: both DataFrames have at most a few rows per calendar day.
    feed_findings = set(_feed_findings(user_changes, post_changes).collect())
    if new_findings := feed_findings - set(existing_df.collect()):
        start_date = min(finding.batch_date for finding in new_findings)
        findings = [
            finding for finding in feed_findings if finding.batch_date >= start_date
        ]
        batch_dates = sorted({finding.batch_date for finding in findings})
        with ScratchSpace(warehouse.spark, "post_versions") as scratch:
            versions = scratch.save(_post_versions(posts, post_changes))
            counts_by_check = {
                "orphan_posts": _count_orphans_by_day(
                    versions, users, user_changes, batch_dates
                )
            }
            counts_by_check["velocity_outliers"] = _count_outliers_by_day(
                versions, batch_dates
            )
        for check_name, daily_counts in counts_by_check.items():
            findings += [
                (
                    day,
                    check_name,
                    daily_counts.get(day, 0),
                    daily_counts.get(day, 0) > 0,
                )
                for day in batch_dates
            ]
        updates_df = literal_table(warehouse.spark, findings, _FINDING_SCHEMA)
        warehouse.replace(
            ALERTS_TABLE,
            existing_df.filter(col("batch_date") < start_date)
            .union(updates_df)
            .coalesce(1),
        )
    return warehouse.read(ALERTS_TABLE)


def run_status(findings: DataFrame) -> DataFrame:
    """Return each batch date's `status` ('alert' or 'ok') and the names of the checks that raised `alerts`."""
    alerts = expr("sort_array(collect_list(if(alert, check_name, NULL))) AS alerts")
    batch_alerts = findings.groupBy("batch_date").agg(alerts)
    return batch_alerts.selectExpr(
        "batch_date", "if(size(alerts) > 0, 'alert', 'ok') AS status", "alerts"
    )


def summarize_stored_findings(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Summarize the check results stored by a refresh or daily run as (check_name, subject, observed, alert).

    Dumps always contain some duplicates, orphans and outliers, so these are only counted. Alerts are raised for missing
    columns and for sources whose last full day before `as_of` has an anomalous row count or no rows (an outage).
    """
    is_last_day = f"row_date = DATE '{as_of.date() - timedelta(days=1)}'"
    summary_specs = [
        (
            "dq_schema",
            "missing_columns",
            "table_name",
            "count_if(status = 'missing')",
            True,
        ),
        (
            "dq_schema",
            "changed_columns",
            "table_name",
            "count_if(status IN ('mismatch', 'unexpected'))",
            False,
        ),
        (
            "dq_null_keys",
            "bad_keys",
            "table_name",
            "sum(null_ids + duplicate_ids)",
            False,
        ),
        ("dq_orphans", "orphans", "child_table", "sum(orphan_rows)", False),
        (
            "dq_velocity_outliers",
            "velocity_outliers",
            "'engagement_velocity'",
            "count(*)",
            False,
        ),
        (
            "dq_rowcount_anomaly",
            "odd_row_count",
            "table_name",
            f"count_if({is_last_day} AND is_anomaly)",
            True,
        ),
        (
            "dq_rowcount_anomaly",
            "outage",
            "table_name",
            f"1 - count_if({is_last_day})",
            True,
        ),
    ]
    summaries = (
        warehouse.read(table)
        .groupBy(expr(f"{subject_expr} AS subject"))
        .agg(expr(f"{observed_expr} AS observed"))
        .selectExpr(
            f"'{check_name}' AS check_name",
            "subject",
            "observed",
            f"{is_alert} AS alert",
        )
        for table, check_name, subject_expr, observed_expr, is_alert in summary_specs
        if warehouse.exists(table)
    )
    empty_df = literal_table(
        warehouse.spark,
        [],
        "check_name string, subject string, observed bigint, alert boolean",
    )
    return union_all([empty_df, *summaries]).filter("observed > 0")


def _feed_findings(user_changes: DataFrame, post_changes: DataFrame) -> DataFrame:
    """Run the checks that need only the feeds. Volume checks compare squared integers to avoid rounding errors."""
    feed_rows = union_all(
        changes.selectExpr("batch_date", "id", f"'{name}' AS feed")
        for name, changes in zip(
            _VOLUME_CHECKS, (user_changes, post_changes), strict=True
        )
    )
    volumes = (count_if(col("feed") == name).alias(name) for name in _VOLUME_CHECKS)
    stats = feed_rows.groupBy("batch_date").agg(
        count_if(isnull("id")).alias("null_keys"), *volumes
    )

    date_window = Window.orderBy("batch_date")
    lookback = date_window.rowsBetween(-HISTORY_DAYS, -1)

    def is_anomalous(name: str) -> Column:
        count = col(name).cast("decimal(15,0)")
        n, total, sum_squares = (
            agg.over(lookback)
            for agg in (F.count("*"), F.sum(count), F.sum(count * count))
        )
        is_outlier = (n * count - total) * (
            n * count - total
        ) > OUTLIER_STDDEVS**2 * (n * sum_squares - total * total)
        return (count == 0) | ((n >= MIN_HISTORY_DAYS) & is_outlier)

    missed_days = zeroifnull(
        datediff("batch_date", lag("batch_date").over(date_window)) - 1
    ).cast("bigint")
    flagged = stats.withColumns(
        {"missed_days": missed_days}
        | {f"odd_{name}": is_anomalous(name) for name in _VOLUME_CHECKS}
    )
    checks = [f"'{name}', {name}, {name} > 0" for name in ("null_keys", "missed_days")]
    checks += [f"'{name}', {name}, odd_{name}" for name in _VOLUME_CHECKS]
    unpivot_expr = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (check_name, observed, alert)"
    )
    return flagged.selectExpr("batch_date", unpivot_expr)


def _post_versions(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each post version with its validity interval [`since`, `until`) in batch dates; null means unbounded."""
    columns = ["id", "owner_user_id", "post_type_id", "creation_date", *WEIGHTS]
    version_expr = "struct(changed_at, change_id) AS version"
    valid_changes = changes.filter("id IS NOT NULL").selectExpr(
        *columns, "batch_date AS since", version_expr
    )
    post_window = Window.partitionBy("id").orderBy("since")
    effective_changes = (
        first_per_group(valid_changes, ["id", "since"], [desc("version")])
        .withColumn("is_newest", col("version") == F.max("version").over(post_window))
        .filter("is_newest")
        .select(*columns, "since", lead("since").over(post_window).alias("until"))
    )
    first_changes = valid_changes.groupBy("id").agg(F.min("since").alias("until"))
    return union_all(
        [posts.select(columns).join(first_changes, "id", "left"), effective_changes]
    )


def _expand_to_daily_snapshots(
    versions: DataFrame, batch_dates: Sequence[date]
) -> DataFrame:
    """Explode each version into one row per date in `batch_dates` on which it was in effect."""
    is_effective = (
        "(since <= batch_date) IS NOT FALSE AND (batch_date < until) IS NOT FALSE"
    )
    return versions.withColumn("batch_date", explode(lit(list(batch_dates)))).filter(
        is_effective
    )


def _count_orphans_by_day(
    versions: DataFrame,
    users: DataFrame,
    user_changes: DataFrame,
    batch_dates: Sequence[date],
) -> dict[date, int]:
    """Count orphan posts per batch date. Users are never deleted, so a post is orphaned until its owner arrives."""
    user_dates = users.select("id", lit(batch_dates[0])).union(
        user_changes.select("id", "batch_date")
    )
    first_seen = (
        user_dates.toDF("owner_user_id", "day")
        .groupBy("owner_user_id")
        .agg(F.min("day").alias("known_since"))
    )
    counts_by_owner = (
        versions.filter("owner_user_id IS NOT NULL")
        .groupBy("owner_user_id", "since", "until")
        .count()
    )
    snapshots = _expand_to_daily_snapshots(
        counts_by_owner.join(first_seen, "owner_user_id", "left"), batch_dates
    )
    return dict(
        snapshots.filter("(known_since > batch_date) IS NOT FALSE")
        .groupBy("batch_date")
        .sum("count")
        .collect()
    )


def _count_outliers_by_day(
    versions: DataFrame, batch_dates: Sequence[date]
) -> dict[date, int]:
    run_at = expr(
        f"CAST(batch_date AS timestamp_ntz) + INTERVAL '{RUN_TIME}' HOUR TO SECOND"
    )
    scored = score_questions(_expand_to_daily_snapshots(versions, batch_dates), run_at)
    daily_moments = (
        scored.groupBy("batch_date")
        .agg(*Moments.aggregates("velocity_cents"))
        .collect()
    )
    thresholds = [
        (day, Moments.of(values).highest_usual) for day, *values in daily_moments
    ]
    thresholds = broadcast(
        literal_table(
            versions.sparkSession, thresholds, "batch_date date, highest_usual bigint"
        )
    )
    outliers = scored.join(thresholds, "batch_date").filter(
        "velocity_cents > highest_usual"
    )
    return dict(outliers.groupBy("batch_date").count().collect())
