"""Batch audit counts and version history for a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from forumlake.operators.timelines import Timeline
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import materialize


def audit_change_batches(initial_snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each batch's rows by outcome, assigning every row to the first matching category.

    - repeated: a duplicate of a change in the same batch.
    - rejected: the id is null.
    - superseded: the same batch has a newer change for the id.
    - stale: an earlier batch has a newer change for the id.
    - updated: the id already existed.
    - inserted: the id is new.

    Changes are first aggregated to one row per id and batch, so the window holds at most one row per day for each id.
    """
    preceding_batches = (
        Window.partitionBy("id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = """CASE WHEN id IS NULL THEN NULL
                      WHEN earlier > newest THEN 'stale'
                      WHEN earlier IS NOT NULL OR existed THEN 'updated'
                      ELSE 'inserted' END"""
    return (
        changes.groupBy("id", "batch_date", "changed_at", "change_id")
        .count()
        .groupBy("id", "batch_date")
        .agg(
            F.sum("count").alias("received"),
            count("*").alias("different"),
            F.max(struct("changed_at", "change_id")).alias("newest"),
        )
        .withColumn("earlier", F.max("newest").over(preceding_batches))
        .join(initial_snapshot.selectExpr("id", "true AS existed"), "id", "left")
        .withColumn("outcome", expr(outcome))
        .groupBy("batch_date")
        .agg(
            expr("sum(received) AS received"),
            expr("sum(received - different) AS repeated"),
            expr("sum(if(id IS NULL, different, 0)) AS rejected"),
            expr("sum(if(id IS NULL, 0, different - 1)) AS superseded"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ("stale", "updated", "inserted")
            ),
        )
    )


def build_version_history(initial_snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2), with each version valid from its change until the next.

    Snapshot rows are `version` 0 with a null `valid_from`, and the current version has a null `valid_to`. Versions are
    ordered by source change time, so late-arriving changes are placed correctly in the history.
    """
    valid_changes = changes.filter("id IS NOT NULL").drop("batch_date")
    timeline = Timeline.of(valid_changes, "id", "changed_at", "change_id")
    versions = materialize(
        timeline.with_position(valid_changes.distinct(), "version"), "versions"
    )
    end_times = versions.selectExpr(
        "id", "version - 1 AS version", "changed_at AS valid_to"
    )
    return (
        union_all([initial_snapshot.selectExpr("*", "0L AS version"), versions])
        .join(end_times, ["id", "version"], "left")
        .selectExpr(
            *initial_snapshot.columns,
            "version",
            "change_id",
            "changed_at AS valid_from",
            "valid_to",
        )
    )
