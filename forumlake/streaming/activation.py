"""Activation rates updated incrementally from the activity stream."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, zeroifnull

from forumlake.operators.unions import union_all
from forumlake.sources.scratch import ScratchSpace
from forumlake.sources.warehouse import MONTH_COLUMN, Warehouse, with_month
from forumlake.streaming.micro_batches import (
    process_available,
    month_partition_value,
    add_days_clamped,
)
from forumlake.users.activation import with_activation_pct
from forumlake.users.activity import FIRST_WEEK_DAYS, signups


def track_activation(
    users: DataFrame,
    activity: DataFrame,
    warehouse: Warehouse,
    table: str = "live_activation_rate",
    window_days: int = FIRST_WEEK_DAYS,
) -> DataFrame:
    """Update each cohort's activation rate from the `activity` stream and return the table.

    Activation is irreversible, so the only state is the set of activated users. An event cannot activate a user who
    signed up more than `window_days` earlier, so a micro-batch reads and recomputes only the cohorts from that cutoff
    onwards. `users` is read once and reused across micro-batches.
    """
    state_table = f"{table}_users"
    scratch = ScratchSpace(warehouse.spark, "activation")

    @cache
    def load_cohort_data() -> tuple[DataFrame, DataFrame]:
        """Return the sign-ups and the cohort sizes. Sign-ups are sorted so that date filters can skip row groups."""
        signups_df = scratch.save(signups(users).sortWithinPartitions("cohort_month"))
        return signups_df, scratch.save(
            signups_df.groupBy("cohort_month").agg(count("*").alias("total_users"))
        )

    def publish_rates(first_cohort: date) -> None:
        counts = [load_cohort_data()[1]]
        activated_users = warehouse.read(state_table)
        if warehouse.exists(table):
            unchanged_cohorts = warehouse.read(table).filter(
                col("cohort_month") < first_cohort
            )
            counts.append(unchanged_cohorts.select("cohort_month", "activated_users"))
            activated_users = activated_users.filter(
                col(MONTH_COLUMN) >= month_partition_value(first_cohort)
            )
        counts.append(
            activated_users.selectExpr("cohort_month", "1L AS activated_users")
        )
        totals = (
            zeroifnull(F.sum(name)).alias(name)
            for name in ("total_users", "activated_users")
        )
        cohorts = (
            union_all(counts)
            .groupBy("cohort_month")
            .agg(*totals)
            .filter("total_users > 0")
        )
        warehouse.replace(table, with_activation_pct(cohorts))

    def process_batch(batch_df: DataFrame) -> None:
        first_activity, metrics = scratch.save_and_measure(
            batch_df.groupBy("user_id").agg(
                F.min(col("activity_at").cast("date")).alias("day")
            ),
            users=count("*"),
        )
        if metrics["users"]:
            first_cohort = add_days_clamped(
                first_activity.agg(F.min("day")).first()[0], -window_days
            ).replace(day=1)
            recent_signups = load_cohort_data()[0].filter(
                col("cohort_month") >= first_cohort
            )
            active_in_window = recent_signups.join(first_activity, "user_id").filter(
                datediff("day", "signup_date") <= window_days
            )
            activated_users = with_month(
                active_in_window.select("user_id", "cohort_month"), "cohort_month"
            )
            warehouse.append_new(
                state_table,
                activated_users,
                "user_id",
                col(MONTH_COLUMN) >= month_partition_value(first_cohort),
            )
            publish_rates(first_cohort)
            scratch.keep_only(*load_cohort_data())

    warehouse.create_if_missing(
        state_table, f"user_id bigint, cohort_month date, {MONTH_COLUMN} int"
    )
    with scratch:
        process_available(activity, warehouse, table, process_batch)
        if not warehouse.exists(table):
            publish_rates(date.min)
    return warehouse.read(table)
