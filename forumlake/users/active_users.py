"""Active user counts over time: exact rolling windows and low-cost estimates for monitoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    least,
    lit,
    months_between,
    sequence,
    try_divide,
)

from forumlake.functions.sketches import distinct_sketch
from forumlake.functions.times import month_start
from forumlake.sources.scratch import materialize

WINDOW_DAYS = (1, 7, 30)


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, first-time users and stickiness for every calendar day.

    A user is counted once per window, on their earliest active day in it, which depends only on the gap since their
    previous active day. Users can therefore be pre-aggregated by day and gap, so only this small aggregate, rather
    than the raw activity, is exploded across the 30-day window.
    """
    max_window_days = max(WINDOW_DAYS)
    active_days = activity.selectExpr(
        "user_id", "CAST(activity_at AS date) AS day"
    ).distinct()
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    gap_counts = materialize(
        active_days.withColumn("gap", gap_days)
        .groupBy(
            "day",
            isnull("gap").alias("is_first"),
            least("gap", lit(max_window_days)).alias("gap"),
        )
        .agg(count("*").alias("users")),
        "active_days",
    )

    def sum_users_where(condition: str) -> Column:
        return expr(f"sum(users) FILTER (WHERE {condition})")

    rolling_counts = (
        gap_counts.withColumn(
            "later", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("day", "later").alias("activity_date"))
        .agg(
            *(
                sum_users_where(f"later < {n} AND later + gap >= {n}").alias(
                    f"active_{n}d"
                )
                for n in WINDOW_DAYS
            ),
            sum_users_where("later = 0 AND is_first").alias("first_time_users"),
        )
    )
    date_spine = gap_counts.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("activity_date")
    )
    return (
        date_spine.join(rolling_counts, "activity_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("active_1d", "active_30d"))
    )


def approx_active_users(activity: DataFrame) -> DataFrame:
    """Estimate active users per month, per year and overall in a single pass by merging monthly HLL sketches."""
    monthly_sketches = activity.groupBy(month_start("activity_at").alias("month")).agg(
        count("*").alias("activity_rows"), distinct_sketch("user_id").alias("users")
    )
    period = expr("explode(array(left(month, 7), left(month, 4), 'all'))")
    return (
        monthly_sketches.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("activity_rows").alias("activity_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
    )


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Split each month's active users into new, retained and resurrected, and count churned users.

    Users active in the previous month are retained if active in this one and churned otherwise. A `quick_ratio` above
    1 means that new and resurrected users outnumber churned users. Both windows hold at most one row per calendar
    month in each partition.
    """
    gap_months = months_between(
        "month", lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    )
    # Count every active user as churned in the following month, then subtract that month's retained users.
    growth_stack_sql = """stack(2,
        month, active, new, retained, -retained,
        add_months(month, 1), 0L, 0L, 0L, active
    ) AS (activity_month, active_users, new_users, retained_users, churned_users)"""
    return (
        activity.select("user_id", month_start("activity_at").alias("month"))
        .distinct()
        .withColumn("away", gap_months)
        .groupBy("month")
        .agg(
            expr("count(*) active"),
            expr("count_if(away IS NULL) new"),
            expr("count_if(away = 1) retained"),
        )
        .selectExpr("*", "max(month) OVER () AS last_month")
        .selectExpr("last_month", growth_stack_sql)
        .filter("activity_month <= last_month")
        .groupBy("activity_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "active_users",
                    "new_users",
                    "retained_users",
                    "churned_users",
                )
            )
        )
        .withColumn(
            "resurrected_users", expr("active_users - new_users - retained_users")
        )
        .withColumn(
            "quick_ratio",
            expr("try_divide(new_users + resurrected_users, churned_users)"),
        )
    )
