"""Analyse the randomised onboarding experiment, in which treated new users were recommended a first post type."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, explode, expr

from forumlake.functions.times import moment
from forumlake.operators.ranking import first_per_group
from forumlake.users.activity import FIRST_WEEK_DAYS, build_user_lifecycles

# Metric name -> (success flag column, target as a percentage of the control rate).
METRICS = {"activation": ("activated", 120), "retention": ("retained", 115)}
_Z_95 = 1.96


def summarize_experiment(
    users: DataFrame,
    activity: DataFrame,
    exposures: DataFrame,
    signed_up_before: datetime,
) -> DataFrame:
    """Compute first-week activation and 30-day retention for control, pooled treatment and each treatment arm.

    Users are assigned to the arm of their first exposure, provided it fell in their first week, whether or not they
    acted on it (intention to treat). The rate ratios against control therefore estimate the recommendation's effect.
    They have 95% confidence intervals computed on the log scale, and are null for control and when either group has
    no successes.
    """
    exposure_events = exposures.select(
        "user_id", "shown_at", "exposure_id", "is_control", "post_type"
    )
    assigned_users = (
        build_user_lifecycles(
            users.filter(col("creation_date") < moment(signed_up_before)), activity
        )
        .withColumn("activated", col("days_to_activity") <= FIRST_WEEK_DAYS)
        .join(
            first_per_group(exposure_events, ["user_id"], ["shown_at", "exposure_id"]),
            "user_id",
        )
        .filter(datediff("shown_at", "signup_date").between(0, FIRST_WEEK_DAYS))
    )
    group_keys_expr = (
        "if(is_control OR post_type IS NULL, array(NULL), array(NULL, post_type))"
    )
    stack_args = ", ".join(
        f"'{metric}', {flag}, {target}" for metric, (flag, target) in METRICS.items()
    )
    counts = (
        assigned_users.withColumn("post_type", explode(expr(group_keys_expr)))
        .groupBy("is_control", "post_type")
        .agg(
            count("*").alias("users"),
            *(count_if(flag).alias(flag) for flag, _ in METRICS.values()),
        )
        .selectExpr(
            "*", f"stack({len(METRICS)}, {stack_args}) AS (metric, successes, target)"
        )
    )

    def build_control_expr(column: str) -> str:
        control_value = f"max(if(is_control AND successes > 0, {column}, NULL)) OVER (PARTITION BY metric)"
        return f"if(NOT is_control AND successes > 0, {control_value}, NULL)"

    ci_factor = f"exp({_Z_95}D * sqrt(try_divide(1, successes) - 1 / users + (1 / s0 - 1 / n0)))"
    return counts.selectExpr(
        "*",
        f"{build_control_expr('users')} AS n0",
        f"{build_control_expr('successes')} AS s0",
    ).selectExpr(
        "metric",
        "is_control",
        "post_type",
        "users",
        "successes",
        "successes / users AS rate",
        "rate / (s0 / n0) AS rate_ratio",
        f"rate_ratio / {ci_factor} AS ratio_low",
        f"rate_ratio * {ci_factor} AS ratio_high",
        "100 * CAST(successes AS decimal(15, 0)) * n0 >= target * CAST(s0 AS decimal(15, 0)) * users AS target_met",
    )
