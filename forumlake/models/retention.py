"""Predict from a user's first week whether they will be active after day 30."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    least,
    lit,
    when,
)

from forumlake.functions.times import moment
from forumlake.models.logistic import fit_probability
from forumlake.sources.scratch import materialize
from forumlake.users.activity import (
    ACTIVITY_KINDS,
    FIRST_WEEK_DAYS,
    RETENTION_DAYS,
    signups,
)

FEATURES = [
    "log1p(post_count)",
    "log1p(comment_count)",
    "log1p(vote_count)",
    "log1p(active_days)",
    "first_day < 0",
    "greatest(first_day, 0)",
    "greatest(last_day, 0)",
]
CALIBRATION_BANDS = 10


def first_weeks(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Build first-week features and the `retained` label (active after day 30) for each user active by day 7.

    Profile columns and stored counters are excluded: they were written later and would cause target leakage.
    """
    first_week_filter = f"FILTER (WHERE day <= {FIRST_WEEK_DAYS})"
    return (
        activity.selectExpr(
            "user_id", "CAST(activity_at AS date) AS date", "kind", "id"
        )
        .distinct()
        .groupBy("user_id", "date")
        .agg(
            *(
                expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in ACTIVITY_KINDS
            )
        )
        .join(signups(users).filter("signup_date IS NOT NULL"), "user_id")
        .withColumn("day", datediff("date", "signup_date"))
        .groupBy("user_id", "signup_date")
        .agg(
            *(
                expr(f"sum({kind}_count) {first_week_filter} AS {kind}_count")
                for kind in ACTIVITY_KINDS
            ),
            expr(f"count(*) {first_week_filter} AS active_days"),
            expr("min(day) AS first_day"),
            expr(f"max(day) {first_week_filter} AS last_day"),
            expr(f"max(day) > {RETENTION_DAYS} AS retained"),
        )
        .filter("active_days > 0")
    )


def predict_retention(
    users: DataFrame, activity: DataFrame, test_from: datetime, recent_from: datetime
) -> DataFrame:
    """Return the label and predicted retention probability for each user active in their first week.

    The model is fitted on 'train' users, who signed up before `test_from`. 'test' users are held out for evaluation.
    'recent' users, who signed up on or after `recent_from`, are too new for their outcome to be known.
    """
    signup = col("signup_date")
    split = (
        when(signup < moment(test_from), "train")
        .when(signup < moment(recent_from), "test")
        .otherwise("recent")
    )
    features = materialize(
        first_weeks(users, activity).withColumn("data_split", split), "first_weeks"
    )
    probability = fit_probability(
        features.filter("data_split = 'train'"), FEATURES, "retained"
    )
    return features.select(
        "user_id",
        "data_split",
        col("retained").cast("int"),
        probability.alias("probability"),
    )


def calibration(predictions: DataFrame, num_bins: int = CALIBRATION_BANDS) -> DataFrame:
    """Compare the mean prediction with the observed retention rate for each split and probability bin.

    If the two diverge on the 'test' split, the model needs retraining.
    """
    bin_start = (
        least(floor(col("probability") * num_bins), lit(num_bins - 1)) / num_bins
    )
    return predictions.groupBy("data_split", bin_start.alias("probability_from")).agg(
        count("*").alias("users"),
        avg("probability").alias("predicted_share"),
        avg("retained").alias("retained_share"),
    )
