"""Model retention by first post type and estimate the uplift from recommending a type to new users.

Both analyses are observational: they compare first-week posters who had similar covariates but chose different post
types. The results do not apply to users who would not have posted. `forumlake.users.trial` measures the effect of
recommendations on all users with a randomised trial.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from forumlake.functions.posts import ANSWER, QUESTION, post_type_code
from forumlake.functions.times import moment
from forumlake.models.logistic import fit_probability
from forumlake.operators.ranking import first_per_group
from forumlake.sources.lookups import POST_TYPES
from forumlake.sources.scratch import materialize
from forumlake.users.activity import FIRST_WEEK_DAYS, RETENTION_DAYS, signups

RETENTION_GOAL = 0.15
# Minimum time since signup before a user counts as a labelled example, so that they have had time to return.
FOLLOW_UP = timedelta(days=90)
# Covariates that are known by the end of a user's first day.
CIRCUMSTANCES = ["joined_at_weekend", "joined_in_daytime", "reacted_on_first_day"]
_Z_95 = 1.959964


def beginnings(
    users: DataFrame, posts: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each user's covariates, `first_type` (null without a post by day 7) and retention label `stayed`."""
    cutoff = moment(as_of)
    activity_times = (
        activity.filter(col("activity_at") < cutoff)
        .groupBy("user_id")
        .agg(
            expr("min(activity_at) FILTER (WHERE kind <> 'post') AS reacted_at"),
            F.max("activity_at").alias("last"),
        )
    )
    user_posts = posts.filter(
        isnotnull("owner_user_id") & (col("creation_date") < cutoff)
    ).select(
        col("owner_user_id").alias("user_id"),
        "creation_date",
        "id",
        post_type_code().alias("type_code"),
    )
    return (
        signups(users)
        .filter(col("signup_date") < cutoff)
        .join(activity_times, "user_id", "left")
        .join(
            first_per_group(user_posts, ["user_id"], ["creation_date", "id"]),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "signup_date",
            "weekday(signup_date) >= 5 AS joined_at_weekend",
            "hour(signup_date) BETWEEN 8 AND 17 AS joined_in_daytime",
            "(datediff(reacted_at, signup_date) <= 0) IS TRUE AS reacted_on_first_day",
            f"if(datediff(creation_date, signup_date) <= {FIRST_WEEK_DAYS}, type_code, NULL) AS first_type",
            f"(datediff(last, signup_date) > {RETENTION_DAYS}) IS TRUE AS stayed",
        )
    )


@dataclass(frozen=True)
class FirstPostModel:
    """Retention probability given a user's covariates and `first_type`, with the training example count per type."""

    probability: Column
    examples: dict[int, int]

    @classmethod
    def fit(cls, train_users: DataFrame) -> Self:
        """Fit on the output of `beginnings`, with an intercept and covariate interactions for each observed post type.

        Per-type effects are shrunk toward the shared ones, more strongly for types with fewer examples.
        """
        posters = train_users.filter(col("first_type").isin(*POST_TYPES))
        counts = {QUESTION: 0, ANSWER: 0} | dict(
            posters.groupBy("first_type").count().collect()
        )
        example_counts = dict(sorted(counts.items()))
        types = [f"first_type = {code}" for code in example_counts]
        features = [
            *CIRCUMSTANCES,
            *types,
            *(f"{is_type} AND {flag}" for is_type in types for flag in CIRCUMSTANCES),
        ]
        return cls(
            fit_probability(posters, features, "stayed", standardise=False),
            example_counts,
        )

    def advice(self, users: DataFrame) -> DataFrame:
        """Return each post type's `stay_probability` and rank (`list_position`) per covariate stratum in `users`."""
        stack_args = ", ".join(
            f"{code}, '{POST_TYPES[code]}', {n}L" for code, n in self.examples.items()
        )
        rank_window = Window.partitionBy(CIRCUMSTANCES).orderBy(
            desc("stay_probability"), "first_type"
        )
        return (
            users.select(CIRCUMSTANCES)
            .distinct()
            .selectExpr(
                "*",
                f"stack({len(self.examples)}, {stack_args}) AS (first_type, post_type, examples)",
            )
            .withColumn("stay_probability", self.probability)
            .withColumn("list_position", row_number().over(rank_window))
        )


def recommend_first_post(
    users: DataFrame, posts: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Rank post types by predicted retention for each user in their first week.

    `examples` is the number of training users with that first post type. `has_posted` flags users who already posted.
    """
    all_users = materialize(beginnings(users, posts, activity, as_of), "beginnings")
    model = FirstPostModel.fit(
        all_users.filter(col("signup_date") < moment(as_of - FOLLOW_UP))
    )
    new_users = all_users.filter(
        col("signup_date") >= moment(as_of - timedelta(days=FIRST_WEEK_DAYS))
    )
    # Small enough to broadcast: at most eight post types for each of the eight strata.
    recommendations = broadcast(model.advice(new_users).drop("first_type"))
    return new_users.join(recommendations, CIRCUMSTANCES).selectExpr(
        "user_id",
        "list_position",
        "post_type",
        "stay_probability",
        "examples",
        "first_type IS NOT NULL AS has_posted",
    )


def recommendation_effect(
    users: DataFrame,
    posts: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    test_from: datetime,
) -> DataFrame:
    """Estimate the retention uplift if all first-week posters started with the recommended post type.

    The model is trained on users who signed up before `test_from` and evaluated on later ones. Non-posters are
    excluded: their retention is lower for many reasons, so including them would produce a spurious effect.
    """
    all_users = materialize(beginnings(users, posts, activity, as_of), "beginnings")
    signup_date = col("signup_date")
    model = FirstPostModel.fit(all_users.filter(signup_date < moment(test_from)))
    posters = all_users.filter("first_type IS NOT NULL")
    test_users = posters.filter(
        (signup_date >= moment(test_from)) & (signup_date < moment(as_of - FOLLOW_UP))
    )
    best = (
        model.advice(test_users)
        .filter("list_position = 1")
        .selectExpr(*CIRCUMSTANCES, "first_type AS recommended")
    )
    return standardised_uplift(
        test_users.join(broadcast(best), CIRCUMSTANCES)
        .withColumn("followed", expr("first_type <=> recommended"))
        .withColumn("population", lit("first_week_posters"))
    )


def standardised_uplift(outcomes: DataFrame, goal: float = RETENTION_GOAL) -> DataFrame:
    """Compare observed and counterfactual retention per `population`, using direct standardisation.

    The counterfactual applies the retention rate of users who `followed` to their whole covariate stratum. Strata with
    no followers are assumed to have zero uplift. The 95% confidence interval of the relative uplift uses the delta
    method, with Laplace-smoothed rates so that a tiny group does not get zero variance. `take_up_needed` is the
    fraction of non-followers who would have to follow to reach `goal`; a value above 1 means it is unreachable.
    """
    # Per stratum, n1 counts followers and s1 retained followers; n0 and s0 are the same counts for non-followers.
    strata = outcomes.groupBy("population", *CIRCUMSTANCES).agg(
        expr("count_if(followed) AS n1"),
        expr("count_if(followed AND stayed) AS s1"),
        expr("count_if(NOT followed) AS n0"),
        expr("count_if(NOT followed AND stayed) AS s0"),
    )
    window = Window.partitionBy("population")
    verdict = "CASE WHEN uplift_low >= goal THEN 'above' WHEN uplift_high < goal THEN 'below' ELSE 'unclear' END"
    variance = "pow(n0 + n1 - ratio * n1, 2) * p1 * (1 - p1) / n1 + pow(ratio, 2) * n0 * p0 * (1 - p0)"
    return (
        strata.selectExpr("*", "if(n1 > 0, s1 / n1 * (n0 + n1), s0) AS expected")
        .withColumn(
            "ratio",
            try_divide(
                F.sum("expected").over(window), expr("sum(s0 + s1)").over(window)
            ),
        )
        .selectExpr("*", "(s1 + 1) / (n1 + 2) AS p1", "(s0 + 1) / (n0 + 2) AS p0")
        .groupBy("population")
        .agg(
            expr("sum(n0 + n1) AS users"),
            expr("sum(n1) AS followers"),
            expr("sum(s0 + s1) / sum(n0 + n1) AS retention"),
            expr("sum(expected) / sum(n0 + n1) AS retention_if_followed"),
            expr("max(ratio) - 1 AS uplift"),
            expr(
                f"try_divide({_Z_95}D * sqrt(sum(if(n1 > 0, {variance}, NULL))), sum(s0 + s1)) AS margin"
            ),
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "uplift - margin AS uplift_low",
            "uplift + margin AS uplift_high",
            f"{goal}D AS goal",
            f"{verdict} AS verdict",
            "if(uplift > 0, goal / uplift, NULL) AS take_up_needed",
        )
    )
