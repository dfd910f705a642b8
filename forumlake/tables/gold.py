"""Gold layer: business metric tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from forumlake.engagement.velocity import engagement_velocity
from forumlake.functions.times import utc_now
from forumlake.tables.job import TableJob
from forumlake.threads.history import revision_metrics
from forumlake.users.activation import activation_rate
from forumlake.users.activity import ACTIVATION_DAYS, union_activities


def activation_rate_job(
    name: str = "activation_rate", days: int = ACTIVATION_DAYS
) -> TableJob:
    """Create the job that computes the activation rate of each monthly sign-up cohort.

    A user is activated if they posted, commented or voted within `days` of signing up.
    """

    def transform(
        dim_users: DataFrame,
        fact_posts: DataFrame,
        comments: DataFrame,
        votes: DataFrame,
    ) -> DataFrame:
        return activation_rate(
            dim_users, union_activities(fact_posts, comments, votes), days
        )

    return TableJob(
        name, "gold", ("dim_users", "fact_posts", "comments", "votes"), transform
    )


def engagement_velocity_job(
    name: str = "engagement_velocity", as_of: datetime | None = None
) -> TableJob:
    """Create the job that computes each question's views, answers and score per hour of age.

    Age is measured at `as_of`, which defaults to the time the job runs.
    """

    def transform(fact_posts: DataFrame) -> DataFrame:
        return engagement_velocity(fact_posts, as_of or utc_now())

    return TableJob(name, "gold", ("fact_posts",), transform)


def revision_metrics_job(name: str = "revision_metrics") -> TableJob:
    """Create the job that aggregates revisions by tag, day and editor location."""

    def transform(
        posthistory: DataFrame, fact_posts: DataFrame, dim_users: DataFrame
    ) -> DataFrame:
        return revision_metrics(posthistory, fact_posts, dim_users)

    return TableJob(name, "gold", ("posthistory", "fact_posts", "dim_users"), transform)
