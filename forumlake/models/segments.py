"""Behavioural segmentation: k-means on users' question, answer, comment and vote counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest, log1p

from forumlake.operators.kmeans import fit_centres, nearest
from forumlake.sources.scratch import ScratchSpace, materialize
from forumlake.users.profiles import contribution_counts

NUM_SEGMENTS = 5
COUNT_COLUMNS = ["questions", "answers", "comment_count", "vote_count"]


def segment_users(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each active user's four contribution counts and segment. Segments are numbered by descending size.

    Counts are log-transformed as ln(1 + count) so that a few prolific users don't dominate the clusters. Many users
    have identical counts, so clustering runs on the distinct points, weighted by user count.
    """
    counts = contribution_counts(users, posts, comment_count=comments, vote_count=votes)
    active = materialize(
        counts.filter(greatest(*COUNT_COLUMNS) > 0).select("user_id", *COUNT_COLUMNS),
        "contributors",
    )
    point = array(*map(log1p, COUNT_COLUMNS))
    with ScratchSpace(users.sparkSession, "points") as scratch:
        points = scratch.save(
            active.groupBy(COUNT_COLUMNS)
            .count()
            .select(point, "count")
            .toDF("point", "weight")
        )
        centres = fit_centres(points, num_segments)
    return (
        active.withColumn("point", point)
        .withColumn("segment", nearest(centres))
        .drop("point")
    )
