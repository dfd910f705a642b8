"""Stream all available files from the dump at `source` into a new warehouse in the cluster's shared directory."""

from pyspark.sql import DataFrame, SparkSession

from forumlake.sources.dump import Dump
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse
from forumlake.streaming import activation, engagement, ingest
from forumlake.tables.versioned import VersionedTable
from forumlake.users.activity import union_activities


def stream_votes_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the votes stream into bronze, storing each vote exactly once."""
    return ingest.ingest_once(
        Dump(spark, source).stream("votes"), Warehouse.temporary(spark), "votes"
    )


def stream_posts_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the change stream into the posts table and return its main columns."""
    dump = Dump(spark, source)
    table = VersionedTable(Warehouse.temporary(spark), "posts")
    table.start(dump.read("posts"))
    columns = [
        "id",
        "post_type_id",
        "creation_date",
        "owner_user_id",
        "score",
        "view_count",
        "answer_count",
        "tags",
    ]
    return ingest.merge_changes(dump.stream("post_changes"), table).select(
        *columns, YEAR_COLUMN, "change_id"
    )


def stream_activation_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cohort's 7-day activation rate from the posts, comments and votes streams."""
    dump = Dump(spark, source)
    activity = union_activities(
        dump.stream("posts"), dump.stream("comments"), dump.stream("votes")
    )
    return activation.track_activation(
        dump.read("users"), activity, Warehouse.temporary(spark)
    )


def stream_tag_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count comments per tag and day from the comments stream."""
    dump = Dump(spark, source)
    return engagement.track_tag_activity(
        dump.stream("comments"), dump.read("posts"), Warehouse.temporary(spark)
    )


def stream_trending_posts(spark: SparkSession, source: str) -> DataFrame:
    """Find posts with at least five upvotes in a 7-day sliding window over the votes stream."""
    return engagement.track_trending_posts(
        Dump(spark, source).stream("votes"), Warehouse.temporary(spark)
    )


def stream_fast_answers(spark: SparkSession, source: str) -> DataFrame:
    """Find answers in the posts stream that were posted within 24 hours of their question."""
    return engagement.track_fast_answers(
        Dump(spark, source).stream("posts"), Warehouse.temporary(spark)
    )
