"""Tag tables, derived from the posts because the dump has no tags source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, posexplode, size

from forumlake.functions.posts import tag_list
from forumlake.operators.skew import skew_join
from forumlake.tables.job import TableJob


def post_tags_job(name: str = "post_tags") -> TableJob:
    """Create the job that writes one row per post and tag, with the 1-based tag position and the post's tag count."""

    def transform(posts: DataFrame) -> DataFrame:
        return (
            posts.select(col("id").alias("post_id"), tag_list().alias("tags"))
            .select(
                "post_id",
                size("tags").alias("tag_count"),
                posexplode("tags").alias("index", "tag"),
            )
            .selectExpr("post_id", "tag", "index + 1 AS tag_position", "tag_count")
        )

    return TableJob(name, "silver", ("posts",), transform)


def tags_job(name: str = "tags") -> TableJob:
    """Create the job that counts posts per tag."""

    def transform(post_tags: DataFrame) -> DataFrame:
        return post_tags.groupBy("tag").agg(count("*").alias("tag_posts"))

    return TableJob(name, "silver", ("post_tags",), transform)


def with_tag_sizes(post_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each tag's post count to the post-tag bridge rows."""
    return skew_join(post_tags, tags, "tag").select(*post_tags.columns, "tag_posts")
