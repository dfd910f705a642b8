"""Silver layer: the posts fact table and the users dimension, updated incrementally by daily change batches."""

from pyspark.sql import DataFrame

from forumlake.sources.lookups import with_post_type
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse
from forumlake.tables.job import TableJob
from forumlake.tables.versioned import METADATA_COLUMNS, VersionedTable


class SilverJob(TableJob):
    """A job that writes its output as a `VersionedTable` to support upserts."""

    def load(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        return VersionedTable(warehouse, self.name).start(df).drop(*METADATA_COLUMNS)


def fact_posts_job(name: str = "fact_posts") -> TableJob:
    """Create the job that enriches each bronze post with its post type label."""

    def transform(posts: DataFrame, post_type: DataFrame) -> DataFrame:
        return with_post_type(posts.drop(YEAR_COLUMN), post_type)

    return SilverJob(name, "silver", ("posts", "post_type"), transform)


def dim_users_job(name: str = "dim_users") -> TableJob:
    """Create the job that loads the bronze users unchanged into the users dimension."""
    return SilverJob(name, "silver", ("users",), lambda users: users.drop(YEAR_COLUMN))
