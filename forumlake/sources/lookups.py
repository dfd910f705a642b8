"""Static lookup tables for post types and post history types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from forumlake.functions.posts import post_type_code
from forumlake.sources.literals import literal_table

# Labels of the codes in posts.post_type_id.
POST_TYPES = {
    1: "Question",
    2: "Answer",
    3: "Wiki",
    4: "TagWikiExcerpt",
    5: "TagWiki",
    6: "ModeratorNomination",
    7: "WikiPlaceholder",
    8: "PrivilegeWiki",
}

# Labels of the codes in posthistory.post_history_type_id.
HISTORY_TYPES = {
    1: "Initial Title",
    2: "Initial Body",
    3: "Initial Tags",
    4: "Edit Title",
    5: "Edit Body",
    6: "Edit Tags",
    7: "Rollback Title",
    8: "Rollback Body",
    9: "Rollback Tags",
    10: "Post Closed",
    11: "Post Reopened",
    12: "Post Deleted",
    13: "Post Undeleted",
    14: "Post Locked",
    15: "Post Unlocked",
    16: "Community Owned",
    17: "Post Migrated",
    18: "Question Merged",
    19: "Question Protected",
    20: "Question Unprotected",
    21: "Post Disassociated",
    22: "Question Unmerged",
    23: "Unknown dev related event",
    24: "Suggested Edit Applied",
    25: "Post Tweeted",
    26: "Vote nullification by dev",
    27: "Post unmigrated/hidden moderator migration",
    28: "Unknown suggestion event",
    29: "Unknown moderator event",
    30: "Unknown event",
    31: "Comment discussion moved to chat",
    33: "Post notice added",
    34: "Post notice removed",
    35: "Post migrated away",
    36: "Post migrated here",
    37: "Post merge source",
    38: "Post merge destination",
    50: "Bumped by Community User",
    52: "Question became hot network question",
    53: "Question removed from hot network questions by moderator",
    66: "Created from Ask Wizard",
}


def post_types(spark: SparkSession) -> DataFrame:
    """Return the post type lookup table with columns `id` and `post_type`."""
    return literal_table(spark, POST_TYPES.items(), "id bigint, post_type string")


def history_types(spark: SparkSession) -> DataFrame:
    """Return the history type lookup table with columns `id` and `history_type`."""
    return literal_table(spark, HISTORY_TYPES.items(), "id bigint, history_type string")


def with_post_type(posts: DataFrame, post_type_lookup: DataFrame) -> DataFrame:
    """Add each post's type label by broadcasting the eight-row lookup. Malformed or unknown codes get a null label."""
    labels = broadcast(post_type_lookup.withColumnRenamed("id", "type_code"))
    return posts.join(labels, post_type_code() == col("type_code"), "left").drop(
        "type_code"
    )
