"""Schemas of all source tables and the type codes used in their columns."""

import re
from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Source:
    """Definition of a source table in the dump.

    `columns` maps names to SQL types, in order. `yearly` sources are large enough to be loaded a year at a time.
    `aliases` maps the short column names used in some dumps to their declared names.
    """

    columns: dict[str, str]
    time_column: str = "creation_date"
    yearly: bool = False
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(f"{name} {sql_type}" for name, sql_type in self.columns.items())
        )

    @property
    def time_in_nanos(self) -> bool:
        return self.columns[self.time_column] == "bigint"

    def declared_name(self, column: str) -> str:
        """Normalize a source column name, e.g. `OwnerUserId` to `owner_user_id`. Unknown names are left unchanged."""
        snake_case = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", column).lower()
        for name in (column.lower(), self.aliases.get(snake_case, snake_case)):
            if name in self.columns:
                return name
        return column

    def camel_case_name(self, column: str) -> str:
        """Return a column's CamelCase source name: `OwnerUserId` for `owner_user_id`, `Name` for `badge_name`."""
        short_names = {declared: short for short, declared in self.aliases.items()}
        return short_names.get(column, column).title().replace("_", "")


POSTS = Source(
    {
        "id": "bigint",
        "post_type_id": "string",
        "accepted_answer_id": "bigint",
        "creation_date": "timestamp_ntz",
        "score": "int",
        "view_count": "int",
        "body": "string",
        "owner_user_id": "bigint",
        "owner_display_name": "string",
        "last_editor_user_id": "bigint",
        "last_editor_display_name": "string",
        "last_edit_date": "timestamp_ntz",
        "last_activity_date": "timestamp_ntz",
        "title": "string",
        "tags": "string",
        "answer_count": "smallint",
        "comment_count": "smallint",
        "favorite_count": "smallint",
        "content_license": "string",
        "parent_id": "binary",
        "community_owned_date": "timestamp_ntz",
        "closed_date": "timestamp_ntz",
    },
    yearly=True,
)
USERS = Source(
    {
        "id": "bigint",
        "reputation": "string",
        "creation_date": "timestamp_ntz",
        "display_name": "string",
        "last_access_date": "timestamp_ntz",
        "about_me": "binary",
        "profile_views": "int",
        "up_votes": "int",
        "down_votes": "int",
        "website_url": "string",
        "user_location": "string",
        "account_id": "bigint",
    },
    aliases={"views": "profile_views", "location": "user_location"},
)
COMMENTS = Source(
    {
        "id": "bigint",
        "post_id": "bigint",
        "score": "smallint",
        "comment_text": "string",
        "creation_date": "timestamp_ntz",
        "user_id": "bigint",
        "user_display_name": "string",
    },
    yearly=True,
    aliases={"text": "comment_text"},
)
VOTES = Source(
    {
        "id": "bigint",
        "post_id": "bigint",
        "vote_type_id": "smallint",
        "creation_date": "timestamp_ntz",
        "user_id": "bigint",
        "bounty_amount": "int",
    },
    yearly=True,
)
BADGES = Source(
    {
        "id": "bigint",
        "user_id": "bigint",
        "badge_name": "string",
        "award_date": "timestamp_ntz",
        "badge_class": "tinyint",
        "tag_based": "bigint",
    },
    time_column="award_date",
    aliases={"name": "badge_name", "date": "award_date", "class": "badge_class"},
)
POSTLINKS = Source(
    {
        "id": "bigint",
        "creation_date": "timestamp_ntz",
        "post_id": "bigint",
        "related_post_id": "bigint",
        "link_type_id": "tinyint",
    }
)
POSTHISTORY = Source(
    {
        "id": "bigint",
        "post_history_type_id": "int",
        "post_id": "bigint",
        "revision_guid": "binary",
        "creation_date": "bigint",
        "user_id": "bigint",
        "revision_text": "string",
        "content_license": "string",
        "edit_comment": "string",
        "user_display_name": "string",
    },
    yearly=True,
    aliases={"text": "revision_text", "comment": "edit_comment"},
)

# A change record consists of these columns followed by the full row after the change.
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "batch_date": "date",
    "changed_at": "timestamp_ntz",
}

DUMP_TABLES = {
    "posts": POSTS,
    "users": USERS,
    "comments": COMMENTS,
    "votes": VOTES,
    "badges": BADGES,
    "postlinks": POSTLINKS,
    "posthistory": POSTHISTORY,
}
# Tables that receive new rows daily.
DAILY_TABLES = ("posts", "users", "comments", "votes")
CHANGE_FEEDS = {
    "post_changes": Source(CHANGE_COLUMNS | POSTS.columns),
    "user_changes": Source(CHANGE_COLUMNS | USERS.columns, aliases=USERS.aliases),
}
# New comments and votes arrive in separate files, without change metadata columns.
EVENT_FEEDS = {"daily_comments": COMMENTS, "daily_votes": VOTES}
# One row per exposure to the onboarding screen during its experiment.
EXPOSURES = Source(
    {
        "exposure_id": "bigint",
        "user_id": "bigint",
        "shown_at": "timestamp_ntz",
        "post_type": "string",
        "is_control": "boolean",
        "channel": "string",
        "device": "string",
    },
    time_column="shown_at",
)
SOURCES = (
    DUMP_TABLES | CHANGE_FEEDS | EVENT_FEEDS | {"recommendation_exposures": EXPOSURES}
)

# Values of votes.vote_type_id and postlinks.link_type_id.
UP_VOTE, DOWN_VOTE = 2, 3
DUPLICATE_LINK = 3

# Values of posthistory.post_history_type_id. Title, body and tags each have an initial, an edit and a rollback type.
TITLE_REVISION_TYPES = [1, 4, 7]
BODY_REVISION_TYPES = [2, 5, 8]
TAG_REVISION_TYPES = [3, 6, 9]
EDIT_TYPES = [4, 5, 6, 7, 8, 9]
CLOSED, REOPENED = 10, 11
