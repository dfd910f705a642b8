"""Post history analytics: point-in-time state, closure periods, tag changes and revision metrics.

Unless noted otherwise, `history` is the source table, with timestamps in epoch nanoseconds.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from forumlake.functions.numbers import quotient
from forumlake.functions.posts import tag_list
from forumlake.functions.times import NANOS_PER_SECOND, epoch_nanos, nanos_to_timestamp
from forumlake.operators.counting import count_distinct_ids
from forumlake.operators.skew import skew_join
from forumlake.operators.timelines import Timeline
from forumlake.sources.schemas import (
    BODY_REVISION_TYPES,
    CLOSED,
    EDIT_TYPES,
    REOPENED,
    TAG_REVISION_TYPES,
    TITLE_REVISION_TYPES,
)


def post_state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each post's title, body, tags, edit count and closed state just before `as_of`, including deleted posts.

    Partial aggregation keeps only the latest title, body and tags per post in each task, which avoids shuffling the
    revisions they supersede.
    """
    text_revision_types = (
        TITLE_REVISION_TYPES + BODY_REVISION_TYPES + TAG_REVISION_TYPES
    )
    events = _filter_history_events(
        history, [*text_revision_types, CLOSED, REOPENED]
    ).filter(col("creation_date") < epoch_nanos(as_of))

    def get_latest_value(column: str, type_ids: list[int]) -> Column:
        return F.max(
            when(_is_history_type(type_ids), struct("creation_date", "id", column))
        )[column]

    states = events.groupBy("post_id").agg(
        get_latest_value("revision_text", TITLE_REVISION_TYPES).alias("title"),
        get_latest_value("revision_text", BODY_REVISION_TYPES).alias("body"),
        get_latest_value("revision_text", TAG_REVISION_TYPES).alias("tags"),
        get_latest_value("post_history_type_id", [CLOSED, REOPENED])
        .eqNullSafe(CLOSED)
        .alias("is_closed"),
        bool_or(_is_history_type(text_revision_types)).alias("has_text"),
    )
    return (
        states.filter("has_text")
        .join(
            count_distinct_ids(
                "post_id", {"edits": events.filter(_is_history_type(EDIT_TYPES))}
            ),
            "post_id",
            "left",
        )
        .selectExpr(
            "post_id",
            "title",
            "body",
            "tags",
            "coalesce(edits, 0) AS edits",
            "is_closed",
        )
    )


def closure_spells(history: DataFrame) -> DataFrame:
    """Return each post's numbered closure periods, with the closing user and the duration in seconds.

    Posts start open, and events that do not change the state are ignored. The remaining events alternate between
    close and reopen, so the 1st and 2nd form spell 1, the 3rd and 4th form spell 2, and so on.
    """
    events = _filter_history_events(history, [CLOSED, REOPENED])
    timeline = Timeline.of(events, "post_id", "creation_date", "id")
    distinct_events = events.select(
        "post_id",
        "creation_date",
        "id",
        "user_id",
        _is_history_type([CLOSED]).alias("closes"),
    ).distinct()
    transitions = timeline.with_previous(
        distinct_events, "closes", "was_closed"
    ).filter("closes <> coalesce(was_closed, false)")
    return (
        timeline.with_position(transitions, "position")
        .groupBy("post_id", expr("CAST((position + 1) DIV 2 AS int) AS spell_number"))
        .agg(
            expr("max(creation_date) FILTER (WHERE closes)").alias("closed"),
            expr("max(creation_date) FILTER (WHERE NOT closes)").alias("reopened"),
            expr("max(user_id) FILTER (WHERE closes)").alias("closed_by"),
        )
        .select(
            "post_id",
            "spell_number",
            nanos_to_timestamp("closed").alias("closed_at"),
            nanos_to_timestamp("reopened").alias("reopened_at"),
            "closed_by",
            quotient(
                expr("CAST(reopened AS decimal(20,0)) - closed"), NANOS_PER_SECOND
            ).alias("closed_seconds"),
        )
    )


def tag_edit_changes(history: DataFrame) -> DataFrame:
    """Count how often each tag was added to or removed from a post by comparing consecutive tag revisions."""
    events = _filter_history_events(history, TAG_REVISION_TYPES).filter(
        "revision_text IS NOT NULL"
    )
    distinct_events = events.select(
        "post_id", "creation_date", "id", "revision_text"
    ).distinct()
    return (
        Timeline.of(events, "post_id", "creation_date", "id")
        .with_previous(distinct_events, "revision_text", "previous_text")
        .filter("previous_text <> revision_text")
        .select(
            "post_id",
            tag_list("previous_text").alias("before"),
            tag_list("revision_text").alias("after"),
        )
        .withColumn(
            "tag",
            explode(
                concat(array_except("after", "before"), array_except("before", "after"))
            ),
        )
        .groupBy("tag")
        .agg(
            expr("count_if(array_contains(after, tag))").alias("times_added"),
            expr("count_if(array_contains(before, tag))").alias("times_removed"),
            count_distinct("post_id").alias("posts_affected"),
        )
        .selectExpr(
            "tag",
            "times_added",
            "times_removed",
            "times_added - times_removed AS net_change",
            "posts_affected",
        )
    )


def revision_metrics(
    bronze_history: DataFrame, posts: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate revisions of tagged posts by tag, day and editor location.

    `bronze_history` has string timestamps. Revisions of untagged posts are dropped first. The rest are pre-aggregated
    by post, editor and day before the join with users, and tags are exploded only after that join.
    """
    events = bronze_history.selectExpr(
        "id", "post_id", "user_id", "CAST(creation_date AS date) AS revision_date"
    )
    tagged_posts = posts.filter("tags <> ''").selectExpr(
        "id AS post_id", "tags", "score"
    )
    user_locations = users.filter("user_location IS NOT NULL").selectExpr(
        "id AS user_id", "user_location"
    )
    revision_counts = (
        skew_join(events, tagged_posts, "post_id")
        .groupBy("post_id", "user_id", "revision_date", "tags", "score")
        .agg(count_distinct("id").alias("revisions"))
    )
    group_columns = ["tag", "revision_date", "editor_location"]
    # Stack one post row and one editor row. With two distinct counts and a sum in a single aggregation, Spark would
    # shuffle three copies of every row.
    post_editor_stack_sql = """stack(2,
        post_id, score, revisions, NULL,
        NULL, NULL, NULL, user_id
    ) AS (post_id, score, revisions, user_id)"""
    return (
        skew_join(
            revision_counts, user_locations, "user_id", "left", keys_from=bronze_history
        )
        .withColumn("editor_location", coalesce("user_location", lit("unknown")))
        .withColumn("tag", explode(tag_list()))
        .selectExpr(*group_columns, post_editor_stack_sql)
        .groupBy(*group_columns, "post_id", "score", "user_id")
        .agg(F.sum("revisions").alias("revisions"))
        .groupBy(group_columns)
        .agg(
            F.sum("revisions").alias("revisions"),
            count("post_id").alias("distinct_posts"),
            count("user_id").alias("distinct_editors"),
            expr(
                "sum(double(score) * revisions) / sum(revisions) FILTER (WHERE score IS NOT NULL) AS avg_score"
            ),
        )
    )


def _is_history_type(type_ids: list[int]) -> Column:
    return col("post_history_type_id").isin(type_ids)


def _filter_history_events(history: DataFrame, type_ids: list[int]) -> DataFrame:
    return history.filter(
        _is_history_type(type_ids)
        & expr("post_id IS NOT NULL AND creation_date IS NOT NULL")
    )
