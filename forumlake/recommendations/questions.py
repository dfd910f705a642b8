"""Recommend open questions to new users, ranked by tag overlap and then velocity.

Joining users to questions on tag would produce a cross product for every popular tag. Instead, both sides sort their
tags by ascending frequency and expand tag sets one tag at a time, pruning sets that the other side does not have.
A tag set shared by many users gets a top-k shortlist of questions, which is joined to those users. The result is exact:
on the shortlist for the tags a question shares with a user, every higher-ranked question has at least the same overlap
and ranks higher on velocity.

A question stops expanding a tag set once the set has few users relative to its remaining expansions, and is compared
with those users directly. This bounds the rows per question regardless of user count, and keeps long tag lists cheap.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from forumlake.engagement.velocity import score_questions
from forumlake.functions.posts import TAG_SEPARATOR, tag_list
from forumlake.operators.ranking import top_per_group
from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import ScratchSpace, materialize
from forumlake.threads.structure import questions, thread_posts
from forumlake.users.activity import filter_new_users

NUM_RECOMMENDATIONS = 5

# Expanding a tag set shuffles both sides, so it costs about as much as this many direct comparisons.
_EXPANSION_COST = 4


def recommend_questions(
    users: DataFrame, posts: DataFrame, as_of: datetime, size: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """For each user in their first week, return the top open, scored questions that they neither asked nor answered.

    A user's interests are the tags of the questions they asked or answered. Users with no interests fall back to the
    highest-velocity questions.
    """
    user_posts = thread_posts(posts).withColumnRenamed("owner_user_id", "user_id")
    with ScratchSpace(posts.sparkSession, "question_lists") as scratch:
        new_users = scratch.save(
            filter_new_users(users, as_of).selectExpr("id AS user_id")
        )
        interactions = scratch.save(
            skew_join(user_posts, new_users, "user_id", "left_semi")
            .drop("post_id")
            .distinct()
        )
        tagged_interactions = skew_join(
            interactions, questions(posts).select("question_id", "tags"), "question_id"
        )
        user_tags = scratch.save(
            tagged_interactions.select(
                "user_id", explode(tag_list()).alias("tag")
            ).distinct()
        )
        scored_questions = score_questions(posts.filter("closed_date IS NULL"), as_of)
        candidates = scratch.save(
            scored_questions.select("question_id", "velocity", "tags")
        )

        direct_matches, shortlist_requests, shortlist_entries = _expand_tag_sets(
            scratch, user_tags, candidates
        )
        shortlist_requests.append(
            new_users.selectExpr("user_id", "'' AS tag_set", "0 AS shared_tags")
        )
        shortlist_entries.append(
            candidates.selectExpr("question_id", "velocity", "'' AS tag_set")
        )
        shortlist_matches = _recommend_from_shortlists(
            scratch,
            scratch.save(union_all(shortlist_requests)),
            union_all(shortlist_entries),
            interactions,
            size,
        )
        eligible = (
            union_all(direct_matches + shortlist_matches)
            .groupBy("user_id", "question_id")
            .agg(
                F.max("shared_tags").alias("shared_tags"),
                F.max("velocity").alias("velocity"),
            )
            .join(interactions, ["user_id", "question_id"], "left_anti")
        )
        top_k = top_per_group(
            eligible,
            ["user_id"],
            [desc("shared_tags"), desc("velocity"), "question_id"],
            size,
        )
        return materialize(
            top_k.select(
                "user_id", "list_position", "question_id", "shared_tags", "velocity"
            ),
            "lists",
        )


def _expand_tag_sets(
    scratch: ScratchSpace, user_tags: DataFrame, candidates: DataFrame
) -> tuple[list[DataFrame], list[DataFrame], list[DataFrame]]:
    """Return the direct user-question matches, the shortlists each user needs, and the entries for those shortlists."""
    tag_counts = scratch.save(user_tags.groupBy("tag").agg(F.count("*").alias("users")))
    user_sets = _init_tag_sets_by_rarity(user_tags, tag_counts)
    question_sets = _init_tag_sets_by_rarity(
        candidates.select("question_id", "velocity", explode(tag_list()).alias("tag")),
        tag_counts,
    )
    should_expand = expr(f"users > {_EXPANSION_COST} * pow(2, size(later_tags))")
    direct_matches = []
    shortlist_requests = []
    shortlist_entries = []
    for set_size in count(1):
        user_sets = scratch.save(_with_next_tag(user_sets))
        user_counts = user_sets.groupBy("tag_set").agg(F.count("*").alias("users"))
        question_sets, metrics = scratch.save_and_measure(
            skew_join(_with_next_tag(question_sets), user_counts, "tag_set"),
            any_goes_on=bool_or(should_expand),
        )
        pairs = skew_join(
            question_sets.filter(~should_expand),
            user_sets.withColumnRenamed("later_tags", "liked"),
            "tag_set",
        )
        overlap_expr = (
            f"{set_size} + size(array_intersect(later_tags, liked)) AS shared_tags"
        )
        direct_matches.append(
            pairs.selectExpr("user_id", "question_id", "velocity", overlap_expr)
        )
        if not metrics["any_goes_on"]:
            return direct_matches, shortlist_requests, shortlist_entries

        question_sets = question_sets.filter(should_expand).drop("users")
        user_sets = skew_join(
            user_sets,
            question_sets.select("tag_set").distinct(),
            "tag_set",
            "left_semi",
        )
        shortlist_requests.append(
            user_sets.selectExpr("user_id", "tag_set", f"{set_size} AS shared_tags")
        )
        shortlist_entries.append(question_sets.drop("later_tags"))


def _init_tag_sets_by_rarity(tags_df: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Initialize each user or question with an empty `tag_set` and its tags, rarest first, in `later_tags`.

    Tags that no new user is interested in are dropped.
    """
    sorted_tags = expr("sort_array(collect_list(struct(users, tag))).tag AS later_tags")
    group_cols = tags_df.drop("tag").columns
    return (
        skew_join(tags_df, tag_counts, "tag")
        .groupBy(group_cols)
        .agg(sorted_tags)
        .withColumn("tag_set", lit(""))
    )


def _with_next_tag(tag_sets: DataFrame) -> DataFrame:
    updates = {
        "tag_set": concat("tag_set", lit(TAG_SEPARATOR), "tag"),
        "later_tags": expr("slice(later_tags, place + 2, size(later_tags))"),
    }
    return (
        tag_sets.select("*", posexplode("later_tags").alias("place", "tag"))
        .withColumns(updates)
        .drop("place", "tag")
    )


def _recommend_from_shortlists(
    scratch: ScratchSpace,
    wanted: DataFrame,
    entries: DataFrame,
    interactions: DataFrame,
    size: int,
) -> list[DataFrame]:
    """Join each user and tag set in `wanted` to the shortlist of top questions for that tag set.

    Retries with a longer shortlist when excluding a user's interactions from a full one would leave fewer than `size`
    questions.
    """
    results = []
    pending_entries = entries
    limit = 3 * size
    while True:
        shortlists = scratch.save(
            top_per_group(
                pending_entries, ["tag_set"], [desc("velocity"), "question_id"], limit
            )
        )
        matches = scratch.save(skew_join(wanted, shortlists, "tag_set"))
        results.append(matches)
        exhausted = (
            matches.join(interactions, ["user_id", "question_id"], "left_semi")
            .groupBy("user_id", "tag_set", "shared_tags")
            .count()
            .filter(col("count") > limit - size)
        )
        wanted, metrics = scratch.save_and_measure(
            exhausted.drop("count"), rows=F.count("*")
        )
        if not metrics["rows"]:
            return results
        limit *= 8
        pending_entries = skew_join(
            entries, wanted.select("tag_set").distinct(), "tag_set", "left_semi"
        )
