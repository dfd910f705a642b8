"""Recommend tags that a user has not used yet, based on association rules mined from past questions.

A user's affinity for a tag is the sum of the confidences of the rules that suggest it, weighted by how often the user
used each antecedent tag, plus a popularity prior. The evidence outweighs the prior as usage accumulates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    isnotnull,
    log,
    struct,
    zeroifnull,
)

from forumlake.engagement.tags import explode_tags
from forumlake.engagement.topics import build_tag_edges
from forumlake.functions.times import moment
from forumlake.operators.graphs import symmetrise_edges
from forumlake.operators.ranking import rank_descending, top_per_group
from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import materialize
from forumlake.threads.structure import questions, thread_posts

NUM_RECOMMENDATIONS = 5
POPULARITY_WEIGHT = 0.5
# Pseudo-count added to the confidence denominator to discount low-support rules.
SHRINKAGE = 10
# Rules below this confidence are treated as noise and contribute 0.
MIN_CONFIDENCE = 0.05


def tag_uses(posts: DataFrame, posts_to_count: DataFrame) -> DataFrame:
    """Count each user's questions and answers in `posts_to_count` per tag. Returns user_id, tag, uses."""
    user_posts = thread_posts(posts_to_count).filter("owner_user_id IS NOT NULL")
    tagged_posts = skew_join(
        user_posts, questions(posts).select("question_id", "tags"), "question_id"
    )
    return (
        explode_tags(tagged_posts)
        .groupBy(expr("owner_user_id AS user_id"), "tag")
        .agg(count("*").alias("uses"))
    )


def mine_association_rules(
    posts: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return association rules with the `confidence` that a question tagged `tag` is also tagged `suggestion`."""
    question_counts = (
        explode_tags(questions(posts)).groupBy("tag").agg(count("*").alias("questions"))
    )
    # There is at most one row per ordered tag pair, regardless of how many questions use the tags.
    cooccurrences = symmetrise_edges(build_tag_edges(posts)).toDF(
        "tag", "suggestion", "weight"
    )
    return (
        cooccurrences.join(question_counts, "tag")
        .selectExpr(
            "tag", "suggestion", f"weight / (questions + {SHRINKAGE}) AS confidence"
        )
        .filter(col("confidence") >= min_confidence)
    )


def recommend_tags(
    posts: DataFrame,
    train_cutoff: datetime,
    size: int = NUM_RECOMMENDATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the top unused tags, ranked by affinity, for every user who used a tag before `train_cutoff`.

    Tags that no rule suggests for a user differ only in popularity. Considering just the `size` + n most popular,
    where n is the number of tags the user has used, therefore gives the same result as scoring every tag.
    """
    train_posts = posts.filter(
        (col("creation_date") < moment(train_cutoff)) & isnotnull("owner_user_id")
    )
    usage_counts = materialize(tag_uses(posts, train_posts), "tag_uses")
    popularity = materialize(_compute_tag_popularity(usage_counts), "tag_popularity")
    # Use the rank as a surrogate key for the tag, since it is cheaper to group by than the name.
    ranks = popularity.select("tag", "rank")
    rules = mine_association_rules(train_posts, min_confidence).join(ranks, "tag")
    rules = rules.join(ranks.toDF("suggestion", "suggested"), "suggestion")
    rules = materialize(rules.select("rank", "suggested", "confidence"), "tag_rules")

    # Repartition while there is at most one row per user and tag, to avoid shuffling the much larger candidate set.
    user_tags = skew_join(usage_counts, ranks, "tag").drop("tag").repartition("user_id")
    rule_candidates = skew_join(user_tags, rules, "rank").selectExpr(
        "user_id", "suggested AS rank", "uses * confidence AS evidence"
    )
    popular_candidates = (
        user_tags.groupBy("user_id")
        .count()
        .selectExpr("user_id", f"explode(sequence(1, int(count) + {size})) AS rank")
    )
    unused_tags = (
        union_all([user_tags, rule_candidates, popular_candidates])
        .groupBy("user_id", "rank")
        .agg(
            zeroifnull(F.sum("evidence")).alias("evidence"), count("uses").alias("used")
        )
        .filter("used = 0")
    )
    scored_tags = skew_join(
        unused_tags, popularity, "rank", keys_from=user_tags
    ).withColumn("affinity", expr("evidence + prior"))
    top_k = top_per_group(scored_tags, ["user_id"], [desc("affinity"), "rank"], size)
    return top_k.select("user_id", "list_position", "tag", "affinity")


def _compute_tag_popularity(usage_counts: DataFrame) -> DataFrame:
    """Compute each tag's `prior` and its unique, 1-based `rank` by user count."""
    total_users = usage_counts.agg(count_distinct("user_id")).scalar()
    tag_counts = usage_counts.groupBy("tag").count()
    ranked = rank_descending(
        tag_counts, struct("count", "tag"), floor(log("count") * 16), "rank"
    )
    return ranked.select(
        "tag", "rank", (col("count") / total_users * POPULARITY_WEIGHT).alias("prior")
    )
