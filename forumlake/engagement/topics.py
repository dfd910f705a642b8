"""Tag co-occurrence analysis: frequent itemsets and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from forumlake.engagement.tags import explode_tags
from forumlake.engagement.velocity import mean_velocity, total_cents
from forumlake.functions.posts import TAG_SEPARATOR, is_question, tag_list
from forumlake.operators.communities import modularity_communities
from forumlake.operators.itemsets import add_item, item_pairs
from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import ScratchSpace

MIN_QUESTIONS = 3
_TAG_COLUMNS = ("first", "second", "third")


def build_tag_edges(posts: DataFrame) -> DataFrame:
    """Build tag co-occurrence edges (`source` < `target`), where `weight` counts the questions with both tags."""
    pairs = item_pairs(
        posts.filter(is_question()).select("tags"), tag_list(), "source", "target"
    )
    return pairs.groupBy("source", "target").agg(count("*").alias("weight"))


def tag_communities(posts: DataFrame) -> DataFrame:
    """Assign each tag that co-occurs with another to a community, labelled by the community's first tag."""
    return modularity_communities(build_tag_edges(posts)).toDF(
        "tag", "link_weight", "community"
    )


def tag_combinations(
    scored: DataFrame, min_questions: int = MIN_QUESTIONS
) -> DataFrame:
    """Find tag pairs and triples on at least `min_questions` scored questions, with their mean velocity and lift.

    Lift is the ratio of observed co-occurrence to that expected under independence. A triple can only be frequent
    if its first two tags are, so only frequent pairs are extended (Apriori pruning).
    """
    scratch = ScratchSpace(scored.sparkSession, "combinations")
    scored = scratch.save(scored.select("question_id", "tags", "velocity_cents"))

    def find_frequent(combinations: DataFrame, size: int) -> DataFrame:
        totals = combinations.groupBy(*_TAG_COLUMNS[:size]).agg(
            count("*").alias("questions"), total_cents()
        )
        return add_tag_set(
            totals.filter(col("questions") >= min_questions), size
        ).withColumn("set_size", lit(size))

    def add_tag_set(combinations: DataFrame, size: int) -> DataFrame:
        return combinations.withColumn(
            "tag_set", concat_ws(TAG_SEPARATOR, *_TAG_COLUMNS[:size])
        )

    question_pairs = item_pairs(scored, tag_list(), "first", "second")
    frequent_pairs = scratch.save(find_frequent(question_pairs, 2))
    candidates = skew_join(
        add_tag_set(question_pairs, 2),
        frequent_pairs.select("tag_set"),
        "tag_set",
        "left_semi",
    )
    itemsets = union_all(
        [frequent_pairs, find_frequent(add_item(candidates, "third"), 3)]
    )

    tag_counts = scratch.save(
        explode_tags(scored)
        .groupBy("tag")
        .count()
        .filter(col("count") >= min_questions)
    )
    for tag_col in _TAG_COLUMNS:
        # Estimate hot keys from the pairs: their third tag is null, and a tag that ends many triples ends many pairs.
        skew_keys = frequent_pairs.selectExpr(
            f"explode(array(first, second, NULL)) AS {tag_col}"
        )
        itemsets = skew_join(
            itemsets,
            tag_counts.toDF(tag_col, f"{tag_col}_count"),
            tag_col,
            "left",
            keys_from=skew_keys,
        )
    expected_support = " * ".join(
        f"coalesce({tag_col}_count / everything, 1)" for tag_col in _TAG_COLUMNS
    )
    return itemsets.withColumn("everything", scored.agg(count("*")).scalar()).select(
        "tag_set",
        "set_size",
        "questions",
        mean_velocity().alias("avg_velocity"),
        expr(f"questions / everything / ({expected_support}) AS lift"),
    )
