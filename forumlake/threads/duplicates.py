"""Graph analysis of questions that moderators linked as duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, zeroifnull

from forumlake.operators.graphs import resolve_chains, connected_components
from forumlake.operators.ranking import first_per_group
from forumlake.operators.skew import skew_join
from forumlake.sources.schemas import DUPLICATE_LINK


def duplicate_clusters(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each linked post with its cluster's id (the lowest post id), size and total view count."""
    components = connected_components(_duplicate_links(links)).toDF(
        "post_id", "cluster_id"
    )
    totals = (
        components.join(
            posts.selectExpr("id AS post_id", "view_count"), "post_id", "left"
        )
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            F.sum(zeroifnull("view_count")).alias("cluster_views"),
        )
    )
    return skew_join(components, totals, "cluster_id").select(
        "post_id", "cluster_id", "cluster_size", "cluster_views"
    )


def duplicate_chain_targets(links: DataFrame) -> DataFrame:
    """Resolve each duplicate to its original question by following each post's latest duplicate link."""
    latest_links = first_per_group(
        _duplicate_links(links),
        ["source"],
        [desc_nulls_last("creation_date"), "target"],
    )
    return resolve_chains(latest_links).selectExpr(
        "source AS post_id",
        "target AS direct_target",
        "chain_end AS final_target",
        "CAST(hops AS int) AS hops",
        "chain_end IS NULL AS ends_in_cycle",
    )


def _duplicate_links(links: DataFrame) -> DataFrame:
    return links.filter(
        f"link_type_id = {DUPLICATE_LINK} AND post_id <> related_post_id"
    ).selectExpr("post_id AS source", "related_post_id AS target", "creation_date")
