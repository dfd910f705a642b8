"""Recommend the best-performing post types in each new user's location."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, nullif, when

from forumlake.engagement.velocity import (
    post_type_sort_order,
    mean_velocity,
    score_posts,
    velocity_per_type,
)
from forumlake.operators.ranking import top_per_group
from forumlake.operators.skew import skew_join
from forumlake.sources.scratch import materialize
from forumlake.users.activity import filter_new_users

NUM_RECOMMENDATIONS = 3
# An empty location is treated as null, so the empty string is a safe sentinel key for the global ranking.
_GLOBAL_LOCATION_KEY = ""


def recommend_post_types(
    users: DataFrame,
    fact_posts: DataFrame,
    as_of: datetime,
    size: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """For each user in their first week, return the post types with the highest mean velocity in their location.

    Falls back to the global ranking if the user's location has no scored posts.
    """
    users_with_location = users.withColumn(
        "place", nullif("user_location", lit(_GLOBAL_LOCATION_KEY))
    )
    scored_posts = score_posts(fact_posts.filter("post_type IS NOT NULL"), as_of)
    posts_with_location = skew_join(
        scored_posts.select("id", "owner_user_id", "post_type", "velocity_cents"),
        users_with_location.selectExpr("id AS owner_user_id", "place"),
        "owner_user_id",
        "left",
    ).withColumn("list_name", explode(array("place", lit(_GLOBAL_LOCATION_KEY))))
    velocity_stats = velocity_per_type(
        posts_with_location.filter("list_name IS NOT NULL"), "list_name"
    )
    rankings = materialize(
        top_per_group(velocity_stats, ["list_name"], post_type_sort_order(), size),
        "type_lists",
    )

    new_users = filter_new_users(users_with_location, as_of).selectExpr(
        "id AS user_id", "place"
    )
    locations_with_ranking = rankings.filter("list_position = 1").selectExpr(
        "list_name AS place", "list_name"
    )
    assignments = skew_join(new_users, locations_with_ranking, "place", "left").fillna(
        _GLOBAL_LOCATION_KEY, "list_name"
    )
    return skew_join(assignments, rankings, "list_name").select(
        "user_id",
        "list_position",
        "post_type",
        mean_velocity("posts").alias("avg_velocity"),
        when(col("list_name") == _GLOBAL_LOCATION_KEY, "overall")
        .otherwise("location")
        .alias("list_source"),
    )
