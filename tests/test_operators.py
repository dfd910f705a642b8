"""Tests that skew-safe operators match brute-force results and distribute hot keys evenly across partitions."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from forumlake.operators.counting import profile_ids
from forumlake.operators.itemsets import add_item, item_pairs
from forumlake.operators.kmeans import fit_centres
from forumlake.operators.quantiles import exact_percentiles
from forumlake.operators.ranking import rank_descending, top_per_group
from forumlake.operators.skew import hot_keys, skew_join
from forumlake.operators.timelines import Timeline
from forumlake.session import configured
from forumlake.sizing import BROADCAST_KEYS, SHUFFLE_PARTITIONS
from forumlake.sources.literals import literal_table
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_hot_keys_are_detected(skewed, as_if_huge):
    assert {row.key for row in hot_keys(skewed, "key").sizes.collect()} == {0, None}


def test_hot_key_detection_skips_small_inputs(skewed):
    assert hot_keys(skewed, "key") is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, as_if_huge, how):
    lookup = literal_table(
        spark,
        [(0, "hot"), (0, "again"), (4, "cold"), (None, "null")],
        "key bigint, label string",
    )
    assert_same_rows(
        skew_join(skewed, lookup, "key", how).collect(),
        skewed.join(lookup, "key", how).collect(),
    )


def test_skew_join_distributes_hot_keys_evenly(spark, skewed, as_if_huge):
    joined = skew_join(
        skewed, spark.range(3000).selectExpr("id AS key", "id AS label"), "key", "left"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.4 * sum(
        partition_sizes
    ) / len(partition_sizes)


@pytest.mark.parametrize(
    "broadcast_keys", [100_000, 50], ids=["hot keys broadcast", "too many to broadcast"]
)
def test_skew_join_salts_every_hot_key_by_row_count(spark, as_if_huge, broadcast_keys):
    facts = spark.range(60_000).selectExpr("id", "if(id < 36000, id % 1200, -1) AS key")
    lookup = spark.range(-1, 1200).selectExpr("id AS key", "2 * id AS label")
    with configured(spark, SHUFFLE_PARTITIONS.name, "48"), configured(
        spark, BROADCAST_KEYS.name, broadcast_keys
    ):
        joined = (
            skew_join(facts, lookup, "key")
            .select("key", "label", spark_partition_id())
            .collect()
        )
    partitions_per_key = Counter(key for key, _, _ in set(joined))
    assert len(joined) == 60_000 and all(label == 2 * key for key, label, _ in joined)
    assert (
        partitions_per_key.pop(-1) > 40
        and len(partitions_per_key) == 1200
        and 4
        < min(partitions_per_key.values())
        <= max(partitions_per_key.values())
        <= 24
    )


def test_salts_are_stable_under_float_rounding_differences_on_retry(
    spark, skewed, as_if_huge
):
    def get_partition_assignments(total):
        joined = skew_join(
            skewed.withColumn("total", lit(total)), spark.range(9).toDF("key"), "key"
        )
        return joined.select("id", spark_partition_id()).collect()

    assert_same_rows(
        get_partition_assignments(0.1 + 0.2 + 0.3),
        get_partition_assignments(0.3 + 0.2 + 0.1),
    )


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("sliced", [False, True])
def test_timeline_lag_and_row_number_match_sorted_reference(spark, as_if_huge, sliced):
    rng = random.Random(0)
    rows = [
        (rng.choice([5, 5, 5, rng.randrange(10)]), rng.randrange(4), event_id)
        for event_id in range(300)
    ]
    timeline = Timeline("key", ("time", "id"), sliced)
    events = literal_table(spark, rows, "key bigint, time int, id bigint")
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        ordered = list(group)
        expected += [
            (*row, ordered[index - 1][2] if index else None, index + 1)
            for index, row in enumerate(ordered)
        ]

    actual = timeline.with_position(
        timeline.with_previous(events, "id", "previous"), "position"
    )
    assert_same_rows(
        actual.select("key", "time", "id", "previous", "position").collect(), expected
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top = top_per_group(skewed, ["key"], [desc("id")], 2)
    assert [
        row.id for row in top.filter("key = 0").orderBy("list_position").collect()
    ] == [2997, 2994]
    top.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_ranks_are_shared_by_ties_and_continue_across_buckets(spark):
    values = [1, 5, 5, 12, 19, 19, 19, 40]
    df = literal_table(spark, [(value,) for value in values], "value int")
    ranked = rank_descending(df, col("value"), expr("value DIV 10"), "rank")
    assert_same_rows(
        ranked.collect(),
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [int(10 ** rng.uniform(0, 8)) for _ in range(size)]
        for size in (1, 2, 9, 10, 11, 500)
    }
    df = literal_table(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key int, value bigint",
    )
    percentiles = {"low": 1, "middle": 50, "high": 90, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    actual = exact_percentiles(
        df.groupBy("key", "value").count(), "key", "value", percentiles
    )
    assert_same_rows(actual.collect(), expected)


def test_item_combinations_match_itertools(spark):
    item_lists = [None, [], ["a"], ["d", "b", "a", "c", "e"]]
    df = literal_table(spark, [(items,) for items in item_lists], "items array<string>")
    pairs = item_pairs(df, col("items"), "x", "y")
    assert_same_rows(
        pairs.select("x", "y").collect(), list(itertools.combinations("abcde", 2))
    )
    assert_same_rows(
        add_item(pairs, "z").select("x", "y", "z").collect(),
        list(itertools.combinations("abcde", 3)),
    )


def test_id_profiles_are_exact_at_block_and_int64_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 31, 32, 63, 63, 64, 2**32, 2**63 - 1, None]
    df = literal_table(
        spark,
        [*(("mixed", row_id) for row_id in ids), ("none", None)],
        "key string, id bigint",
    )
    expected = [("mixed", 14, 11, -(2**63), 2**63 - 1), ("none", 1, 0, None, None)]
    assert_same_rows(profile_ids(df, ["key"], ranges=["id"]).collect(), expected)


def test_kmeans_returns_weighted_centroids_by_descending_weight(spark):
    weighted_points = [
        ([0.0, 0.0], 3),
        ([0.0, 2.0], 1),
        ([50.0, 0.0], 9),
        ([0.0, 90.0], 1),
        ([2.0, 90.0], 1),
    ]
    df = literal_table(spark, weighted_points, "point array<double>, weight bigint")
    assert fit_centres(df, 3) == [[50.0, 0.0], [0.0, 0.5], [1.0, 90.0]]
