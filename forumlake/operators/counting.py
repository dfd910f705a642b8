"""Distinct counts over detail rows that may contain exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    expr,
    isnotnull,
    lit,
    zeroifnull,
)

from forumlake.functions.bitsets import bit_mask, block_index
from forumlake.operators.unions import union_all


def count_distinct_ids(key: str, dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    """Count distinct ids per non-null `key`, with one output column per named DataFrame (0 if it has none).

    All DataFrames share two shuffles. The first is distributed by id and the second carries partial counts, so a hot
    key skews neither.
    """
    labelled = union_all(
        df.select(key, "id", lit(index).alias("kind"))
        for index, df in enumerate(dfs_by_name.values())
    )
    counts = (
        expr(f"count_if(kind = {index})").alias(name)
        for index, name in enumerate(dfs_by_name)
    )
    return labelled.filter(isnotnull(key)).distinct().groupBy(key).agg(*counts)


def profile_ids(
    df: DataFrame, keys: Sequence[str], id_col: str = "id", ranges: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count`, exact `distinct_ids`, and `min_` and `max_` of each `ranges` column for large groups."""
    range_aggs = [
        (f"{agg_fn.__name__}_{column}", agg_fn, column)
        for column in ranges
        for agg_fn in (F.min, F.max)
    ]
    blocks = df.groupBy(*keys, block_index(id_col)).agg(
        count("*").alias("row_count"),
        bit_or(bit_mask(id_col)).alias("present"),
        *(agg_fn(column).alias(name) for name, agg_fn, column in range_aggs),
    )
    return blocks.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        zeroifnull(F.sum(bit_count("present"))).alias("distinct_ids"),
        *(agg_fn(name).alias(name) for name, agg_fn, _ in range_aggs),
    )
