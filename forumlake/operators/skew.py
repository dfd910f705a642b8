"""Detect hot join keys and salt each in proportion to its row count.

Adaptive query execution splits a skewed join only in some plan shapes, and not when a later step reuses the join's
partitioning. Joins whose key can be a viral post, a bot or null therefore go through `skew_join`.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from forumlake.sizing import BROADCAST_KEYS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS, is_small
from forumlake.sources.scratch import ScratchSpace

_SAMPLES_PER_HOT_KEY = 100
# Salts hash to arbitrary partitions, so several are needed per partition for an even distribution.
_SALTS_PER_SHARE = 4
_SALT, _KEY_ROWS = "_salt", "_key_rows"


@dataclass(frozen=True)
class HotKeys:
    """Hot key statistics: `sizes` lists each `key` and its estimated `rows` (at most `count` keys and `total` rows)."""

    sizes: DataFrame
    count: int
    total: int


def hot_keys(df: DataFrame, key: str) -> HotKeys | None:
    """Find the values of `key`, including null, that have too many rows for one task. Return None if there are none.

    The result only affects partitioning, never which rows are processed, so it is estimated from a sample of the key
    column.
    """
    keys = df.select(col(key).alias("key"))
    if is_small(keys):
        return None
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    estimates = (
        keys.sample(fraction, seed=0)
        .groupBy("key")
        .agg(ceil(F.count("*") / fraction).alias("rows"))
    )
    sizes, metrics = ScratchSpace(df.sparkSession, "hot_keys").save_and_measure(
        estimates.filter(col("rows") >= threshold),
        count=F.count("*"),
        total=F.sum("rows"),
    )
    return HotKeys(sizes, **metrics) if metrics["count"] else None


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, which may be skewed, to `lookup`, which has few rows per key. The result matches a regular join.

    The lookup is broadcast if it is verified to be small. Otherwise hot keys are detected and salted. Detection runs on
    `keys_from` if given: pass the upstream table when `facts` is expensive to compute.
    """
    _validate_join_type(how)
    if is_small(lookup):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(
        facts,
        lookup,
        key,
        hot_keys(facts if keys_from is None else keys_from, key),
        how,
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    skew: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join like `skew_join`, using precomputed hot keys.

    Fact rows with a hot key are salted by row hash, and only those keys' lookup rows are replicated. Select just the
    required columns of `facts`, and either include an id or aggregate first: identical rows get the same salt.
    """
    _validate_join_type(how)
    if skew is None:
        return facts.join(lookup, key, how)

    spark = facts.sparkSession
    max_salts = _SALTS_PER_SHARE * SHUFFLE_PARTITIONS.of(spark)
    target_salts = coalesce(
        ceil(_SALTS_PER_SHARE * col(_KEY_ROWS) / HOT_KEY_ROWS.of(spark)), lit(1)
    )
    num_salts = when(isnull(key), max_salts).otherwise(
        least(target_salts, lit(max_salts))
    )
    salted = _with_hot_key_row_count(facts, key, skew).withColumn(
        _SALT, pmod(F.hash(*_deterministic_columns(facts)), num_salts)
    )
    replicated = _with_hot_key_row_count(lookup.filter(isnotnull(key)), key, skew)
    replicated = replicated.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop(_KEY_ROWS)
        .join(replicated.drop(_KEY_ROWS), [key, _SALT], how)
        .drop(_SALT)
    )


def _with_hot_key_row_count(df: DataFrame, key: str, skew: HotKeys) -> DataFrame:
    """Add the estimated row count of each row's key, or null if the key is not hot."""
    limit = BROADCAST_KEYS.of(df.sparkSession)
    if skew.count <= limit:
        return df.join(broadcast(skew.sizes.toDF(key, _KEY_ROWS)), key, "left")
    # Fewer than `limit` keys can each exceed total / limit rows. Salt those in the join that looks up all row counts.
    hottest_keys = replace(
        skew, sizes=skew.sizes.filter(col("rows") > skew.total / limit), count=limit
    )
    with_counts = salted_join(
        df, skew.sizes.toDF(key, "_fetched_rows"), key, hottest_keys, "left"
    )
    return with_counts.withColumnRenamed("_fetched_rows", _KEY_ROWS)


def _deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns that are safe to hash into a salt.

    A retried task must give each row the same salt, but may sum floats or build arrays in a different order.
    """
    return [
        name
        for name, sql_type in df.dtypes
        if not re.search("float|double|array|map", sql_type)
    ]


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A '{how}' join would repeat the copied lookup rows")
