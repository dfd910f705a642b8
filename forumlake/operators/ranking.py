"""Ranking operators that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from forumlake.functions import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    position_col: str = "list_position",
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `position_col`.

    Spark pushes the filter down as a window group limit before the shuffle, so each task emits at most `n` rows per
    group, regardless of group size.
    """
    ranked = df.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(position_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def rank_descending(
    df: DataFrame, value: Column, bucket: Column, output_col: str
) -> DataFrame:
    """Add each row's global rank: 1 plus the number of rows with a greater `value`.

    `bucket` must be non-decreasing in `value` and have low cardinality. Buckets are ranked independently and in
    parallel; only their row counts go to a single task. `df` is read twice, so materialize it first if it is expensive.
    """
    bucketed = df.withColumn("_band", bucket)
    offset = F.sum("count").over(Window.orderBy(desc("_band"))) - col("count")
    offsets = bucketed.groupBy("_band").count().select("_band", offset.alias("_above"))
    rank = col("_above") + F.rank().over(
        Window.partitionBy("_band").orderBy(value.desc())
    )
    return (
        bucketed.join(offsets, "_band")
        .withColumn(output_col, rank.cast("int"))
        .drop("_band", "_above")
    )
