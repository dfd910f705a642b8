"""Exact percentiles of large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, shiftright, when

from forumlake.functions.numbers import quotient

_BUCKET_BITS = 14


def exact_percentiles(
    histogram: DataFrame, key: str, value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, with one output column per entry in `percentiles`.

    `histogram` has one row per key and integer value, with its `count`. Spark's built-in exact percentile holds a whole
    group in memory. This instead locates the coarse bucket containing each target rank, then sorts only that bucket's
    distinct values (at most 16,384).
    """
    bucketed = histogram.filter(isnotnull(value_col)).withColumn(
        "bucket", shiftright(value_col, _BUCKET_BITS)
    )
    key_window = Window.partitionBy(key)
    target_ranks = (
        bucketed.groupBy(key, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("rank", quotient(expr("total * percent + 99"), 100) - col("below"))
        .filter("rank BETWEEN 1 AND size")
        .select(key, "bucket", "percent", "rank")
    )
    candidates = (
        bucketed.join(target_ranks, [key, "bucket"])
        .withColumn(
            "seen",
            F.sum("count").over(
                Window.partitionBy(key, "bucket", "percent").orderBy(value_col)
            ),
        )
        .filter("seen >= rank")
    )
    return candidates.groupBy(key).agg(
        *(
            F.min(when(col("percent") == pct, col(value_col))).alias(name)
            for name, pct in percentiles.items()
        )
    )
