"""Size estimates and configurable thresholds for choosing execution plans. Neither affects results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
MAX_BUCKETS = IntSetting("spark.sql.sources.bucketing.maxBuckets", 100_000)

# DataFrames up to this size may be broadcast, and skip hot key detection.
SMALL_INPUT_BYTES = IntSetting("spark.forumlake.smallInputBytes", 4 << 20)
# Row count at which a key is considered hot and split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.forumlake.hotKeyRows", 100_000)
# Hot key row counts are broadcast if there are at most this many hot keys.
BROADCAST_KEYS = IntSetting("spark.forumlake.broadcastKeys", 100_000)
# Target bucket size for tables bucketed by id.
BUCKET_BYTES = IntSetting("spark.forumlake.bucketBytes", 1 << 30)

# Spark's default size estimate for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`.

    The estimate is based on file sizes and assumes that filters and joins drop no rows.
    """
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is estimated to fit comfortably in a single task."""
    return estimate_size_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def estimate_bucket_count(df: DataFrame) -> int | None:
    """Estimate a bucket count from the total input size of `df`, ignoring inputs of unknown size.

    Returns None if the count is below the default parallelism, which would underutilize the cluster.
    """
    spark = df.sparkSession
    leaves = _get_optimized_plan(df).collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    num_buckets = min(known_bytes // BUCKET_BYTES.of(spark), MAX_BUCKETS.of(spark))
    return num_buckets if num_buckets >= spark.sparkContext.defaultParallelism else None


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
