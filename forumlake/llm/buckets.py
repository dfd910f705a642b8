"""Split buckets of 64-bit fingerprints until they are small enough to compare, without losing near-duplicate pairs.

Each row has a `fingerprint` and a `mask`. Rows in the same bucket have the same mask and match on the masked bits. If
two fingerprints differ in at most d bits and the unmasked bits are divided into d + 1 parts, they also match on at
least one part (pigeonhole principle). An oversized bucket can therefore be split recursively into d + 1 sets of smaller
buckets. This terminates because few distinct fingerprints match on nearly all their bits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, struct

from forumlake.operators.skew import skew_join
from forumlake.operators.unions import union_all
from forumlake.sources.scratch import ScratchSpace

FINGERPRINT_BITS = 64
BUCKET_SIZE = 2048

_SAMPLES_PER_FULL_BUCKET = 64


def blocks(num_blocks: int) -> list[range]:
    """Divide the bit positions into `num_blocks` contiguous ranges of nearly equal length."""
    bounds = [i * FINGERPRINT_BITS // num_blocks for i in range(num_blocks + 1)]
    return list(map(range, bounds, bounds[1:]))


def build_bit_mask(*bit_ranges: range) -> int:
    """Return a signed 64-bit integer with the bits in `bit_ranges` set."""
    unsigned = sum(1 << bit for bit_range in bit_ranges for bit in bit_range)
    return int.from_bytes(unsigned.to_bytes(8), signed=True)


def split_oversized_buckets(
    df: DataFrame,
    max_distance: int,
    bucket_size: int,
    scratch: ScratchSpace,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Split buckets down to about `bucket_size` rows at most. Near duplicates that shared a bucket still share one.

    `keys` are additional columns of the bucket key. Bucket sizes are estimated from a sample, which only affects how
    the comparisons are partitioned.
    """
    bucket = struct(*keys, "mask", expr("fingerprint & mask AS bits")).alias("bucket")
    sample_interval = max(1, bucket_size // _SAMPLES_PER_FULL_BUCKET)
    finished_dfs = []
    while True:
        oversized_df, metrics = scratch.save_and_measure(
            df.filter(
                f"pmod(xxhash64(fingerprint), {sample_interval}) = 0 AND bit_count(~mask) > {max_distance}"
            )
            .groupBy(*keys, "mask", expr("fingerprint & mask AS fingerprint"))
            .count()
            .filter(col("count") * sample_interval > bucket_size)
            .select(bucket, expr(_split_mask_sql(max_distance + 1)).alias("masks")),
            buckets=count("*"),
        )
        if not metrics["buckets"]:
            return union_all([*finished_dfs, df])
        joined_df = skew_join(df.select("*", bucket), oversized_df, "bucket", "left")
        finished_dfs.append(joined_df.filter("masks IS NULL").select(*df.columns))
        df = scratch.save(
            joined_df.withColumn("mask", explode("masks")).select(*df.columns)
        )


def _split_mask_sql(num_parts: int) -> str:
    unmasked_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    )
    part_bits = f"filter({unmasked_bits}, (bit, turn) -> turn % {num_parts} = part)"
    refined_mask = (
        f"aggregate({part_bits}, mask, (finer, bit) -> finer | shiftleft(1L, bit))"
    )
    return f"transform(sequence(0, {num_parts - 1}), part -> {refined_mask})"
