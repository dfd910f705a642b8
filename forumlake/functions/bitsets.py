"""Exact integer sets stored as 64-bit masks, one per block of 64 consecutive values.

IDs are assigned sequentially, so grouping by block shuffles up to 64 times fewer rows than grouping by ID. Sparse IDs
add no overhead, unlike with Spark's built-in bitmaps, which take 4 kB per block.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, shiftright


def block_index(col_name: str) -> Column:
    """Return the index of the 64-value block that contains an integer."""
    return shiftright(col(col_name).cast("bigint"), 6)


def bit_mask(col_name: str) -> Column:
    """Return the single-bit mask for an integer within its block. Aggregate masks with `bit_or` to build a bitset."""
    return expr(f"shiftleft(1L, int(bigint({col_name}) & 63))")
