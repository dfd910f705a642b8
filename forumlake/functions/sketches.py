"""Fixed-size, mergeable sketches for approximate aggregation without shuffling raw values."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

from forumlake.functions import ColumnOrName

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_REGISTER_BITS = 14


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch of at most 16 kB, nearly exact at low cardinality."""
    return hll_sketch_agg(column, _REGISTER_BITS)
