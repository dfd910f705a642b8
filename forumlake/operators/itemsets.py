"""Generate item combinations from a short array in each row, such as a question's tags.

Combinations are extended one item at a time within the row's own task, without a self-join. Callers prune candidates
between steps, as in the Apriori algorithm, so even an unusually long array stays tractable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode, sort_array


def start_combinations(df: DataFrame, items: Column) -> DataFrame:
    """Initialise each row with the empty combination of `items`, an array without duplicates."""
    return df.withColumns({"_items": sort_array(items), "_passed": lit(0)})


def add_item(combinations: DataFrame, output_col: str) -> DataFrame:
    """Extend each combination with every subsequent item, stored in `output_col`. Items are in ascending order."""
    remaining_items = expr("slice(_items, _passed + 1, size(_items) - _passed)")
    extended = combinations.select(
        "*", posexplode(remaining_items).alias("_skipped", output_col)
    )
    return extended.withColumn("_passed", expr("_passed + _skipped + 1")).drop(
        "_skipped"
    )


def item_pairs(
    df: DataFrame, items: Column, first_col: str, second_col: str
) -> DataFrame:
    """Explode each row into one row per pair of its items, with `first_col` < `second_col`."""
    return add_item(add_item(start_combinations(df, items), first_col), second_col)
