"""Window functions over a key's rows, such as a post's history, when one key may be too large for a single task."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lag,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from forumlake.operators.skew import hot_keys
from forumlake.sources.scratch import materialize

_SLICE, _CARRIED = "_slice", "_carried"


@dataclass(frozen=True)
class Timeline:
    """Skew-tolerant `lag` and `row_number`, partitioned by `key` and sorted by an `order` with no ties or nulls.

    Without hot keys these are regular window functions. With hot keys, rows are range-partitioned by key and order into
    evenly sized slices. Each slice is windowed independently, and state is carried across slice boundaries through a
    table with at most one row per slice.
    """

    key: str
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(cls, events: DataFrame, key: str, *order: str) -> Self:
        """Create a timeline, enabling slicing if `events` has hot keys."""
        return cls(key, order, sliced=hot_keys(events, key) is not None)

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's `value_col`, or null for a key's first row. `value_col` must not contain nulls."""
        if not self.sliced:
            return df.withColumn(output_col, lag(value_col).over(self._window()))
        slices = self._slices(df)
        last_row = F.max(struct(self.key, *self.order, col(value_col).alias(_CARRIED)))
        last_rows = slices.groupBy(_SLICE).agg(last_row.alias("last"))
        prev_last = lag("last").over(Window.orderBy(_SLICE))
        boundaries = last_rows.select(
            _SLICE,
            prev_last[self.key].alias(self.key),
            prev_last[_CARRIED].alias(_CARRIED),
        )
        prev_value = coalesce(lag(value_col).over(self._window(_SLICE)), _CARRIED)
        return (
            self._carry(slices, boundaries)
            .withColumn(output_col, prev_value)
            .drop(_SLICE, _CARRIED)
        )

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        if not self.sliced:
            return df.withColumn(
                output_col, row_number().over(self._window()).cast("bigint")
            )
        slices = self._slices(df)
        preceding_slices = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        boundaries = (
            slices.groupBy(self.key, _SLICE)
            .count()
            .select(
                self.key, _SLICE, F.sum("count").over(preceding_slices).alias(_CARRIED)
            )
            .filter(isnotnull(_CARRIED))
        )
        position = zeroifnull(_CARRIED) + row_number().over(self._window(_SLICE))
        return (
            self._carry(slices, boundaries)
            .withColumn(output_col, position)
            .drop(_SLICE, _CARRIED)
        )

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *extra_partition_cols).orderBy(*self.order)

    def _slices(self, df: DataFrame) -> DataFrame:
        # Materialize so both consumers see the same range boundaries; Spark resamples them on each evaluation.
        partitioned = df.repartitionByRange(self.key, *self.order)
        return materialize(
            partitioned.withColumn(_SLICE, spark_partition_id()), "slices"
        )

    def _carry(self, slices: DataFrame, boundaries: DataFrame) -> DataFrame:
        # Only a slice's first key can continue from earlier slices, so `boundaries` has at most one row per partition.
        return slices.join(broadcast(boundaries), [self.key, _SLICE], "left")
