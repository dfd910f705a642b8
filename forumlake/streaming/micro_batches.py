"""Micro-batch processing utilities shared by the streaming jobs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forumlake.functions.times import month_start
from forumlake.sources.warehouse import MONTH_COLUMN, Warehouse, with_month


def process_available(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call `process_batch` on each micro-batch of the currently available data, then stop.

    The checkpoint is stored under the warehouse location, so the next call with the same `name` resumes from it.
    """
    (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


@dataclass(frozen=True)
class DateRanges:
    """A set of dates, stored in `runs` as sorted, inclusive (start, end) ranges that are disjoint and non-adjacent."""

    runs: tuple[tuple[date, date], ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build ranges from the min and max of the date `column` in each month.

        Grouping by month means an isolated late row adds a single day rather than every day since.
        """
        bounds = df.groupBy(month_start(column)).agg(
            F.min(column).alias("first"), F.max(column).alias("last")
        )
        return cls.covering(bounds.select("first", "last").collect())

    @classmethod
    def covering(cls, ranges: Iterable[tuple[date, date]]) -> Self:
        """Return the union of `ranges`, merging those that overlap or are adjacent."""
        merged = []
        for start, end in sorted(ranges):
            if merged and (start - merged[-1][1]).days <= 1:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return cls(tuple(merged))

    def __bool__(self) -> bool:
        return bool(self.runs)

    @property
    def months(self) -> set[int]:
        month_ranges = (
            range(month_partition_value(start), month_partition_value(end) + 1)
            for start, end in self.runs
        )
        return {
            month
            for month_range in month_ranges
            for month in month_range
            if 1 <= month % 100 <= 12
        }

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Return the ranges extended by `before` days at the start and `after` days at the end."""
        return self.covering(
            (add_days_clamped(start, -before), add_days_clamped(end, after))
            for start, end in self.runs
        )

    def in_months(self) -> Column:
        """Return a partition filter for the months that overlap these ranges."""
        return expr(f"{MONTH_COLUMN} IN ({', '.join(map(str, sorted(self.months)))})")

    def holds(self, column: str) -> Column:
        """Return a predicate matching rows whose date `column` is within these ranges.

        The table must be partitioned by the month of `column`. The predicate prunes both partitions and row groups.
        """
        range_filter = " OR ".join(
            f"{column} >= DATE '{start}' AND {column} <= DATE '{end}'"
            for start, end in self.runs
        )
        return self.in_months() & expr(range_filter)


def append_new_events(
    warehouse: Warehouse, table: str, events: DataFrame
) -> DateRanges:
    """Append events with a new `id` to a state table and return the date ranges covered by `events`.

    The `day` column must be non-null. Duplicates share the same day, so deduplication only scans those dates.
    """
    if date_ranges := DateRanges.of(events, "day"):
        warehouse.append_new(
            table,
            with_month(events.distinct(), "day"),
            "id",
            search=date_ranges.holds("day"),
        )
    return date_ranges


def replace_days(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    column: str,
    date_ranges: DateRanges,
) -> None:
    """Overwrite `date_ranges` in a result table with the rows of `df` whose date `column` is within those ranges."""
    unchanged = warehouse.read(table).filter(
        date_ranges.in_months() & ~date_ranges.holds(column)
    )
    recomputed = with_month(df, column).filter(date_ranges.holds(column))
    warehouse.replace_partitions(
        table, unchanged.unionByName(recomputed), date_ranges.months
    )


def month_partition_value(day: date) -> int:
    """Return the month partition value (YYYYMM) for a date."""
    return 100 * day.year + day.month


def add_days_clamped(day: date, days: int) -> date:
    """Add `days`, clamping to `date.min` and `date.max`, which sources use as sentinels for 'unknown' and 'never'."""
    return date.fromordinal(
        min(max(day.toordinal() + days, date.min.toordinal()), date.max.toordinal())
    )
