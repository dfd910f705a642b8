"""A year-partitioned table with one row per id, into which delivered changes are merged."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from forumlake.operators.ranking import first_per_group
from forumlake.operators.unions import union_all
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse, in_years, with_year

# Stored beside the table's own columns: the change that a row came from, whether that change 'inserted' or 'updated'
# it or the starting row was 'kept', and the row's partition.
METADATA_COLUMNS = ("changed_at", "change_id", "row_state", YEAR_COLUMN)
TARGET_FILE_BYTES = 128 << 20

# A year is fragmented if its files, but for one, are on average this many times smaller than the target.
_FRAGMENTATION_THRESHOLD = 4


class VersionedTable:
    """The view `name` of the tables `<name>_base` and `<name>_deltas`, with `<name>_quarantine` for changes without id.

    Of two changes to an id, the newer has the later `changed_at`, then the higher `change_id`, and any change is newer
    than a starting row. A row is only ever replaced by a newer one, so changes may come late, twice or in any order,
    and a merge that was cut short can simply be run again.

    A merge appends the winning rows to the deltas, so it writes no more than was delivered, and the view hides what
    they replace. Its join does not shuffle the base: the deltas' ids are broadcast while they are few, and a large base
    is bucketed by id. `compact` folds the deltas into the base.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.base_name = f"{name}_base"
        self.deltas_name = f"{name}_deltas"
        self.quarantine_name = f"{name}_quarantine"
        self._base_only = f"SELECT * FROM {{schema}}.{self.base_name}"

    def read(self) -> DataFrame:
        """The current rows, with their bookkeeping columns."""
        return self.warehouse.read(self.name)

    def start(self, rows: DataFrame) -> DataFrame:
        """Replace the table with starting rows, to which no delivery has been applied."""
        unchanged = rows.drop(YEAR_COLUMN).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "CAST(NULL AS bigint) AS change_id",
            "'kept' AS row_state",
        )
        self.warehouse.replace(self.base_name, with_year(unchanged), bucket_by="id")
        self.warehouse.define_view(self.name, self._base_only)
        return self.read()

    def merge(self, changes: DataFrame) -> None:
        """Apply all changes that have an id with one write, as if they had all come in one delivery."""
        self.merge_by_batch(
            changes.withColumn("batch_date", lit(date.max)), [date.max], lambda _: None
        )

    def merge_by_batch(
        self,
        changes: DataFrame,
        batches: Sequence[date],
        merged: Callable[[date], None],
    ) -> None:
        """Apply the deliveries of `batches` in ascending order, calling `merged` after each.

        The winners of all of them are worked out and written beforehand, in one pass over the table's ids and versions.
        """
        self._open_deltas()
        home = self.warehouse.home(self.deltas_name)
        staged = home.new_generation()
        delivered = changes.filter(
            isnotnull("id") & col("batch_date").isin(list(batches))
        )
        winners = _select_effective_changes(self.read(), delivered).hint(
            "rebalance", "batch_date", YEAR_COLUMN
        )
        winners.write.parquet(
            home.folder(staged), partitionBy=["batch_date", YEAR_COLUMN]
        )
        for batch in sorted(batches):
            self.warehouse.adopt(self.deltas_name, staged, f"batch_date={batch}")
            merged(batch)
        home.release(staged)

    def quarantine(self, changes: DataFrame) -> None:
        """Set aside the changes that have no id, each only once."""
        self.warehouse.append_new(
            self.quarantine_name, changes.filter("id IS NULL").distinct(), "change_id"
        )

    def storage(self) -> DataFrame:
        """Per year, the `files` in use, their `bytes`, and the `stored_rows` in them, replaced ones included."""
        tables = (
            [self.base_name, self.deltas_name]
            if self._has_deltas()
            else [self.base_name]
        )
        stored = union_all(
            self.warehouse.read(table).select(
                YEAR_COLUMN, "_metadata.file_path", "_metadata.file_size"
            )
            for table in tables
        )
        per_file = stored.groupBy(stored.columns).count()
        return per_file.groupBy(YEAR_COLUMN).agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("stored_rows"),
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> set[int | None]:
        """Rewrite the years that hold deltas, replaced rows or too many small files, and return them.

        Each gets files of about `target_bytes`, or one for each bucket. The deltas go last, and until then they hide
        every changed row of the base, so readers get the same rows wherever this stops.
        """
        base = self.warehouse.read(self.base_name)
        buckets = self.warehouse.layout(self.base_name).buckets
        years = set()
        storage = {row[YEAR_COLUMN]: row for row in self.storage().collect()}
        if has_deltas := self._has_deltas():
            deltas = self.warehouse.read(self.deltas_name)
            changed = (
                base.join(deltas, "id", "left_semi")
                .select(YEAR_COLUMN)
                .union(deltas.select(YEAR_COLUMN))
            )
            years = {year for (year,) in changed.distinct().collect()}
        for year, held in storage.items():
            if held.files > max(
                1 + _FRAGMENTATION_THRESHOLD * held.bytes / target_bytes, buckets or 0
            ):
                years.add(year)

        if years:
            rows = self.read().filter(in_years(years))
            live_bytes = {
                year: storage[year].bytes * count // storage[year].stored_rows
                for year, count in rows.groupBy(YEAR_COLUMN).count().collect()
            }
            dealt = (
                rows
                if buckets
                else _repartition_by_file_size(rows, live_bytes, target_bytes)
            )
            self.warehouse.replace_partitions(self.base_name, dealt, years)
        if has_deltas:
            self.warehouse.define_view(self.name, self._base_only)
            self.warehouse.create(self.deltas_name, base.schema)
        return years

    def _has_deltas(self) -> bool:
        return self.warehouse.layout(self.name).view != self._base_only

    def _open_deltas(self) -> None:
        if self._has_deltas():
            return
        self.warehouse.create(self.deltas_name, self.read().schema)
        deltas = f"{{schema}}.{self.deltas_name}"
        age = "row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC)"
        self.warehouse.define_view(
            self.name,
            f"""{self._base_only} AS base LEFT ANTI JOIN {deltas} AS deltas ON base.id = deltas.id
                UNION ALL SELECT * EXCEPT (_age) FROM (SELECT *, {age} AS _age FROM {deltas}) WHERE _age = 1""",
        )


def _repartition_by_file_size(
    rows: DataFrame, bytes_of_year: dict[int | None, int], target_bytes: int
) -> DataFrame:
    """Deal each year over as many tasks as it is to have files."""
    counts = {
        year: max(1, round(size / target_bytes)) for year, size in bytes_of_year.items()
    }
    files = coalesce(
        *(
            when(col(YEAR_COLUMN).eqNullSafe(year), count)
            for year, count in counts.items()
        ),
        lit(1),
    )
    return rows.repartitionByRange(
        max(1, sum(counts.values())), YEAR_COLUMN, pmod(xxhash64("id"), files)
    )


def _select_effective_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Each id's newest change in each delivery, if it beats all before it, in the columns of `stored`."""
    version = struct("changed_at", "change_id")
    newest = first_per_group(
        changes, ["id", "batch_date"], [desc("changed_at"), desc("change_id")]
    )
    replaced = stored.join(changes.select("id").distinct(), "id", "left_semi").select(
        "id",
        version.alias("stored_version"),
        (col("row_state") != "inserted").alias("had_starting_row"),
    )
    # At most one row a day is left of an id, however often it changes.
    earlier_days = (
        Window.partitionBy("id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    winners = (
        with_year(newest)
        .join(replaced, "id", "left")
        .withColumn(
            "to_beat", greatest("stored_version", F.max(version).over(earlier_days))
        )
        .filter(isnull("to_beat") | (version > col("to_beat")))
        .withColumn(
            "row_state", when(col("had_starting_row"), "updated").otherwise("inserted")
        )
    )
    return winners.to(stored.withColumn("batch_date", lit(None).cast("date")).schema)
