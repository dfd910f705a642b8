"""Management of the Parquet tables in a catalog schema."""

import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, month
from pyspark.sql.types import StructType

from forumlake.sizing import estimate_bucket_count
from forumlake.sources import files
from forumlake.sources.layouts import LAYOUTS_FOLDER, TableLayout, TableDirectory
from forumlake.sources.scratch import run_folder, unique_name

YEAR_COLUMN = "creation_year"
# The month as a yyyyMM integer, e.g. 201112.
MONTH_COLUMN = "creation_month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Multiple row groups per file let Spark split files evenly across tasks, which keeps file sizes even over many rewrites.
_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_TEMPORARY_SCHEMAS: set[str] = set()

Years = Collection[int | None]


def with_year(df: DataFrame, time_column: str = "creation_date") -> DataFrame:
    """Add the year partition column. Rows with a null timestamp go to the null partition."""
    return df.withColumn(YEAR_COLUMN, F.year(time_column))


def with_month(df: DataFrame, time_column: str) -> DataFrame:
    """Add the month partition column, for tables whose recent data is read or overwritten often."""
    return df.withColumn(MONTH_COLUMN, 100 * F.year(time_column) + month(time_column))


def in_years(years: Years) -> Column:
    """Build a partition pruning filter for the given years. None selects the null partition."""
    year_filter = col(YEAR_COLUMN).isin([year for year in years if year is not None])
    return year_filter | isnull(YEAR_COLUMN) if None in years else year_filter


@contextmanager
def dropping_temporary_warehouses(spark: SparkSession) -> Iterator[None]:
    """On exit, drop the temporary warehouses created in the `with` block, including their files."""
    existing_schemas = set(_TEMPORARY_SCHEMAS)
    try:
        yield
    finally:
        for schema in _TEMPORARY_SCHEMAS - existing_schemas:
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
            _TEMPORARY_SCHEMAS.remove(schema)


class Warehouse:
    """Reads and writes the tables of a schema, creating the schema if it does not exist.

    Each table has its own directory under the schema's location. A table that has a `creation_year` or a
    `creation_month` column is partitioned by it. Writes do not shuffle by year, so skew between years adds no
    cost. The catalog is pointed at new files only after they are fully written.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = _validate_identifier(schema)
        is_new = not spark.catalog.databaseExists(schema)
        if is_new:
            location_clause = (
                f"LOCATION {_quote_sql_string(str(location))}" if location else ""
            )
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")
        self.location = spark.catalog.getDatabase(schema).locationUri.rstrip("/")
        if is_new:
            self._register_stored_tables()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared storage. Its files are deleted on application exit."""
        name = unique_name("warehouse")
        _TEMPORARY_SCHEMAS.add(name)
        return cls(spark, name, f"{run_folder(spark)}/{name}")

    @contextmanager
    def selected(self) -> Iterator[None]:
        """Temporarily make this the session's current schema, so that SQL can use unqualified table names."""
        previous_schema = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.schema)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_schema)

    def qualified(self, table: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema}.{_validate_identifier(table)}"

    def home(self, table: str) -> TableDirectory:
        """Return the table's root directory."""
        return TableDirectory(
            self.spark, f"{self.location}/{_validate_identifier(table)}"
        )

    def folder(self, table: str) -> str:
        """Return the path of the generation written by the table's last full overwrite."""
        return self.home(table).folder(self.layout(table).generation)

    def tables(self) -> list[str]:
        """Return the sorted names of the schema's persistent tables and views."""
        catalog_entries = self.spark.sql(f"SHOW TABLES IN {self.schema}").collect()
        return sorted(
            table.tableName for table in catalog_entries if not table.isTemporary
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def layout(self, table: str) -> TableLayout:
        """Return the table's current layout: columns, partitioning, bucketing and data locations."""
        if layout := self.home(table).layout():
            return layout
        raise FileNotFoundError(f"Schema {self.schema} has no table {table}")

    def unused_folders(self) -> list[str]:
        """List orphaned directories from earlier runs. Deleting them is left to the warehouse's owner."""
        tables = files.names(self.spark, f"{self.location}/_claims/*")
        return [path for table in tables for path in self.home(table).unused()]

    def sql(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        """Run SQL against this schema. Table names can be unqualified, and `{name}` refers to one of `dataframes`."""
        with self.selected():
            return self.spark.sql(statement, **dataframes)

    def replace(
        self,
        table: str,
        df: DataFrame,
        bucket_by: str | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, which may read from the same table, and return the new contents.

        A large table is bucketed by the unique column `bucket_by`: shuffling on write avoids a shuffle in joins on it.
        A `label` marks the write as a release and retains the previous version for `roll_back`.
        """
        table_dir = self._claim(table)
        num_buckets = bucket_by and estimate_bucket_count(df)
        layout = _build_layout(
            df.schema, table_dir, bucket_by=bucket_by, buckets=num_buckets, label=label
        )
        if label and (old_layout := table_dir.layout()):
            layout = replace(
                layout, previous=asdict(replace(old_layout, previous=None))
            )
        self._write(df, layout, table_dir.folder(layout.generation))
        self._switch(table, layout)
        return self.read(table)

    def roll_back(self, table: str) -> None:
        """Restore the table to the version before its last release."""
        if not (previous := self.layout(table).previous):
            raise FileNotFoundError(f"Table {table} has no earlier release")
        self._switch(table, TableLayout(**previous))

    def create(self, table: str, schema: StructType | str) -> None:
        """Create an empty table, replacing any existing one. Later writes must conform to `schema`."""
        table_dir = self._claim(table)
        layout = _build_layout(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema, table_dir
        )
        files.make_folder(self.spark, table_dir.folder(layout.generation))
        self._switch(table, layout)

    def create_if_missing(self, table: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.create(table, schema)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. `{schema}` in `query` is replaced with this schema's name."""
        self._claim(name)
        self._switch(name, TableLayout(view=query))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Creates the table if it does not exist."""
        if self.exists(table):
            self.adopt(table, self.stage(table, df))
        else:
            self.replace(table, df)

    def append_new(
        self, table: str, df: DataFrame, key: str, search: Column | None = None
    ) -> None:
        """Idempotently append the rows whose key is not already in the table.

        `df` must be unique on `key`. `search` limits which existing rows are scanned for matching keys.
        """
        if self.exists(table):
            existing_df = (
                self.read(table) if search is None else self.read(table).filter(search)
            )
            df = df.join(existing_df.select(key), key, "left_anti")
        self.append(table, df)

    def stage(self, table: str, df: DataFrame) -> str:
        """Write `df` in the table's layout to a staging generation, invisible to readers, and return its name."""
        table_dir = self.home(table)
        layout = self.layout(table)
        generation = table_dir.new_generation()
        schema = StructType.fromDDL(layout.columns)
        self._write(
            df.select(*(f"`{name}`" for name in schema.names)).to(schema),
            layout,
            table_dir.folder(generation),
        )
        return generation

    def adopt(self, table: str, generation: str, subdir: str = "") -> None:
        """Move the files of a staged generation, or of its `subdir`, into the table. Safe to retry."""
        table_dir = self.home(table)
        layout = self.layout(table)
        staging_dir = f"{table_dir.folder(generation)}/{subdir}".rstrip("/")
        moves = {staging_dir: table_dir.folder(layout.generation)}
        if layout.partition_by:
            partitions = files.names(
                self.spark, f"{staging_dir}/{layout.partition_by}=*"
            )
            self._add_partitions(table, layout, partitions)
            moves = {
                f"{staging_dir}/{name}": table_dir.partition_folder(layout, name)
                for name in partitions
            }
        for source, target in moves.items():
            # A task reuses the same file name in every subdirectory, so add a prefix to avoid collisions.
            files.move_files(
                self.spark,
                f"{source}/*.parquet",
                target,
                subdir and f"{subdir.rpartition('=')[2]}-",
            )
        table_dir.release(generation, subdir)
        self._refresh(table, layout)

    def replace_partitions(
        self, table: str, df: DataFrame, values: Collection[int | None]
    ) -> None:
        """Overwrite the partitions with the given `values` with `df`, leaving all other files untouched.

        All rows of `df` must belong to those partitions. `df` may read from the same table.
        """
        table_dir = self.home(table)
        old_layout = self.layout(table)
        generation = self.stage(table, df)
        qualified_name = self.qualified(table)
        targets = {
            f"{old_layout.partition_by}={_NULL_PARTITION if value is None else int(value)}"
            for value in values
        }
        layout = replace(
            old_layout, moved=old_layout.moved | dict.fromkeys(targets, generation)
        )
        old_partitions = targets.intersection(table_dir.partitions(old_layout))
        new_partitions = targets.intersection(table_dir.partitions(layout))
        table_dir.record(layout)

        self._add_partitions(table, layout, new_partitions)
        for partition in old_partitions:
            location_clause = f"{_partition_sql(partition)} SET LOCATION {_quote_sql_string(table_dir.partition_folder(layout, partition))}"
            action = (
                location_clause
                if partition in new_partitions
                else f"DROP IF EXISTS {_partition_sql(partition)}"
            )
            self.spark.sql(f"ALTER TABLE {qualified_name} {action}")
        self._refresh(table, layout)
        for partition in old_partitions:
            table_dir.release(old_layout.generation_of(partition), partition)
        for stale_generation in old_layout.generations() - layout.generations():
            table_dir.release(stale_generation)

    def _claim(self, table: str) -> TableDirectory:
        """Mark the table's directory as warehouse-owned. Rejects an existing unowned directory, such as source data."""
        marker_path = f"{self.location}/_claims/{_validate_identifier(table)}"
        table_dir = self.home(table)
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, table_dir.path):
                raise FileExistsError(
                    f"{table_dir.path} was not made by this warehouse and won't be written to"
                )
            files.write_text(self.spark, marker_path, "")
        return table_dir

    def _write(self, df: DataFrame, layout: TableLayout, path: str) -> None:
        if layout.partition_by == MONTH_COLUMN:
            # Rebalance to avoid writing one file per task per month. Large months are still split across tasks.
            df = df.hint("rebalance", MONTH_COLUMN)
        if not layout.buckets:
            df.write.options(**_WRITE_OPTIONS).parquet(
                path, partitionBy=layout.partition_by
            )
            return
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        staging_table = self.qualified(unique_name("buckets"))
        writer = df.repartition(layout.buckets, layout.bucket_by).write.bucketBy(
            layout.buckets, layout.bucket_by
        )
        writer.saveAsTable(
            staging_table,
            "parquet",
            partitionBy=layout.partition_by,
            path=path,
            **_WRITE_OPTIONS,
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _switch(self, table: str, layout: TableLayout) -> None:
        table_dir = self.home(table)
        old_layout = table_dir.layout()
        table_dir.record(layout)
        self._register(
            table, layout, old_layout if old_layout and self.exists(table) else None
        )
        for generation in (
            old_layout.generations() - layout.generations() if old_layout else ()
        ):
            table_dir.release(generation)

    def _register(
        self, table: str, layout: TableLayout, old_layout: TableLayout | None = None
    ) -> None:
        """Register `layout` in the catalog. Views, and unpartitioned tables with unchanged DDL, update atomically."""
        name = self.qualified(table)
        table_dir = self.home(table)
        update_in_place = (
            old_layout
            and old_layout.to_sql() == layout.to_sql()
            and not layout.partition_by
        )
        if old_layout and not update_in_place:
            self.spark.sql(f"DROP {'VIEW' if old_layout.view else 'TABLE'} {name}")
        if layout.view:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {layout.view.format(schema=self.schema)}"
            )
            return
        statement = (
            f"ALTER TABLE {name} SET"
            if update_in_place
            else f"CREATE TABLE {name} {layout.to_sql()}"
        )
        self.spark.sql(
            f"{statement} LOCATION {_quote_sql_string(table_dir.folder(layout.generation))}"
        )
        self._add_partitions(table, layout, table_dir.partitions(layout))
        self._refresh(table, layout)

    def _add_partitions(
        self, table: str, layout: TableLayout, partitions: Iterable[str]
    ) -> None:
        paths = {
            name: self.home(table).partition_folder(layout, name) for name in partitions
        }
        if partition_specs := " ".join(
            f"{_partition_sql(name)} LOCATION {_quote_sql_string(path)}"
            for name, path in paths.items()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partition_specs}"
            )

    def _refresh(self, table: str, layout: TableLayout) -> None:
        """Invalidate the cached file listing. Analyze a partitioned table, or Spark assumes its size is unbounded."""
        self.spark.catalog.refreshTable(self.qualified(table))
        if layout.partition_by:
            self.spark.sql(
                f"ANALYZE TABLE {self.qualified(table)} COMPUTE STATISTICS NOSCAN"
            )

    def _register_stored_tables(self) -> None:
        """Register tables committed by earlier sessions, so they are available without a persistent metastore."""
        tables = (
            path.split("/")[-2]
            for path in files.glob_paths(
                self.spark, f"{self.location}/*/{LAYOUTS_FOLDER}"
            )
        )
        layouts = {
            table: layout for table in tables if (layout := self.home(table).layout())
        }
        for table in sorted(layouts, key=lambda name: bool(layouts[name].view)):
            self._register(table, layouts[table])


def _build_layout(
    schema: StructType, table_dir: TableDirectory, **settings
) -> TableLayout:
    partition_by = next(
        (column for column in (MONTH_COLUMN, YEAR_COLUMN) if column in schema.names),
        None,
    )
    return TableLayout(
        schema.toNullable().toDDL(),
        partition_by,
        generation=table_dir.new_generation(),
        **settings,
    )


def _partition_sql(partition: str) -> str:
    return f"PARTITION ({partition.replace(_NULL_PARTITION, 'NULL')})"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"'{name}' is not a valid schema or table name")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
