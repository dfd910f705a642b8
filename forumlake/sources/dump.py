"""Read a raw Parquet dump, in batch or as a stream, from a path or an object-store URL."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from forumlake.functions.times import epoch_nanos, moment, timestamp_to_nanos
from forumlake.operators.unions import union_all
from forumlake.session import map_concurrently
from forumlake.sources import files
from forumlake.sources.footers import group_by_schema
from forumlake.sources.literals import literal_table
from forumlake.sources.schemas import DUMP_TABLES, SOURCES, Source

BATCH_BYTES = 100 << 30
_YEAR_GLOB = "[0-9][0-9][0-9][0-9]"


class SchemaError(ValueError):
    """Raised when a source's files cannot be loaded as one table with the declared schema."""


class MissingColumnsError(SchemaError):
    """Raised when a source file is missing declared columns."""


class Dump:
    """Reader for the source tables under one root path.

    Table `posts` may be the file or directory `raw_posts.parquet`, `raw_posts`, `posts.parquet` or `posts`. A directory
    may be partitioned by year, as `2008.parquet`, `2008/` or `year=2008/`. File listings are cached on first use, so
    all batch reads through one `Dump` see the same rows. `path_overrides` gives the paths of tables outside the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        path_overrides: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._paths = dict(path_overrides or {})
        self._scans: dict[str, list[DataFrame]] = {}

    def find(self, name: str) -> str | None:
        """Return the path of a source table, or None if it is not found."""
        for entry in (f"raw_{name}.parquet", f"{name}.parquet", f"raw_{name}", name):
            if name not in self._paths and files.exists(
                self.spark, path := f"{self.root}/{entry}"
            ):
                self._paths[name] = path
        return self._paths.get(name)

    def locate(self, name: str) -> str:
        """Return the path of a source table, or raise FileNotFoundError."""
        if path := self.find(name):
            return path
        raise FileNotFoundError(f"No source for table '{name}' under {self.root}")

    def file_schemas(self) -> dict[str, list[StructType]]:
        """Return the distinct file schemas of each of the seven dump tables, with their original column names."""
        scans_per_table = map_concurrently(self.spark, self._whole, DUMP_TABLES)
        return {
            name: [scan.schema for scan in scans]
            for name, scans in zip(DUMP_TABLES, scans_per_table, strict=True)
        }

    def raw(self, name: str) -> DataFrame:
        """Read a table with its stored columns and types, renaming the columns to their declared names."""
        return union_all(
            _rename_source_columns(SOURCES[name], scan) for scan in self._whole(name)
        )

    def raw_tables(self) -> dict[str, DataFrame]:
        """Read all seven dump tables with `raw` and return them keyed by name."""
        return dict(
            zip(
                DUMP_TABLES,
                map_concurrently(self.spark, self.raw, DUMP_TABLES),
                strict=True,
            )
        )

    def read(self, name: str, year: int | None = None) -> DataFrame:
        """Read a table, validating that every file has the declared columns and decoding binary columns to strings.

        Extra columns are kept, and are null for files that lack them. If `year` is given, only rows from that UTC
        year are returned, and a table partitioned by year is pruned to that year's files.
        """
        if year is None:
            return self._checked(name, self._whole(name))
        path = self.locate(name)
        year_filter = _in_year(SOURCES[name], year)
        if year_paths := self._year_paths(path, str(year)):
            return self.read_files(name, year_paths).filter(year_filter)
        is_partitioned_by_year = bool(self._year_paths(path, _YEAR_GLOB))
        return self.read(name).filter(year_filter & lit(not is_partitioned_by_year))

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """Read a subset of a table's files, with the same validation and decoding as `read`."""
        return self._checked(name, self._scan(name, paths))

    def read_many(self, *names: str) -> list[DataFrame]:
        """Read several tables, listing their files concurrently."""
        return map_concurrently(self.spark, self.read, names)

    def read_named(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables and return them keyed by name."""
        return dict(zip(names, self.read_many(*names), strict=True))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream with the declared schema, in micro-batches of about `batch_bytes`.

        Validates that all existing files have the declared columns and name them consistently.
        """
        source, path = SOURCES[name], self.locate(name)
        scans = self._scan(name, [path])
        self._checked(name, scans)
        declared_names = {
            column: source.declared_name(column)
            for scan in scans
            for column in scan.columns
        }
        stored_names = {
            declared_name: column for column, declared_name in declared_names.items()
        }
        if conflicts := sorted(
            column
            for column in declared_names
            if stored_names[declared_names[column]].lower() != column.lower()
        ):
            raise SchemaError(
                f"Only some files of source '{name}' under {self.root} spell {', '.join(conflicts)} so"
            )

        schema = StructType(
            [
                StructField(stored_names[field.name], field.dataType)
                for field in source.schema
            ]
        )
        if not files.is_folder(self.spark, path):
            # The file source requires a directory or a glob, so pass a single file as a glob that matches only it.
            parent, _, file_name = path.rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        reader = self.spark.readStream.options(
            recursiveFileLookup=source.yearly, maxBytesPerTrigger=batch_bytes
        )
        # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
        reader = reader.schema(schema).option("maxFileAge", "36500d")
        return binary_to_text(reader.parquet(path).withColumnsRenamed(declared_names))

    def _year_paths(self, path: str, year: str) -> list[str]:
        return files.glob_paths(
            self.spark, f"{path}/{{{year},{year}.parquet,*year={year}}}"
        )

    def _whole(self, name: str) -> list[DataFrame]:
        if name not in self._scans:
            self._scans[name] = self._scan(name, [self.locate(name)])
        return self._scans[name]

    def _scan(self, name: str, paths: list[str]) -> list[DataFrame]:
        """Return one DataFrame per distinct file schema, or an empty one with the declared schema if no files exist."""
        source, root = SOURCES[name], self.locate(name)
        options = {"recursiveFileLookup": source.yearly}
        if files.is_folder(self.spark, root):
            # Ensures that reading a subset of the files yields the same partition columns as reading all of them.
            options["basePath"] = root

        def read_group(group: list[str]) -> DataFrame:
            reader = self.spark.read.options(**options)
            df = reader.parquet(*group)
            has_tz_timestamps = any(
                isinstance(field.dataType, TimestampType) for field in df.schema
            )
            return (
                reader.schema(_to_timestamp_ntz_schema(df.schema)).parquet(*group)
                if has_tz_timestamps
                else df
            )

        return list(map(read_group, group_by_schema(self.spark, paths))) or [
            literal_table(self.spark, [], source.schema)
        ]

    def _checked(self, name: str, scans: list[DataFrame]) -> DataFrame:
        source = SOURCES[name]
        source_label = f"source '{name}' under {self.root}"
        dfs = [_rename_source_columns(source, scan) for scan in scans]
        if missing := [
            column
            for column in source.columns
            if any(column not in df.columns for df in dfs)
        ]:
            raise MissingColumnsError(
                f"A file of {source_label} lacks the columns {', '.join(missing)}"
            )

        dfs = [_cast_time_column(source, binary_to_text(df)) for df in dfs]
        for column, declared_type in source.columns.items():
            type_families = {_type_family(df.schema[column].dataType) for df in dfs} - {
                None
            }
            if (
                len(type_families) > 1
                or declared_type == "timestamp_ntz"
                and type_families == {"integer"}
            ):
                raise SchemaError(
                    f"Column {column} of {source_label} is stored as {' and '.join(sorted(type_families))}"
                )
        return union_all(dfs)


def binary_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of the binary columns."""
    return sorted(
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    )


def binary_to_text(df: DataFrame) -> DataFrame:
    """Decode every binary column as UTF-8; invalid bytes become the replacement character."""
    decoded = {
        name: make_valid_utf8(df[name].cast("string")) for name in binary_columns(df)
    }
    return df.withColumns(decoded) if decoded else df


def _rename_source_columns(source: Source, df: DataFrame) -> DataFrame:
    declared_names = {column: source.declared_name(column) for column in df.columns}
    renames = {
        column: name
        for column, name in declared_names.items()
        if name not in declared_names
    }
    return df.withColumnsRenamed(renames) if renames else df


def _cast_time_column(source: Source, df: DataFrame) -> DataFrame:
    if source.time_in_nanos and isinstance(
        df.schema[source.time_column].dataType, TimestampNTZType
    ):
        return df.withColumn(source.time_column, timestamp_to_nanos(source.time_column))
    return df


def _type_family(data_type: DataType) -> str | None:
    """Return the family of types that can be unioned losslessly, or None for NullType, which is compatible with any."""
    if isinstance(data_type, NullType):
        return None
    if isinstance(data_type, IntegralType):
        return "integer"
    return "text" if isinstance(data_type, StringType) else data_type.simpleString()


def _to_timestamp_ntz_schema(schema: StructType) -> StructType:
    """Convert timestamp fields to TIMESTAMP_NTZ, so Parquet values read as UTC regardless of the session time zone."""
    return StructType(
        [
            (
                StructField(field.name, TimestampNTZType())
                if isinstance(field.dataType, TimestampType)
                else field
            )
            for field in schema
        ]
    )


def _in_year(source: Source, year: int) -> Column:
    to_stored_type = epoch_nanos if source.time_in_nanos else moment
    time_col = col(source.time_column)
    return (time_col >= to_stored_type(datetime(year, 1, 1))) & (
        time_col < to_stored_type(datetime(year + 1, 1, 1))
    )
