"""Bronze layer: raw source rows, including duplicates and invalid records.

Binary columns and post history timestamps are stored as strings.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from forumlake.functions.times import nanos_to_whole_second
from forumlake.operators.counting import profile_ids
from forumlake.operators.unions import union_all
from forumlake.session import map_concurrently
from forumlake.sources.dump import Dump, binary_to_text
from forumlake.sources.literals import literal_table
from forumlake.sources.lookups import history_types, post_types
from forumlake.sources.schemas import DUMP_TABLES
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse, with_year
from forumlake.tables.job import TableJob


def conform(name: str, df: DataFrame) -> DataFrame:
    """Conform a source to its bronze schema: cast the post history timestamp to string, otherwise add a year column."""
    source = DUMP_TABLES[name]
    if source.time_in_nanos:
        return df.withColumn(
            source.time_column, nanos_to_whole_second(source.time_column).cast("string")
        )
    return with_year(df, source.time_column)


def declared_schema(spark: SparkSession, name: str) -> StructType:
    """Return the declared schema of a bronze table."""
    return conform(
        name, binary_to_text(literal_table(spark, [], DUMP_TABLES[name].schema))
    ).schema


def source_job(dump: Dump, name: str) -> TableJob:
    """Create the full-load job for one source. The job fails before writing if a declared column is missing."""
    return TableJob(name, "bronze", (), lambda: conform(name, dump.read(name)))


def post_type_job(spark: SparkSession) -> TableJob:
    """Create the job that writes the post type lookup table."""
    return TableJob("post_type", "bronze", (), partial(post_types, spark))


def history_type_job(spark: SparkSession) -> TableJob:
    """Create the job that writes the history type lookup table."""
    return TableJob("post_history_type", "bronze", (), partial(history_types, spark))


def build_jobs(dump: Dump) -> list[TableJob]:
    """Create the jobs for all nine bronze tables."""
    return [
        *(source_job(dump, name) for name in DUMP_TABLES),
        post_type_job(dump.spark),
        history_type_job(dump.spark),
    ]


def load_all(
    dump: Dump,
    warehouse: Warehouse,
    year: int | None = None,
    declared_types: bool = False,
) -> None:
    """Overwrite all nine bronze tables. Nothing is written unless every source has its declared columns.

    If `year` is set, yearly sources load only that year. With `declared_types`, each table is first created with its
    declared schema, which is enforced on write; otherwise the schema is inferred from the files.
    """
    spark = warehouse.spark

    def read_source(name: str) -> tuple[str, DataFrame]:
        return name, conform(
            name, dump.read(name, year if DUMP_TABLES[name].yearly else None)
        )

    def write_table(name: str) -> None:
        if declared_types and name in DUMP_TABLES:
            warehouse.create(name, declared_schema(spark, name))
            warehouse.append(name, tables[name])
        else:
            warehouse.replace(name, tables[name])

    tables = dict(map_concurrently(spark, read_source, DUMP_TABLES))
    tables |= {
        job.name: job.transform()
        for job in (post_type_job(spark), history_type_job(spark))
    }
    map_concurrently(spark, write_table, tables)


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct id count, and id and date ranges of each stored source table, even if empty."""
    profiles = profile_ids(
        _read_stored_keys(warehouse), ["number"], ranges=["id", "day"]
    )
    profiles = profiles.withColumnsRenamed(
        {"min_day": "first_day", "max_day": "last_day"}
    )
    named_profiles = (
        _table_names(warehouse.spark).join(profiles, "number", "left").drop("number")
    )
    return named_profiles.fillna(0, ["row_count", "distinct_ids"])


def profile_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct id count of each non-empty year partition of the stored source tables."""
    profiles = profile_ids(
        _read_stored_keys(warehouse), ["number", YEAR_COLUMN]
    ).withColumnRenamed(YEAR_COLUMN, "partition_year")
    return _table_names(warehouse.spark).join(profiles, "number").drop("number")


def count_lookup_usage(
    lookup: DataFrame, df: DataFrame, foreign_key: Column, count_column: str
) -> DataFrame:
    """Add `count_column` to `lookup`, counting the rows of `df` whose `foreign_key` matches each id."""
    usage = df.groupBy(foreign_key.alias("id")).agg(count("*").alias(count_column))
    return lookup.join(usage, "id", "left").fillna(0, count_column)


def _table_names(spark: SparkSession) -> DataFrame:
    return literal_table(spark, enumerate(DUMP_TABLES), "number int, table_name string")


def _read_stored_keys(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(name).selectExpr(
            f"{table_index} AS number",
            "id",
            f"CAST({source.time_column} AS date) AS day",
            (
                f"CAST(NULL AS int) AS {YEAR_COLUMN}"
                if source.time_in_nanos
                else YEAR_COLUMN
            ),
        )
        for table_index, (name, source) in enumerate(DUMP_TABLES.items())
    )
