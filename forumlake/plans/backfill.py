"""Backfill one year of a year-partitioned bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forumlake.operators.counting import profile_ids
from forumlake.operators.unions import union_all
from forumlake.sources.dump import Dump
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse
from forumlake.tables.bronze import conform


def load_with_run_id(
    dump: Dump, warehouse: Warehouse, table_name: str, load_run: int
) -> None:
    """Run a full load, tagging rows with `load_run` to distinguish them from later backfills."""
    warehouse.replace(
        table_name,
        conform(
            table_name, dump.read(table_name).withColumn("load_run", lit(load_run))
        ),
    )


def backfill_year(
    dump: Dump,
    warehouse: Warehouse,
    table_name: str,
    year: int,
    load_run: int | None = None,
) -> None:
    """Overwrite the `year` partition with the dump's rows, leaving other partitions' files untouched.

    The new rows are tagged with `load_run` if the table has that column.
    """
    if YEAR_COLUMN not in warehouse.read(table_name).columns:
        raise ValueError(
            f"Table {table_name} is not partitioned by year; reload it whole"
        )
    df = dump.read(table_name, year).withColumn("load_run", lit(load_run).cast("int"))
    warehouse.replace_partitions(table_name, conform(table_name, df), [year])


def summarize_loads_by_year(votes: DataFrame) -> DataFrame:
    """Count rows, distinct vote ids and distinct posts for each year and load run."""
    keys = [YEAR_COLUMN, "load_run"]
    post_counts = profile_ids(votes, keys, "post_id").selectExpr(
        *keys, "distinct_ids AS distinct_posts"
    )
    counts = (
        F.sum(name).alias(name)
        for name in ("row_count", "distinct_ids", "distinct_posts")
    )
    return union_all([profile_ids(votes, keys), post_counts]).groupBy(keys).agg(*counts)
