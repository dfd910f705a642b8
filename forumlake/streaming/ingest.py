"""Streaming ingestion of raw rows and change records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forumlake.session import map_concurrently
from forumlake.sources.warehouse import YEAR_COLUMN, Warehouse, in_years, with_year
from forumlake.streaming.micro_batches import process_available
from forumlake.tables.versioned import VersionedTable


def ingest_once(stream_df: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append a stream to a year-partitioned table, deduplicating by id, and return the table.

    Rows with the same id must be identical, so the duplicate check scans only the micro-batch's years and id range.
    """
    stream_df = with_year(stream_df)

    def append_batch(batch_df: DataFrame) -> None:
        if (
            id_ranges := batch_df.groupBy(YEAR_COLUMN)
            .agg(F.min("id"), F.max("id"))
            .collect()
        ):
            years, min_ids, max_ids = zip(*id_ranges, strict=True)
            scan_filter = in_years(years) & col("id").between(
                min(min_ids), max(max_ids)
            )
            warehouse.append_new(table, batch_df.distinct(), "id", scan_filter)

    warehouse.create_if_missing(table, stream_df.schema)
    process_available(stream_df, warehouse, table, append_batch)
    return warehouse.read(table)


def merge_changes(changes: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge a change stream into an initialized table, quarantining records without an id, and return the table.

    Reinitializing a table discards its merged changes, so the stream is then replayed from the beginning.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        map_concurrently(
            batch_df.sparkSession,
            lambda step: step(batch_df),
            [table.quarantine, table.merge],
        )

    process_available(
        changes,
        table.warehouse,
        f"{table.name}_{table.warehouse.layout(table.base_name).generation}",
        merge_batch,
    )
    return table.read()
