"""Track which feed files have been ingested into a table."""

import json
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from forumlake.sources import files
from forumlake.sources.dump import Dump
from forumlake.sources.footers import list_data_files
from forumlake.sources.warehouse import Warehouse


class Inbox:
    """Tracks the files in `feed` that had not been ingested into `table` when this instance was created.

    Files are identified by relative path and size, regardless of batch date. Checkpoints are stored alongside the
    table and reset when it is replaced. A feed that is missing from the dump is treated as empty.
    """

    def __init__(self, dump: Dump, feed: str, warehouse: Warehouse, table: str):
        self._dump = dump
        self._feed = feed
        self._warehouse = warehouse
        self._table = table
        self._folder = f"{warehouse.home(table).path}/_applied/{warehouse.layout(table).generation}"
        checkpoint_paths = files.glob_paths(dump.spark, f"{self._folder}/*.json")
        self._entries = [
            json.loads(files.read_text(dump.spark, path)) for path in checkpoint_paths
        ]

        root = dump.find(feed)
        feed_files = list_data_files(dump.spark, [root]).collect() if root else []
        prefix = files.qualified(dump.spark, root) if root else ""
        paths = {
            f"{path.removeprefix(prefix)}:{size}": path for path, size in feed_files
        }
        applied = self.applied_files()
        self._pending = {
            file_key: path
            for file_key, path in sorted(paths.items())
            if file_key not in applied
        }

    def pending_rows(self) -> DataFrame | None:
        """Read the pending files, validating each against the feed's schema. Return None if there are none."""
        return (
            self._dump.read_files(self._feed, list(self._pending.values()))
            if self._pending
            else None
        )

    def applied_files(self) -> set[str]:
        return {
            file_key
            for entry in self._entries
            if entry["is_complete"]
            for file_key in entry["files"]
        }

    def applied_batches(self) -> set[date]:
        """Return all checkpointed batch dates."""
        return {
            date.fromisoformat(batch)
            for entry in self._entries
            for batch in entry["batches"]
        }

    def open_batches(self, df: DataFrame) -> list[date]:
        """Return the sorted batch dates in `df`, excluding those an interrupted run applied for all pending files."""
        covering_entries = (
            entry
            for entry in self._entries
            if self._pending.keys() <= set(entry["files"])
        )
        applied_dates = {
            date.fromisoformat(batch)
            for entry in covering_entries
            for batch in entry["batches"]
        }
        return sorted(
            {batch for (batch,) in df.select("batch_date").distinct().collect()}
            - applied_dates
        )

    def record(
        self,
        batch_dates: Iterable[date] = (),
        is_complete: bool = True,
        staged: str | None = None,
    ) -> None:
        """Checkpoint the pending files as applied: in full if `is_complete`, otherwise only for `batch_dates`."""
        entry = {"files": list(self._pending), "batches": list(map(str, batch_dates))}
        entry |= {"is_complete": is_complete, "staged": staged}
        files.write_text_atomic(
            self._dump.spark,
            f"{self._folder}/{uuid.uuid4().hex}.json",
            json.dumps(entry),
        )
        self._entries.append(entry)

    def append_once(self, df: DataFrame | None) -> None:
        """Append the rows derived from the pending files exactly once, without deduplicating them.

        The rows are staged and checkpointed with their source files before being moved into the table. If the move is
        interrupted, the next call completes it.
        """
        if df is not None:
            self.record(staged=self._warehouse.stage(self._table, df))
        table_dir = self._warehouse.home(self._table)
        for staged in filter(None, (entry["staged"] for entry in self._entries)):
            if files.glob_paths(
                self._dump.spark,
                f"{table_dir.folder(staged)}/{{*.parquet,*/*.parquet}}",
            ):
                self._warehouse.adopt(self._table, staged)
