"""Atomic publishing of rebuilt tables, with rollback and an audit log of every attempt."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from forumlake.plans.journal import SLOW_TABLE_THRESHOLD
from forumlake.sources import files
from forumlake.sources.warehouse import Warehouse

_ATTEMPT_SCHEMA = "attempt int, as_of timestamp_ntz, outcome string, seconds double, alert string, error string"


@dataclass(frozen=True)
class ReleaseManager:
    """Manages the releases of one table. All state is persisted, so any process can resume where another stopped."""

    warehouse: Warehouse
    table: str
    slow: timedelta = SLOW_TABLE_THRESHOLD

    def publish(self, df: DataFrame, as_of: datetime) -> None:
        """Publish `df` as a new release labeled with `as_of`. On failure, readers still see the previous release."""
        with self._attempt(as_of, "published"):
            self.warehouse.replace(self.table, df, label=as_of.isoformat())

    def roll_back(self) -> None:
        """Restore the previous release. This is a metadata-only operation."""
        label = (self.warehouse.layout(self.table).previous or {}).get("label")
        with self._attempt(label and datetime.fromisoformat(label), "rolled_back"):
            self.warehouse.roll_back(self.table)

    def visible_as_of(self) -> datetime | None:
        """Return the current release's as-of timestamp, or None if the table was written without a release."""
        label = self.warehouse.layout(self.table).label
        return label and datetime.fromisoformat(label)

    def attempts(self) -> DataFrame:
        """Return each attempt's `as_of`, `outcome`, `seconds` and any `error`. `alert` is 'failed', 'slow' or null."""
        return self.warehouse.spark.read.schema(_ATTEMPT_SCHEMA).json(self._folder)

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.location}/_releases/{self.table}"

    @contextmanager
    def _attempt(self, as_of: datetime | None, outcome: str) -> Iterator[None]:
        spark = self.warehouse.spark
        start = time.monotonic()
        error = None
        try:
            yield
        except BaseException as exc:
            outcome, error = "failed", f"{type(exc).__name__}: {exc}"
            raise
        finally:
            attempt = len(files.glob_paths(spark, f"{self._folder}/*.json")) + 1
            elapsed = time.monotonic() - start
            alert = (
                "failed"
                if error
                else "slow" if elapsed > self.slow.total_seconds() else None
            )
            entry = {
                "attempt": attempt,
                "as_of": as_of and as_of.isoformat(),
                "outcome": outcome,
                "seconds": elapsed,
            }
            payload = json.dumps(entry | {"alert": alert, "error": error})
            files.write_text_atomic(spark, f"{self._folder}/{attempt:06}.json", payload)
