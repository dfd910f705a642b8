"""Persistent event log for full refreshes and daily runs, with status reports for operators."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, when

from forumlake.functions.times import duration, moment, utc_now
from forumlake.operators.ranking import first_per_group
from forumlake.sources import files
from forumlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Alert thresholds for the duration of a single table build and of a whole refresh, respectively.
SLOW_TABLE_THRESHOLD = timedelta(minutes=30)
DEADLINE = timedelta(hours=2)

_EVENT_SCHEMA = "attempt int, table_name string, event string, error string, logged_at timestamp_ntz"
_PARAMETERS_FILE = "_parameters.json"


@dataclass(frozen=True)
class Journal:
    """Stores a run's parameters and one small file per event in a directory alongside the warehouse tables.

    Files are written directly because a Spark job would queue behind the builds, and an interruption would lose events.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def begin(
        cls, warehouse: Warehouse, parameters: str, run_type: str = "refresh"
    ) -> Self:
        """Create the journal for a new run. Earlier journals are retained."""
        run_dir = f"{warehouse.location}/_runs/{utc_now():%Y%m%dT%H%M%S%f}-{run_type}"
        files.write_text(warehouse.spark, f"{run_dir}/{_PARAMETERS_FILE}", parameters)
        return cls(warehouse.spark, run_dir)

    @classmethod
    def latest(cls, warehouse: Warehouse, run_type: str | None = None) -> Self:
        """Return the journal of the most recently started run, optionally filtered by `run_type`."""
        paths = files.glob_paths(
            warehouse.spark,
            f"{warehouse.location}/_runs/*-{run_type or '*'}/{_PARAMETERS_FILE}",
        )
        if not paths:
            raise FileNotFoundError(
                f"Schema {warehouse.schema} has had no {run_type or 'run'}"
            )
        return cls(warehouse.spark, max(paths).removesuffix(f"/{_PARAMETERS_FILE}"))

    def parameters(self) -> str:
        """Return the serialized parameters the run was started with."""
        return files.read_text(self.spark, f"{self.folder}/{_PARAMETERS_FILE}")

    def record(
        self, attempt: int, table: str, event: str, error: str | None = None
    ) -> None:
        """Log a 'started', 'finished' or 'failed' event for a table build."""
        entry = {
            "attempt": attempt,
            "table_name": table,
            "event": event,
            "error": error,
        }
        payload = json.dumps(entry | {"logged_at": utc_now().isoformat()})
        files.write_text(self.spark, f"{self.folder}/{uuid.uuid4().hex}.json", payload)

    @contextmanager
    def building(self, table: str, attempt: int = 1) -> Iterator[None]:
        """Log the start and outcome of the enclosed table build."""
        self.record(attempt, table, "started")
        try:
            yield
        except Exception as exc:
            self.record(attempt, table, "failed", f"{type(exc).__name__}: {exc}")
            raise
        self.record(attempt, table, "finished")
        logger.info("Attempt %d finished %s", attempt, table)

    def events(self) -> DataFrame:
        """Return all events (a few per table), ignoring files truncated by an interruption."""
        return (
            self.spark.read.schema(_EVENT_SCHEMA)
            .json(self.folder)
            .filter("logged_at IS NOT NULL")
        )

    def build_history(self) -> DataFrame:
        """Return the attempt that finished each table (null if none has) and the number of writes started."""
        return (
            self.events()
            .groupBy("table_name")
            .agg(
                expr(
                    "max(attempt) FILTER (WHERE event = 'finished') AS finished_in_attempt"
                ),
                expr("int(count_if(event = 'started')) AS times_written"),
            )
        )

    def status(
        self,
        slow_table: timedelta = SLOW_TABLE_THRESHOLD,
        deadline: timedelta = DEADLINE,
    ) -> DataFrame:
        """Return the latest attempt for each table, with its `state`, elapsed `seconds` and any `error`.

        `alert` is 'failed', 'slow' if the table took longer than `slow_table`, 'late' if it was not finished within
        `deadline` of the start of the run, and otherwise null.
        """
        events = self.events()
        attempts = events.groupBy("table_name", "attempt").agg(
            expr(
                "coalesce(max(event) FILTER (WHERE event <> 'started'), 'started') AS state"
            ),
            expr("min(logged_at) AS started_at"),
            expr("max(logged_at) FILTER (WHERE event <> 'started') AS ended_at"),
            expr("max(error) AS error"),
        )
        end_time = coalesce("ended_at", moment(utc_now()))
        elapsed = end_time - col("started_at")
        alert = (
            when(col("state") == "failed", "failed")
            .when(elapsed > duration(slow_table), "slow")
            .when(
                end_time - events.agg(F.min("logged_at")).scalar() > duration(deadline),
                "late",
            )
        )
        return (
            first_per_group(attempts, ["table_name"], [desc("attempt")])
            .withColumns({"seconds": elapsed.cast("bigint"), "alert": alert})
            .select(
                "table_name",
                "attempt",
                "state",
                "started_at",
                "seconds",
                "alert",
                "error",
            )
        )
