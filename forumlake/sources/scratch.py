"""Materialization of intermediate results in the cluster's shared storage.

A DataFrame that is reused, or that feeds the next iteration of a loop, is written as Parquet under
`spark.checkpoint.dir`. This truncates its lineage, protects it from executor loss, and gives Spark its actual size, so
that a join broadcasts it only when it is small. Remaining files are deleted by `release_scratch`, or when the
application exits.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forumlake.session import configured
from forumlake.sources.files import hadoop_path

_RUN_ID = uuid.uuid4().hex


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _temporary_folder()


def unique_name(purpose: str) -> str:
    """Generate a directory or schema name that is unique across runs."""
    return f"forumlake_{purpose}_{uuid.uuid4().hex}"


def run_folder(spark: SparkSession) -> str:
    """Return this run's directory in shared storage, creating it if needed. It is deleted on application exit."""
    path = f"{shared_folder(spark)}/forumlake_run_{_RUN_ID}"
    file_system, run_dir = hadoop_path(spark, path)
    file_system.mkdirs(run_dir)
    file_system.deleteOnExit(run_dir)
    return path


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's directory now. DataFrames backed by its files can't be used afterwards."""
    file_system, run_dir = hadoop_path(spark, run_folder(spark))
    file_system.delete(run_dir, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each query in a `with` block, since materialized results no longer need them."""
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


class ScratchSpace:
    """Stores a computation's intermediate results, each in a new directory. Exiting a `with` block deletes them."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = run_folder(spark)
        self._purpose = purpose
        self._saved: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.keep_only()

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and return a DataFrame backed by the written files."""
        path = self._write(rows)
        self._saved[path] = self._spark.read.schema(rows.schema).parquet(path)
        return self._saved[path]

    def save_and_measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` and collect aggregate metrics in the same pass."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return saved_df, observation.get

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all results saved by this instance except `retained_dfs`."""
        for path, saved_df in list(self._saved.items()):
            if not any(saved_df is df for df in retained_dfs):
                file_system, resolved_path = hadoop_path(self._spark, path)
                file_system.delete(resolved_path, True)
                del self._saved[path]

    def _write(self, rows: DataFrame) -> str:
        path = f"{self._folder}/{unique_name(self._purpose)}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return path


class IterationScratchSpace(ScratchSpace):
    """Scratch space for an iterative algorithm that reads its materialized `input` repeatedly."""

    def __init__(self, rows: DataFrame, purpose: str):
        super().__init__(rows.sparkSession, purpose)
        self.input = self.save(rows)

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialize the final result so that it stays readable after the `with` block exits."""
        return materialize(result, self._purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch storage so that downstream DataFrames can reuse the result without recomputing it."""
    return ScratchSpace(rows.sparkSession, purpose).save(rows)


@cache
def _temporary_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='forumlake-')}"
