"""Table metadata that tracks data file locations, stored in the table's directory.

Data files are never overwritten. New data is written to a new directory, called a generation, and becomes visible when
a layout that references it is committed. Until then readers see the old data, even if the writer fails.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from forumlake.sources import files

LAYOUTS_FOLDER = "_layouts"

# Generation directories created by this process. It never deletes any others.
_OWN_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class TableLayout:
    """Metadata needed to register a table or a `view` in the catalog.

    `generation` changes each time the table is replaced. `moved` maps each partition overwritten since then to its
    current generation. `previous` is the layout to roll back to.
    """

    columns: str = ""
    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None
    generation: str = ""
    moved: dict[str, str] = field(default_factory=dict)
    view: str | None = None
    label: str | None = None
    previous: dict | None = None

    def to_sql(self) -> str:
        """Return the DDL that follows the table name in `CREATE TABLE`."""
        partition_clause = (
            f" PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        bucket_clause = (
            f" CLUSTERED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        return f"({self.columns}) USING parquet{partition_clause}{bucket_clause}"

    def generation_of(self, partition: str) -> str:
        """The generation in which a partition, such as `creation_year=2009`, lies or would lie."""
        return self.moved.get(partition, self.generation)

    def generations(self) -> set[str]:
        """Return all referenced generations, including those retained for rollback."""
        rollback_generations = (
            TableLayout(**self.previous).generations() if self.previous else set()
        )
        return {self.generation, *self.moved.values(), *rollback_generations}


@dataclass(frozen=True)
class TableDirectory:
    """A table's root directory, containing its generations and versioned layout files."""

    spark: SparkSession
    path: str

    def layout(self) -> TableLayout | None:
        """Return the latest committed layout, or None if there is none."""
        layout_paths = self._recorded()
        return (
            TableLayout(**json.loads(files.read_text(self.spark, max(layout_paths))))
            if layout_paths
            else None
        )

    def record(self, layout: TableLayout) -> None:
        """Atomically commit `layout` as the table's current layout."""
        path = f"{self.path}/{LAYOUTS_FOLDER}/{len(self._recorded()):010}.json"
        files.write_text_atomic(self.spark, path, json.dumps(asdict(layout)))

    def new_generation(self) -> str:
        """Return a unique generation name owned by this process, without creating its directory."""
        generation = f"generation-{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(self.folder(generation))
        return generation

    def folder(self, generation: str) -> str:
        return f"{self.path}/{generation}"

    def partition_folder(self, layout: TableLayout, partition: str) -> str:
        return f"{self.folder(layout.generation_of(partition))}/{partition}"

    def partitions(self, layout: TableLayout) -> list[str]:
        """List the partitions of `layout` that exist in storage."""
        return [
            name
            for generation, name in self._all_partitions(layout)
            if generation == layout.generation_of(name)
        ]

    def release(self, generation: str, partition: str = "") -> None:
        """Delete a generation or one of its partitions if this process created it. Otherwise `unused` reports it."""
        if self.folder(generation) in _OWN_FOLDERS:
            file_system, target_path = files.hadoop_path(
                self.spark, f"{self.folder(generation)}/{partition}"
            )
            file_system.delete(target_path, True)

    def unused(self) -> list[str]:
        """List orphaned directories: those no longer referenced by the table or left by a failed write."""
        layout = self.layout() or TableLayout()
        existing = files.names(self.spark, self.folder("generation-*"))
        active = {layout.generation, *layout.moved.values()}
        stale_partitions = [
            f"{generation}/{partition}"
            for generation, partition in self._all_partitions(layout)
            if generation in active and generation != layout.generation_of(partition)
        ]
        return sorted(
            map(self.folder, [*set(existing) - layout.generations(), *stale_partitions])
        )

    def _recorded(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.path}/{LAYOUTS_FOLDER}/*.json")

    def _all_partitions(self, layout: TableLayout) -> list[list[str]]:
        pattern = f"{self.folder('generation-*')}/{layout.partition_by}=*"
        return (
            [path.split("/")[-2:] for path in files.glob_paths(self.spark, pattern)]
            if layout.partition_by
            else []
        )
