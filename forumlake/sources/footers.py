"""Group a source's Parquet files by schema.

Spark infers a directory's schema from a single file, and reads columns missing from other files as null. Schema merging
would also hide missing columns, so every footer is read on the executors instead.
"""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from forumlake.sources import files

_FILES_PER_TASK = 200


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the `path` and `length` of every data file at or under `paths`, without opening any file."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .load(paths, "binaryFile")
        .select("path", "length")
    )


def group_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group the files at or under `paths` by schema. Returns `[paths]` if all files share one schema."""
    if len(paths) == 1 and not files.is_folder(spark, paths[0]):
        return [paths]
    urls = sorted(list_data_files(spark, paths).inputFiles())
    if len(urls) <= 1:
        return [paths] * len(urls)

    def hash_schema(url: str) -> str:
        try:
            file_system, path = FileSystem.from_uri(url.replace("s3a://", "s3://", 1))
            schema = pq.read_schema(path, filesystem=file_system)
        except (OSError, pa.ArrowException):
            # If PyArrow cannot open the file, put it in its own group and let Spark read the footer.
            return url
        return sha256(
            repr([(column.name, column.type) for column in schema]).encode()
        ).hexdigest()

    def add_schema_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "digest",
                pa.array(map(hash_schema, batch["url"].to_pylist()), pa.string()),
            )

    urls_df = spark.createDataFrame(pa.table({"url": urls})).repartition(
        len(urls) // _FILES_PER_TASK + 1
    )
    groups = defaultdict(list)
    for url, schema_hash in sorted(
        urls_df.mapInArrow(add_schema_hashes, "url string, digest string").collect()
    ):
        groups[schema_hash].append(unquote(url))
    return [paths] if len(groups) == 1 else list(groups.values())
