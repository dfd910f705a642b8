"""Path and small-file utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isDirectory(jvm_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, pattern)]


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in file listings."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def move_files(
    spark: SparkSession, pattern: str, target_dir: str, prefix: str = ""
) -> None:
    """Move the files that match a glob pattern into `target_dir`, prepending `prefix` to their names."""
    make_folder(spark, target_dir)
    for path in glob_paths(spark, pattern):
        _rename(spark, path, f"{target_dir}/{prefix}{path.rpartition('/')[2]}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    _rename(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")
