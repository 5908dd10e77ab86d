"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Entries that a completed or interrupted Spark write leaves in its output directory.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,part-*,_temporary,.spark-staging-*,__magic*}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # Using the fully qualified class name avoids a failed JVM lookup for each package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted alphabetically."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_non_overlapping_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any path contains another, since writing one would destroy the other."""
    resolved = (_get_fs_and_path(spark, path) for path in paths)
    qualified_paths = [
        f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in resolved
    ]
    for parent, child in permutations(qualified_paths, 2):
        if child.startswith(parent):
            raise ValueError(f"{child} must not lie within {parent}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` is non-empty but has no Spark output, e.g. a mistyped home directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    is_non_empty = (
        fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()
    )
    if is_non_empty and not fs.globStatus(hadoop_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it is not replaced"
        )


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


class OwnedDirectory:
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def remove_on_exit(self) -> None:
        """Schedule the directory and its contents for deletion when the application exits."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, raising if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. `target` must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")
