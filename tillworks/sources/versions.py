"""Versioned outputs with atomic publishing.

Each version is written to its own directory and becomes visible only once its marker file exists,
so an interrupted job leaves the previous version current. Older versions are kept for active
readers; cleanup is left to the storage retention policy.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillworks.sources import files

_VERSION_PREFIX = "version="
_PUBLISHED_MARKER = "_PUBLISHED"


def list_published_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the directories of all published versions under `root`, oldest first."""
    markers = files.glob_paths(spark, f"{root}/{_VERSION_PREFIX}*/{_PUBLISHED_MARKER}")
    return [
        f"{root}/{posixpath.basename(posixpath.dirname(marker))}" for marker in markers
    ]


def find_latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the latest published version directory under `root`, or None if there is none."""
    return max(list_published_versions(spark, root), default=None)


def require_latest_version(spark: SparkSession, root: str) -> str:
    """Return the latest published version directory under `root`, or raise FileNotFoundError."""
    version_dir = find_latest_version(spark, root)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return version_dir


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the directory for the next version, and publish it if the block succeeds."""
    latest = find_latest_version(spark, root)
    version = (
        int(latest.rpartition(_VERSION_PREFIX)[2].partition("-")[0]) + 1
        if latest
        else 0
    )
    version_dir = f"{root}/{_VERSION_PREFIX}{version:08d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    if find_latest_version(spark, root) != latest:
        raise RuntimeError(
            f"another job published a version under {root} in the meantime"
        )
    files.create_marker_file(spark, f"{version_dir}/{_PUBLISHED_MARKER}")
