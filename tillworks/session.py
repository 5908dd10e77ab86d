"""Spark session setup for standalone runs. Every job also accepts an existing session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the whole plan as text on every AQE update, so use the short format.
    "spark.sql.ui.explainMode": "simple",
    # These let streaming and iterative jobs reuse Spark's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_RENAME_BASED_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one file system."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config defaults tuned for local mode, or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # On a local disk, the default manager spawns several processes for each file it commits.
        "spark.sql.streaming.checkpointFileManagerClass": _RENAME_BASED_CHECKPOINT_MANAGER,
    }


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` for config keys the user has not set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def using_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply config defaults within a `with` block. User settings take precedence."""
    applied_keys = _apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets one step's scan use idle executors while another's last tasks finish. Each step gets
    its own copy of the caller's job group and tags. A failure in any step propagates to the caller.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def build_session(
    name: str = "tillworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark, local_defaults(spark))
    return spark
