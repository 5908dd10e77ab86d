"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillworks.session import is_local, run_concurrently
from tillworks.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_materialized_dirs: WeakKeyDictionary[DataFrame, files.OwnedDirectory] = (
    WeakKeyDictionary()
)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_owned_dir(spark: SparkSession, purpose: str) -> files.OwnedDirectory:
    directory = files.OwnedDirectory(
        spark, f"{_shared_folder(spark).rstrip('/')}/tillworks-{purpose}"
    )
    directory.remove_on_exit()
    return directory


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    return _create_owned_dir(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics and enables column pruning in downstream steps.
    """
    spark = rows.sparkSession
    directory = _create_owned_dir(spark, "table")
    rows.write.parquet(f"{directory.path}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{directory.path}/rows")
    _materialized_dirs[table] = directory
    return table


def release(*tables: DataFrame) -> None:
    """Delete `materialize` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if directory := _materialized_dirs.pop(table, None):
            directory.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
