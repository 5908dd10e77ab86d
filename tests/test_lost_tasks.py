"""Tests that results are unchanged when tasks fail midway and retry, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tests.builders import BASE_TIME, destination
from tests.comparison import assert_same_rows
from tillworks.operators.curation import curate, curate_dated
from tillworks.plans.publishing import as_events
from tillworks.quality.history import reused_ids
from tillworks.reports import affinity, estimates, products
from tillworks.sources import tables
from tillworks.sources.archive import read_archive, to_archive_rows
from tillworks.sources.scratch import materialize_with_metrics
from tillworks.streaming.archive import start_archive
from tillworks.streaming.sinks import await_termination

JOBS = {
    "salted join": reused_ids,
    "random draws": lambda df: as_events(df, BASE_TIME),
    "sample": lambda df: estimates.draw_audit_sample(curate(df)),
    "overall ranks": lambda df: products.classify_products_by_revenue(curate(df)),
    "baskets": lambda df: affinity.find_associated_pairs(
        affinity.build_checkout_baskets(curate_dated(df))
    ),
}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a loss that is made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_output_is_unchanged_by_task_retries(strict_spark, data_root, job):
    history_df = tables.transactions(strict_spark, str(data_root / "sf0.001"))
    assert_same_rows(
        job(fail_first_attempt(history_df.repartition(4))), job(history_df)
    )


def test_materialized_rows_and_metrics_exclude_failed_attempts(spark):
    df = fail_first_attempt(spark.range(60_000, numPartitions=2))
    materialized_df, metrics = materialize_with_metrics(df, count=count("*"))
    assert materialized_df.count() == metrics["count"] == 60_000


def test_archive_excludes_rows_from_failed_attempts(spark, shop, tmp_path):
    topic = tables.topic(shop)
    target = destination(tmp_path)
    await_termination(start_archive(fail_first_attempt(topic.stream(spark)), target))
    assert_same_rows(
        read_archive(spark, target.table), to_archive_rows(topic.replay(spark))
    )
