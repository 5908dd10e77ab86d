"""Test that records are archived exactly once across restarts, backfills and compactions."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import AppendableTopic, destination, delete_last_commit, message
from tests.comparison import assert_same_rows, collect_rows
from tillworks.plans.archive_upkeep import backfill, compact
from tillworks.sources import staging
from tillworks.sources.archive import (
    create_archive,
    read_archive,
    read_archive_with_files,
    replace_date_partitions,
    to_archive_rows,
)
from tillworks.streaming.archive import start_archive
from tillworks.streaming.sinks import await_termination

EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def topic(tmp_path) -> AppendableTopic:
    return AppendableTopic(tmp_path)


@pytest.fixture
def target(tmp_path):
    return destination(tmp_path)


@pytest.fixture
def run_stream(spark, topic, target):
    def run(first_offset: int = 0) -> None:
        records_df = topic.files.stream(spark).filter(
            col("record_offset") >= first_offset
        )
        await_termination(start_archive(records_df, target))

    return run


@pytest.fixture
def run_batch(spark, topic, target):
    def run(first_offset: int = 0) -> None:
        records_df = topic.files.replay(spark).filter(
            col("record_offset") >= first_offset
        )
        create_archive(to_archive_rows(records_df).repartition(4), target.table)

    return run


def assert_archive_complete(spark, topic, target):
    assert_same_rows(
        read_archive(spark, target.table), to_archive_rows(topic.files.replay(spark))
    )


def test_restart_reprocesses_uncommitted_batch_and_ignores_orphan_files(
    spark, topic, target, run_stream
):
    topic.send(message(-1), message(1), message(2, status="failed"))
    run_stream()
    topic.send(message(3))
    run_stream()
    delete_last_commit(target)
    committed_file = next(
        Path(target.table, f"processing_date={EVE}").glob("*.parquet")
    )
    shutil.copy(committed_file, committed_file.with_name("left-by-a-lost-task.parquet"))
    topic.send(message(4))
    run_stream()
    assert_archive_complete(spark, topic, target)


def test_backfill_rebuilds_only_incomplete_dates_idempotently(
    spark, topic, target, run_stream
):
    topic.send(message(-20), message(-10), message(10))
    run_stream(first_offset=1)
    columns = ("processing_date", "rebuilt", "rows_before", "archived_rows")

    first_run_df = backfill(topic.files.replay(spark), target.table)
    assert_same_rows(
        first_run_df.select(*columns), [(EVE, True, 1, 2), (NEW_YEAR, False, 1, 1)]
    )
    paths_before_rerun = set(Path(target.table).rglob("*"))
    second_run_df = backfill(topic.files.replay(spark), target.table)
    assert_same_rows(
        second_run_df.select(*columns), [(EVE, False, 2, 2), (NEW_YEAR, False, 1, 1)]
    )
    assert set(Path(target.table).rglob("*")) == paths_before_rerun
    assert_archive_complete(spark, topic, target)


def test_backfill_ahead_of_stream_creates_no_duplicates(
    spark, topic, target, run_stream
):
    topic.send(message(1))
    run_stream()
    topic.send(message(2))
    backfill(topic.files.replay(spark).filter("record_offset > 0"), target.table)
    topic.send(message(3))
    run_stream()
    assert_archive_complete(spark, topic, target)


def test_stream_resumes_between_compactions(spark, topic, target, run_stream):
    columns = ("processing_date", "archived_rows", "files_before", "files_after")
    for second in (1, 2, 3):
        topic.send(message(-second), message(second))
        run_stream()
    first = compact(spark, target.table).select(*columns)
    assert_same_rows(first, [(EVE, 3, 3, 1), (NEW_YEAR, 3, 3, 1)])

    topic.send(message(-4))
    run_stream()
    assert_archive_complete(spark, topic, target)
    second = compact(spark, target.table).select(*columns)
    assert_same_rows(second, [(EVE, 4, 2, 1), (NEW_YEAR, 3, 1, 1)])
    assert_archive_complete(spark, topic, target)


def test_readers_skip_files_superseded_by_compaction(spark, topic, target, run_stream):
    topic.send(message(1))
    run_stream()
    superseded_file = next(Path(target.table).glob("processing_date=*/*.parquet"))
    topic.send(message(2))
    run_stream()
    compact(spark, target.table)
    superseded_file.write_bytes(b"")
    assert_archive_complete(spark, topic, target)


def test_compaction_writes_files_near_target_size(spark, topic, target):
    topic.send(*(message(second) for second in range(900)), message(-1))
    create_archive(
        to_archive_rows(topic.files.replay(spark)).repartition(8), target.table
    )
    compact(spark, target.table, rows_per_file=300)
    rows_per_file_df = (
        read_archive_with_files(spark, target.table).groupBy("file").count()
    )
    row_counts = sorted(count for _, count in collect_rows(rows_per_file_df))
    assert row_counts == pytest.approx([1, 300, 300, 300], rel=0.2)


@pytest.mark.parametrize("writer", ["run_stream", "run_batch"])
def test_partition_rewrite_with_missing_rows_is_rejected(
    spark, topic, target, request, writer
):
    topic.send(message(1), message(2))
    request.getfixturevalue(writer)()
    incomplete_df = read_archive_with_files(spark, target.table).limit(1)
    with pytest.raises(RuntimeError, match="instead of"):
        replace_date_partitions(incomplete_df, target.table, {NEW_YEAR: 2})
    assert_archive_complete(spark, topic, target)


def test_archive_includes_lower_and_reused_offsets_received_after_compaction(
    spark, topic, target, run_stream
):
    topic.next_offset = 100
    for second in (1, 2):
        topic.send(message(second))
        run_stream()
    compact(spark, target.table)
    for topic.next_offset in (0, 100):
        topic.send(message(3), message(4), message(5))
    run_stream()
    assert_archive_complete(spark, topic, target)


def test_date_partitions_are_replaced_in_place_without_commit_log(
    spark, topic, target, run_batch
):
    def list_data_files(pattern: str = "**/*.parquet") -> set[Path]:
        return set(Path(target.table).glob(pattern))

    topic.send(*(message(second) for second in range(-20, 20)))
    run_batch(first_offset=5)
    complete_partition_files = list_data_files(f"*={NEW_YEAR}/*")
    backfill(topic.files.replay(spark), target.table)
    assert list_data_files(f"*={NEW_YEAR}/*") == complete_partition_files
    assert_same_rows(
        spark.read.parquet(target.table), to_archive_rows(topic.files.replay(spark))
    )

    compaction_stats = compact(spark, target.table).collect()
    assert (
        sum(row.files_after for row in compaction_stats) == len(list_data_files()) == 2
    )
    assert_same_rows(
        spark.read.parquet(target.table), to_archive_rows(topic.files.replay(spark))
    )


def test_compaction_interrupted_during_partition_swap_loses_no_data(
    spark, topic, target, run_batch, monkeypatch
):
    def interrupt_swap(*_):
        shutil.rmtree(Path(target.table, f"processing_date={EVE}"))
        raise InterruptedError

    topic.send(*(message(second) for second in range(-20, 20)))
    run_batch()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staging.StagingArea, "_finish", interrupt_swap)
        compact(spark, target.table)
    assert_archive_complete(spark, topic, target)
    compact(spark, target.table)
    assert_same_rows(
        spark.read.parquet(target.table), to_archive_rows(topic.files.replay(spark))
    )
