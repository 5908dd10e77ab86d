"""Tests for scratch storage, versioning, upserts and Kafka connector options."""

import json
import shutil
import threading
from functools import partial
from pathlib import Path

import pytest

from tests.builders import at, create_df, raw, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.schemas import RECORD
from tillworks.session import run_concurrently, using_defaults
from tillworks.sources import files, jsonl, scratch, upserts
from tillworks.sources.parquet import overwrite_table, read_table
from tillworks.sources.topics import KafkaTopic, from_kafka
from tillworks.sources.upserts import MergeOnReadTable, make_replace_merge, upsert
from tillworks.sources.versions import (
    require_latest_version,
    find_latest_version,
    new_version,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {scratch.CHECKPOINT_DIR_CONFIG_KEY: str(tmp_path)}.get
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(3))
    external_df = overwrite_table(spark.range(3), str(tmp_path / "table"))
    paths = [df.inputFiles()[0] for df in (materialized_df, external_df)]
    scratch.release(materialized_df, external_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONFIG_KEY):
        scratch.create_scratch_dir(spark, "anything")


def test_using_defaults_respects_user_config_and_resets_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with using_defaults(spark, {user_key: "99", unset_key: "99"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "99")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_steps_run_concurrently_with_isolated_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name: str) -> str:
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(spark, partial(run_step, "a"), partial(run_step, "b")) == [
        "a",
        "b",
    ]


@pytest.mark.parametrize("overwrite", [overwrite_table, jsonl.write_transactions])
def test_overwrites_only_previous_output(spark, tmp_path, overwrite):
    df = raw(spark, [transaction()])
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            overwrite(df, str(path))
    assert notes_path.read_text() == "keep me"

    (tmp_path / "interrupted" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        overwrite(df, str(tmp_path / "interrupted"))


def test_version_is_committed_only_on_success(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        require_latest_version(spark, root)
    with new_version(spark, root) as first_version:
        files.create_directory(spark, first_version)
        assert find_latest_version(spark, root) is None
    with pytest.raises(InterruptedError), new_version(spark, root) as aborted_version:
        files.create_directory(spark, aborted_version)
        raise InterruptedError
    assert require_latest_version(spark, root) == first_version


def test_commit_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), new_version(
        spark, str(tmp_path)
    ):
        with new_version(spark, str(tmp_path)) as committed_version:
            files.create_directory(spark, committed_version)
    assert require_latest_version(spark, str(tmp_path)) == committed_version


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "key string, value int, folder int"

    def upsert_rows(*rows):
        upsert(
            spark,
            create_df(spark, rows, schema),
            path,
            "folder",
            make_replace_merge(["key"]),
        )

    upsert_rows(("a", 1, 0), (None, 1, None), ("b", 1, None), ("c", 1, 2))
    original_files = set(Path(path, "folder=0").iterdir())
    for _ in range(2):
        upsert_rows((None, 2, None), ("d", 2, 2))
    upsert_rows()
    expected = [("a", 1, 0), (None, 2, None), ("b", 1, None), ("c", 1, 2), ("d", 2, 2)]
    assert_same_rows(read_table(spark, path, schema), expected)
    assert set(Path(path, "folder=0").iterdir()) == original_files


def test_upsert_recovers_from_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    schema = "key string, value int, folder int"

    def upsert_rows(*rows):
        upsert(
            spark,
            create_df(spark, rows, schema),
            path,
            "folder",
            make_replace_merge(["key"]),
        )

    def fail_during_swap(*_, **__):
        shutil.rmtree(Path(path, "folder=0"))
        raise InterruptedError

    upsert_rows(("a", 1, 0), ("b", 1, 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upserts, "write_folders", fail_during_swap)
        upsert_rows(("b", 2, 0))
    upsert_rows(("b", 2, 0))
    assert_same_rows(read_table(spark, path, schema), [("a", 1, 0), ("b", 2, 0)])


def test_merge_on_read_table_is_current_after_every_batch_and_replay(spark, tmp_path):
    table = MergeOnReadTable(str(tmp_path), ["key"], "key string, value int", slots=2)
    expected = {}
    for batch_id, keys in [
        (0, "ab"),
        (1, "bc"),
        (1, "bc"),
        (2, "d"),
        (3, "b"),
        (4, "a"),
        (4, "a"),
    ]:
        changes = dict.fromkeys(keys, batch_id)
        table.write(spark, create_df(spark, changes.items(), table.schema), batch_id)
        expected.update(changes)
        assert_same_rows(table.read(spark), expected.items())


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name, count in (("long", 5_000), ("short", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, count + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines = collect_rows(jsonl.read_numbered_lines(session, str(tmp_path)))
    assert len(lines) == 5_003
    assert all(
        line == f"{Path(file).name} {line_no}" for file, line_no, _, line in lines
    )


def test_only_line_feed_terminates_a_line(spark, tmp_path):
    line = json.dumps(transaction())
    line_with_cr = line.replace(", ", ",\r", 1)
    (tmp_path / "file.json").write_bytes(
        f"{line_with_cr}\n{line}\r\n\r\n{line}".encode()
    )
    assert_same_rows(
        jsonl.read_transactions(spark, str(tmp_path)), raw(spark, [transaction()] * 3)
    )
    lines_df = jsonl.read_numbered_lines(spark, str(tmp_path)).select("line_no", "line")
    assert_same_rows(lines_df, enumerate([line_with_cr, line, "", line], 1))


def test_kafka_read_and_write_options():
    topic = KafkaTopic(
        "broker:9092", "payments", options={"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "payments",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "250000",
    }
    write_options = {"topic": "payments", "kafka.acks": "all", "kafka.retries": "3"}
    assert topic.read_options(topic.starting_offsets) == {
        **common_options,
        **read_options,
    }
    assert topic.write_options() == {**common_options, **write_options}


def test_kafka_rows_are_converted_to_record_schema(spark):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = from_kafka(
        create_df(spark, [(None, b"{}", "payments", 2, 17, at(5), 0)], connector_schema)
    )
    assert records_df.schema == RECORD
    assert collect_rows(records_df) == [(2, 17, at(5), b"{}")]
