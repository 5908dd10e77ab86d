"""Multi-batch streaming tests: late data, restarts, batch replay and state eviction."""

import json
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import (
    AnalysisException,
    IllegalArgumentException,
    StreamingQueryException,
)

from tests.builders import (
    AppendableTopic,
    at,
    destination,
    delete_last_commit,
    message,
    transaction,
    write_shop,
)
from tests.comparison import assert_same_rows, collect_rows
from tillworks.operators.windows import TimeWindowSpec
from tillworks.reports.topic import decode_messages, window_metrics
from tillworks.sources import jsonl, tables
from tillworks.sources.archive import read_archive
from tillworks.streaming import (
    console,
    customers,
    dashboard,
    metrics,
    products,
    settlement,
)
from tillworks.streaming.archive import start_deduplicated_archive
from tillworks.streaming.dead_letters import start_dead_letters
from tillworks.streaming.landing import start_curation
from tillworks.streaming.monitoring import ProgressLoggingListener
from tillworks.streaming.sinks import await_termination


@pytest.fixture
def topic(tmp_path) -> AppendableTopic:
    return AppendableTopic(tmp_path)


@pytest.fixture
def target(tmp_path):
    return destination(tmp_path)


@pytest.fixture
def deliver(spark, topic, target):
    """Provide a helper that sends messages, drains a query and returns its state row counts."""

    def run(start_query, *messages) -> list[int]:
        if messages:
            topic.send(*messages)
        query = start_query(topic.files.stream(spark), target)
        await_termination(query)
        return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]

    return run


def test_late_message_updates_only_open_windows(spark, deliver, target):
    start_query = metrics.start_exact_metrics
    deliver(
        start_query,
        message(10, total_amount=10.0),
        message(40, total_amount=20.0),
        message(140),
    )
    late_messages = [message(20, total_amount=100.0), message(50, total_amount=200.0)]
    state_counts = deliver(
        start_query, *late_messages, message(55, customer_id="C2"), message(600)
    )
    delete_last_commit(target)
    deliver(start_query)

    # Two windows are still open, each with one state row for its totals and one for its customer.
    assert state_counts == [4]
    assert_same_rows(
        metrics.read_metrics(spark, target.table).select(
            "window_start", "revenue", "unique_customers"
        ),
        [
            (at(0), 30.0, 1),
            (at(30), 230.0, 2),
            *((at(second), 10.0, 1) for second in (-30, 90, 120, 570, 600)),
        ],
    )


def test_dropping_late_messages_is_logged(spark, deliver, target, caplog, request):
    listener = ProgressLoggingListener()
    spark.streams.addListener(listener)
    request.addfinalizer(lambda: spark.streams.removeListener(listener))
    deliver(metrics.start_platform_totals, message(900))
    deliver(metrics.start_platform_totals, message(0))

    # Listeners are notified asynchronously, shortly after the batch completes.
    deadline = time.monotonic() + 30
    while not caplog.messages and time.monotonic() < deadline:
        time.sleep(0.1)
    assert caplog.messages == [f"{target.table}: batch 2 dropped 1 late rows"]


def test_second_writer_to_same_table_is_rejected(spark, topic, target, request):
    live_target = replace(target, until_drained=False)
    request.addfinalizer(
        start_dead_letters(topic.files.stream(spark), live_target).stop
    )
    conflicting_target = replace(live_target, checkpoint=f"{live_target.checkpoint}-2")
    with pytest.raises(IllegalArgumentException, match="already active"):
        start_dead_letters(topic.files.stream(spark), conflicting_target)


def test_window_is_written_on_close_and_never_updated(spark, deliver, target):
    deliver(metrics.start_platform_totals, message(0), message(359.999))
    assert spark.read.parquet(target.table).isEmpty()
    deliver(metrics.start_platform_totals, message(299.999), message(360))
    deliver(metrics.start_platform_totals, message(1))
    assert collect_rows(spark.read.parquet(target.table)) == [
        (at(0), at(300), None, None, 20.0, 2, 2)
    ]


def test_deduplicates_across_restarts(spark, deliver, target):
    start_query = start_deduplicated_archive
    deliver(start_query, message(0), message(0), message(1))
    assert deliver(start_query, message(0), message(0, quantity=2)) == [3]
    assert read_archive(spark, target.table).count() == 3


def test_deduplication_state_is_evicted_after_horizon(spark, deliver, target):
    start_query = partial(start_deduplicated_archive, horizon="1 millisecond")
    assert deliver(start_query, message(0), message(1)) == [2]
    assert deliver(start_query, message(2)) == [1]
    assert read_archive(spark, target.table).count() == 3


def test_deduplicated_archive_loses_no_messages_with_extreme_timestamps(
    spark, deliver, target
):
    far_future = 3 * 86_400
    before_1970 = -60 * 365 * 86_400
    start_query = start_deduplicated_archive
    deliver(start_query, message(0), message(far_future), message(before_1970))
    deliver(start_query, message(0), message(1), message(1), message(2))
    delete_last_commit(target)
    deliver(start_query, message(2), message(before_1970))
    assert_same_rows(
        read_archive(spark, target.table).select("timestamp"),
        [(at(second),) for second in (0, 1, 2, far_future, before_1970)],
    )


def test_dead_letters_preserve_original_bytes(spark, deliver, target):
    # The malformed record is synthetic test data.
    deliver(start_dead_letters, message(0), {"timestamp": at(1), "value": b"\x80\xff"})
    assert collect_rows(spark.read.parquet(target.table)) == [
        (0, 1, at(1), b"\x80\xff", "malformed", 2)
    ]


def test_customer_totals_survive_restart_and_batch_replay(spark, deliver, target):
    deliver(
        customers.start_segments,
        message(9_000, total_amount=100.0),
        message(5, customer_id="C2"),
    )
    deliver(customers.start_segments, message(0, total_amount=0.01))
    delete_last_commit(target)
    deliver(customers.start_segments)
    assert_same_rows(
        customers.read_segments(spark, target.table),
        [
            ("C1", 2, 100.01, at(0), at(9_000), "Regular"),
            ("C2", 1, 10.0, at(5), at(5), "Occasional"),
        ],
    )


def test_session_spans_batches_and_is_evicted_on_close(spark, deliver, target):
    deliver(customers.start_sessions, message(0, status="failed"))
    deliver(
        customers.start_sessions, message(600), message(1_259.999, customer_id="C2")
    )
    assert customers.read_sessions(spark, target.table).isEmpty()
    assert deliver(customers.start_sessions, message(1_260, customer_id="C2")) == [1]
    assert collect_rows(customers.read_sessions(spark, target.table)) == [
        ("C1", at(0), at(600), 2, 1, 10.0)
    ]


def test_alert_is_cleared_when_failure_rate_drops(spark, deliver, target):
    deliver(customers.start_failure_alerts, *[message(10, status="failed")] * 5)
    assert customers.read_failure_alerts(spark, target.table).count() == 2
    deliver(customers.start_failure_alerts, *[message(20)] * 5)
    assert customers.read_failure_alerts(spark, target.table).isEmpty()


def test_unranked_product_enters_leaderboard_with_cumulative_revenue(
    spark, deliver, target
):
    first_batch = [
        message(n, product_id=f"P{n}", total_amount=10.0 * n) for n in range(1, 7)
    ]
    deliver(products.start_leaderboard, *first_batch)
    deliver(products.start_leaderboard, message(7, product_id="P1", total_amount=45.0))
    assert_same_rows(
        products.read_leaderboard(spark, target.table).select(
            "position", "product_id", "revenue"
        ),
        [
            (1, "P6", 60.0),
            (2, "P1", 55.0),
            (3, "P5", 50.0),
            (4, "P4", 40.0),
            (5, "P3", 30.0),
        ],
    )


def test_brand_revenue_uses_catalog_updates_and_is_idempotent(
    spark, deliver, target, tmp_path
):
    def start_query(records_df, sink):
        paths = (
            tables.get_table_path(str(tmp_path), name)
            for name in ("shop_products", "shop_customers")
        )
        return products.start_brand_revenue(records_df, *paths, sink)

    write_shop(tmp_path)
    deliver(start_query, message(0))
    write_shop(tmp_path, shop_products=[{"product_id": "P1", "brand": "Acme"}])
    deliver(start_query, message(1), message(2, product_id=None))
    delete_last_commit(target)
    deliver(start_query)
    assert_same_rows(
        products.read_brand_revenue(spark, target.table),
        [(at(0), None, None, 20.0, 2), (at(0), "Acme", None, 10.0, 1)],
    )


def payment(second: float, transaction_id: str, status: str) -> dict:
    return message(second, transaction_id=transaction_id, status=status)


def test_late_pending_payment_matches_outcomes_in_any_arrival_order(
    spark, deliver, target, caplog
):
    start_query = settlement.start_settlement
    deliver(
        start_query,
        payment(200, "paid", "completed"),
        payment(1_020, "other", "failed"),
    )
    deliver(
        start_query,
        *(payment(0, txn_id, "pending") for txn_id in ("paid", "unpaid", "refused")),
    )
    delete_last_commit(target)
    deliver(start_query, payment(1, "refused", "failed"))
    assert_same_rows(
        settlement.read_settlements(spark, target.table),
        [
            ("paid", at(0), at(200), "completed"),
            ("unpaid", at(0), None, "overdue"),
            ("refused", at(0), at(1), "failed"),
        ],
    )
    assert "batch 1 has 3 late messages" in caplog.text


def test_payments_are_matched_across_batches_then_evicted_from_state(
    spark, deliver, target
):
    start_query = settlement.start_settlement
    deliver(
        start_query,
        payment(0, "tie", "pending"),
        payment(0, "slow", "pending"),
        payment(9, "early", "failed"),
    )
    deliver(
        start_query, payment(5, "early", "pending"), payment(300, "slow", "pending")
    )
    outcomes = [payment(600, "tie", status) for status in ("failed", "completed")]
    deliver(
        start_query,
        *outcomes,
        payment(600.001, "slow", "completed"),
        payment(700, "x", "failed"),
    )
    delete_last_commit(target)
    deliver(
        start_query, payment(5, "early", "pending"), payment(5_000, "open", "pending")
    )

    assert_same_rows(
        settlement.read_settlements(spark, target.table),
        [
            ("tie", at(0), at(600), "completed"),
            ("slow", at(0), None, "overdue"),
            ("early", at(5), at(9), "failed"),
        ],
    )
    state_df = spark.read.parquet(f"{target.checkpoint}/undecided/1")
    assert collect_rows(state_df) == [("open", "pending", at(5_000))]


def test_landing_files_are_curated_once_with_source_file_name(spark, target, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("monday.json", "tuesday.json"):
        (landing_dir / name).write_text(json.dumps(transaction()))
        await_termination(
            start_curation(jsonl.read_landing_stream(spark, str(landing_dir)), target)
        )
    curated_df = spark.read.parquet(target.table)
    assert_same_rows(
        curated_df.select("file_name"), [("monday.json",), ("tuesday.json",)]
    )
    assert len(curated_df.columns) == 18


def test_dashboard_matches_exact_metrics_and_archive(spark, shop):
    live_df = dashboard.live_dashboard(spark, shop).orderBy(*metrics.METRICS_KEY)
    exact_df = window_metrics(spark, shop).orderBy(*metrics.METRICS_KEY)
    assert_same_rows(
        live_df.drop("unique_customers", "archived_rows"),
        exact_df.drop("unique_customers"),
    )

    pairs = list(zip(live_df.collect(), exact_df.collect(), strict=True))
    within_tolerance = [
        a.unique_customers == pytest.approx(b.unique_customers, rel=0.15, abs=2)
        for a, b in pairs
    ]
    assert sum(within_tolerance) >= 0.99 * len(pairs)
    completed_count = decode_messages(spark, shop).count()
    assert sum(row.archived_rows for row, _ in pairs) == 2 * completed_count


def test_live_dashboard_runs_until_stopped(spark, topic, tmp_path, capsys):
    topic.send(*(message(60 * minute) for minute in range(20)))
    targets = [
        replace(destination(tmp_path, name), until_drained=False, interval="1 second")
        for name in "am"
    ]
    queries = dashboard.start_dashboard(
        spark, topic.files, *targets, display=dashboard.print_changes
    )
    queries.metrics.processAllAvailable()
    assert len(spark.streams.active) == 2
    queries.stop()
    assert spark.streams.active == []
    assert capsys.readouterr().out.count("Toys") == dashboard.MAX_DISPLAY_ROWS


def test_dashboard_start_failure_leaves_no_active_queries(
    spark, topic, tmp_path, caplog
):
    targets = [
        replace(destination(tmp_path, name), until_drained=False) for name in "am"
    ]
    with pytest.raises(AnalysisException):
        dashboard.start_dashboard(
            spark, topic.files, *targets, TimeWindowSpec(length="a while")
        )
    assert spark.streams.active == []
    assert "could not start" in caplog.text


def test_one_failing_stream_stops_the_other(spark, topic, tmp_path):
    def raise_display_error(_):
        raise ValueError("no screen")

    topic.send(message(0))
    targets = [
        replace(destination(tmp_path, name), until_drained=False) for name in "am"
    ]
    with pytest.raises(StreamingQueryException, match="no screen"):
        dashboard.start_dashboard(
            spark, topic.files, *targets, display=raise_display_error
        ).wait()
    assert spark.streams.active == []


def test_final_console_updates_match_totals_excluding_late_messages(spark, shop):
    changes_df = console.live_console(spark, shop).orderBy("delivery")
    expected_df = metrics.stream_late_data(spark, shop)
    rows = collect_rows(changes_df.select("delivery", *expected_df.columns))
    assert len({row[:4] for row in rows}) == len(rows) > expected_df.count()
    assert_same_rows({row[1:4]: row[1:] for row in rows}.values(), expected_df)


def test_console_prints_ten_groups_and_runs_until_stopped(spark, topic, capsys):
    topic.send(*(message(60 * minute) for minute in range(20)))
    change_counts = []
    query = console.ConsoleOptions(interval="1 second").start(
        spark,
        topic.files,
        lambda changes_df, _: change_counts.append(changes_df.count()),
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert (change_counts, capsys.readouterr().out.count("Toys")) == ([40], 10)


def test_console_start_failure_is_logged(spark, topic, caplog):
    with pytest.raises(AnalysisException):
        console.ConsoleOptions(TimeWindowSpec(length="a while")).start(
            spark, topic.files
        )
    assert "could not start" in caplog.text
