"""Test the outputs and idempotency of batch jobs that persist their results."""

import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import at, create_df, landed_lines, message, raw, sales, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.plans import analysis, customer_merge, ledger
from tillworks.plans.curation import read_status_counts, run_curation
from tillworks.plans.restatement import refresh_daily_report
from tillworks.quality.topic import reconcile
from tillworks.reports.standard import STANDARD_REPORTS, by_customer
from tillworks.schemas import LANDED_LINE, RECORD


def write_lines(tmp_path, transactions, *extra_lines) -> str:
    path = tmp_path / "input.json"
    path.write_text("\n".join([*map(json.dumps, transactions), *extra_lines]))
    return str(path)


def records(spark, *messages):
    rows = [
        {"topic_partition": 0, "record_offset": offset, **msg}
        for offset, msg in messages
    ]
    return create_df(spark, rows, RECORD)


def test_curation_reports_counts_and_overwrites_table(spark, tmp_path):
    rows = [transaction(), transaction(quantity=0), transaction(status="failed")]
    input_path = write_lines(tmp_path, rows, "", "not JSON")
    for _ in range(2):
        result = run_curation(spark, input_path, str(tmp_path / "curated"))
        assert (result.raw_rows, result.clean_rows) == (4, 1)
        assert dict(collect_rows(result.statuses)) == {
            "completed": 2,
            "failed": 1,
            None: 1,
        }
        assert result.table.count() == 1


def test_curation_rejects_input_inside_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="must not lie within"):
        run_curation(spark, write_lines(tmp_path, [transaction()]), f"file:{tmp_path}")


def test_status_counts_are_exact_at_high_cardinality(spark, tmp_path):
    input_path = write_lines(tmp_path, [{"status": str(n % 300)} for n in range(600)])
    result = run_curation(spark, input_path, str(tmp_path / "curated"))
    assert dict(collect_rows(result.statuses)) == {str(n): 2 for n in range(300)}
    assert_same_rows(
        read_status_counts(spark, str(tmp_path / "curated")), result.statuses
    )


def test_rerun_on_empty_input_overwrites_all_reports(spark, tmp_path):
    paths = (str(tmp_path / "curated"), str(tmp_path / "reports"))
    rows = [transaction(customer_id=f"C{n}", total_amount=n + 1.0) for n in range(8)]
    previews = analysis.preview_reports(
        analysis.run_analysis(spark, write_lines(tmp_path, rows), *paths)
    )
    assert [row.total_spent for row in previews["customer_behavior"].collect()] == [
        8,
        7,
        6,
        5,
        4,
    ]

    analysis.run_analysis(spark, write_lines(tmp_path, []), *paths)
    for name, report in STANDARD_REPORTS.items():
        stored_df = spark.read.parquet(f"{paths[1]}/{name}")
        assert (stored_df.dtypes, stored_df.count()) == (
            report(sales(spark, [])).dtypes,
            0,
        )


def test_views_require_reports_but_allow_missing_archive(spark, tmp_path):
    paths = (str(tmp_path / "reports"), str(tmp_path / "archive"))
    with pytest.raises(AnalysisException):
        analysis.read_views(spark, *paths)
    analysis.write_reports(sales(spark, [transaction()]), paths[0])
    views = analysis.read_views(spark, *paths)
    assert collect_rows(views["archive_count"]) == [(0,)]
    assert collect_rows(views["top_countries"]) == [(1, "Peru", 10.0, 1, 1, 10.0)]


def test_single_report_failure_fails_job(spark, tmp_path):
    with pytest.raises(AnalysisException, match="hour_of_day"):
        analysis.write_reports(sales(spark, []).drop("hour_of_day"), str(tmp_path))


def test_delivery_restates_only_affected_dates_idempotently(spark, tmp_path):
    def load_delivery(delivery_id: int, *purchases):
        rows = [
            transaction(transaction_date=day, customer_id=customer)
            for day, customer in purchases
        ]
        return refresh_daily_report(sales(spark, rows), delivery_id, str(tmp_path))

    load_delivery(0, ("2024-01-01", "a"), ("2024-01-02", "a"), (None, "a"))
    for _ in range(2):
        assert_same_rows(
            load_delivery(
                1,
                ("2024-01-02", "a"),
                ("2024-01-02", "b"),
                ("2024-02-01", "a"),
                (None, "a"),
            ),
            [
                (date(2024, 1, 1), 10.0, 1, 1, 10.0, "kept"),
                (date(2024, 1, 2), 30.0, 3, 2, 10.0, "restated"),
                (date(2024, 2, 1), 10.0, 1, 1, None, "inserted"),
                (None, 20.0, 2, 1, 10.0, "restated"),
            ],
        )


def test_replacing_delivery_restates_dates_it_no_longer_covers(spark, tmp_path):
    def load_delivery(delivery_id: int, *purchases) -> dict:
        rows = [
            transaction(transaction_date=day, total_amount=amount)
            for day, amount in purchases
        ]
        report_df = refresh_daily_report(sales(spark, rows), delivery_id, str(tmp_path))
        return {
            str(row.transaction_date): row.daily_revenue for row in report_df.collect()
        }

    load_delivery(0, ("2024-01-31", 10.0))
    assert load_delivery(1, ("2024-01-31", 500.0), (None, 1.0)) == {
        "2024-01-31": 510,
        "None": 1,
    }
    assert load_delivery(1, ("2024-02-01", 500.0)) == {
        "2024-01-31": 10,
        "2024-02-01": 500,
    }
    assert load_delivery(1) == {"2024-01-31": 10}


def test_customer_report_merges_each_file_once(spark, tmp_path):
    history = [transaction(), transaction(customer_id="old", transaction_id=None)]
    a_rows = [transaction(total_amount=600.0, transaction_id=None)]
    b_rows = [transaction(customer_id="new", transaction_date="2024-01-20")]
    customer_merge.overwrite_customer_report(sales(spark, history), str(tmp_path))
    all_lines = landed_lines("a.json", 16, a_rows) + landed_lines("b.json", 20, b_rows)
    for lines in (all_lines[:1], all_lines, all_lines):
        customer_merge.merge_landed_files(
            create_df(spark, lines, LANDED_LINE), str(tmp_path)
        )

    report_df = customer_merge.read_customer_report(spark, str(tmp_path))
    assert_same_rows(
        report_df.drop("merge_action"),
        by_customer(sales(spark, history + a_rows + b_rows)),
    )


def test_ledger_upsert_ignores_stale_messages(spark, tmp_path):
    history = [transaction(status="pending"), transaction(transaction_id="T2")]
    newer_df = records(
        spark, (1, message(20, total_amount=None)), (2, message(0, transaction_id="T3"))
    )
    older_df = records(spark, (3, message(10, status="failed")))
    ledger.start_ledger(raw(spark, history), str(tmp_path))
    for batch_df in (newer_df, older_df, newer_df, older_df):
        ledger.upsert_messages(batch_df, str(tmp_path))
    assert_same_rows(
        ledger.read_ledger(spark, str(tmp_path)).drop(
            "customer_id", "transaction_date"
        ),
        [
            ("T1", None, "completed", at(20), "updated"),
            ("T2", 10.0, "completed", None, "kept"),
            ("T3", 10.0, "completed", at(0), "inserted"),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
def test_ledger_upsert_writes_only_deltas_until_compaction(request, session, tmp_path):
    spark = request.getfixturevalue(session)

    def upsert(second: int, amount: float) -> int:
        ids = (f"T{n}" for n in range(95, 105))
        messages = (
            message(second, transaction_id=txn_id, total_amount=amount)
            for txn_id in ids
        )
        ledger.upsert_messages(
            records(spark, *enumerate(messages)), str(tmp_path), merges_per_fold=3
        )
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    def count_ledger_rows() -> Counter:
        ledger_df = ledger.read_ledger(spark, str(tmp_path)).select(
            "merge_action", "total_amount"
        )
        return Counter(collect_rows(ledger_df))

    history_df = raw(spark, [transaction(transaction_id=f"T{n}") for n in range(100)])
    ledger.start_ledger(history_df, str(tmp_path))
    expected = {("kept", 10.0): 95, ("updated", 2.0): 5, ("inserted", 2.0): 5}
    assert (upsert(20, 2.0), upsert(10, 1.0), count_ledger_rows()) == (
        110,
        120,
        expected,
    )
    assert (upsert(0, 3.0), count_ledger_rows()) == (130 + 105, expected)
    assert (upsert(0, 3.0), count_ledger_rows()) == (140 + 105, expected)


def test_reconciliation_writes_both_amounts_for_mismatched_transactions(
    spark, tmp_path
):
    history_df = raw(spark, [transaction(), transaction(transaction_id="T2")])
    topic_df = records(
        spark, (0, message(0, total_amount=12.0)), (1, message(0, transaction_id="T2"))
    )
    reconcile(history_df, topic_df, str(tmp_path / "differences"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "differences"))) == [
        ("T1", 10.0, 12.0)
    ]
