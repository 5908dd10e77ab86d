"""Test the CLI subcommands end to end in typical user workflows."""

import json

import pytest

from tests.builders import transaction, write_shop
from tests.comparison import assert_same_rows, collect_rows
from tillworks.cli import build_parser
from tillworks.plans.analysis import count_archive
from tillworks.plans.customer_merge import read_customer_report
from tillworks.plans.ledger import read_ledger
from tillworks.streaming.products import read_brand_revenue


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command_line: str) -> str:
        args = build_parser().parse_args(
            [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        )
        args.command(spark, args)
        return capsys.readouterr().out

    return run_command


def test_pipeline_builds_reports_and_live_dashboard_from_sample_data(
    spark, run, tmp_path
):
    run("generate --rows 300 --as-of 2024-06-01T12:00:00 --output @raw")
    assert "daily_revenue" in run(
        "analyze --input @raw --curated @curated --reports @reports"
    )
    run("publish --input @raw --as-events --topic-folder @topic")
    output = run(
        "live --topic-folder @topic --until-drained"
        " --archive @archive --metrics @metrics --checkpoints @checkpoints"
    )
    assert "Electronics" in output
    assert "files_after" in run("compact --archive @archive")
    assert "top_customers" in run("views --reports @reports --archive @archive")

    sales_count = spark.read.parquet(f"{tmp_path}/curated").count()
    assert 60 < sales_count < 140
    assert (
        count_archive(spark, f"{tmp_path}/archive").first().total_transaction
        == sales_count
    )


@pytest.fixture
def two_files(tmp_path) -> None:
    """Write one file with a sale and another with a malformed line and the corrected sale."""
    (tmp_path / "first.json").write_text(json.dumps(transaction()))
    (tmp_path / "second.json").write_text(
        "{\n" + json.dumps(transaction(total_amount=12.0))
    )


def test_new_file_updates_stored_reports_once(spark, run, two_files, tmp_path):
    run("curate --input @first.json --curated @curated")
    run("start-customers --curated @curated --report @customers")
    assert "inserted" in run("restate --input @first.json --delivery 0 --store @daily")
    assert "restated" in run("restate --input @second.json --delivery 1 --store @daily")
    for _ in range(2):
        run("merge-customers --input @second.json --report @customers")
    assert (
        read_customer_report(spark, f"{tmp_path}/customers").first().total_spent == 22
    )

    run("quarantine --input @second.json --output @rejected")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_rows(rejected_df.drop("file_name")) == [(1, "malformed", "{")]


def test_published_correction_propagates_to_topic_consumers(
    spark, run, two_files, tmp_path
):
    run("publish --input @second.json --topic-folder @topic")
    output = run(
        "reconcile --input @first.json --topic-folder @topic --output @differences"
    )
    assert "amount_differs" in output
    run("start-ledger --input @first.json --ledger @ledger")
    run("merge-ledger --topic-folder @topic --ledger @ledger")
    assert read_ledger(spark, f"{tmp_path}/ledger").first().total_amount == 12

    stream_args = "--topic-folder @topic --until-drained"
    run("train --input @first.json --model @model")
    run(f"score {stream_args} --model @model --table @scores --checkpoint @scoring")
    assert spark.read.parquet(f"{tmp_path}/scores").first().failure_probability < 0.5

    write_shop(tmp_path, shop_products=[{"product_id": "P1", "brand": "Acme"}])
    run(
        f"brands {stream_args} --catalog @shop_products.parquet --accounts @shop_customers.parquet"
        " --table @brands --checkpoint @branding"
    )
    revenue_df = read_brand_revenue(spark, f"{tmp_path}/brands").select(
        "brand", "revenue"
    )
    assert_same_rows(revenue_df, [("Acme", 12.0)])


def test_peek_previews_raw_input_without_writing_files(run, two_files, tmp_path):
    output = run("peek --input @second.json")
    assert all(
        snippet in output for snippet in ("2 records", "12.0", "quantity: integer")
    )
    assert {path.name for path in tmp_path.iterdir()} == {"first.json", "second.json"}
    with pytest.raises(FileNotFoundError, match="no input at .*missing"):
        run("peek --input @missing")


def test_console_requires_only_topic(run, two_files, tmp_path):
    run("publish --input @first.json --topic-folder @topic")
    assert "Toys" in run("console --topic-folder @topic --until-drained")
    assert {path.name for path in tmp_path.iterdir()} == {
        "first.json",
        "second.json",
        "topic",
    }


def test_gate_respects_max_malformed_share_option(run, two_files):
    command = "gate --input @second.json --output @out --quarantine @held"
    assert "damaged" in run(command)
    assert "published" in run(f"{command} --max-malformed-share 0.5")


def test_erase_respects_cutoff_option(spark, run, tmp_path):
    write_shop(tmp_path, raw_transactions=[transaction()])
    table_args = (
        "--history @raw_transactions.parquet --accounts @shop_customers.parquet"
    )
    run(f"erase {table_args} --cutoff 2024-02-01")
    history_df = spark.read.parquet(f"{tmp_path}/raw_transactions.parquet")
    assert history_df.first().customer_id == "ERASED"


def test_named_query_prints_or_writes_results(spark, run, shop, tmp_path):
    assert "completed" in run(f"query status_distribution --data {shop}")
    run(f"query cleaning_counts --data {shop} --output @counts")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 1


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert (
        "stratified_sales_sample: A repeatable, weighted 1% sample"
        in capsys.readouterr().out
    )
