"""Tests that physical plans include the optimizations needed at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import create_df
from tillworks.operators.skew import join_dimension
from tillworks.reports import leaders, sales, standard, topic
from tillworks.sources import jsonl, tables
from tillworks.sources.archive import create_archive, read_archive, to_archive_rows


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its executed plan, without the initial plans that AQE replaced."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n?)*", "", plan, flags=re.MULTILINE
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(verbose_spark, shop):
    plan = get_final_plan(standard.country_analysis(verbose_spark, shop))
    for pushed_filter in (
        "EqualTo(status,completed)",
        "GreaterThan(total_amount,0.0)",
        "GreaterThan(quantity,0)",
    ):
        assert pushed_filter in plan
    assert "transaction_date" not in plan
    assert "payment_method" not in plan


def test_customer_report_uses_single_scan_and_no_joins(spark, shop):
    plan = get_final_plan(standard.customer_behavior(spark, shop))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_top_products_revenue_share_scans_transactions_once(verbose_spark, shop):
    assert (
        get_final_plan(leaders.top_products(verbose_spark, shop)).count(
            "raw_transactions"
        )
        == 1
    )


def test_cube_does_not_shuffle_customers_per_grouping_set(strict_spark, shop):
    plan = get_final_plan(sales.sales_cube(strict_spark, shop))
    after_expand, before_expand = re.split("Generate|Expand", plan)
    assert not re.search("Exchange.*customer_id", after_expand)
    assert "HashAggregate" in before_expand.rpartition("Exchange")[2]
    assert plan.count("FileScan") == 1


def test_messages_are_parsed_once_when_filtering_on_multiple_fields(spark, shop):
    plan = get_final_plan(topic.flash_sale_impact(spark, shop))
    assert plan.count("from_json(StructField(product_category") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, shop):
    assert "TakeOrderedAndProject" in get_final_plan(leaders.top_customers(spark, shop))
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(leaders.top_products_per_market(spark, shop)),
    )


def test_dimension_is_broadcast_only_within_threshold(spark, shop):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    fact_df = tables.transactions(session, shop)
    small_df = create_df(session, [("x",)], "customer_id string")
    large_df = tables.customers(session, shop)
    assert "BroadcastHashJoin" in get_final_plan(
        join_dimension(fact_df, small_df, ["customer_id"], "left")
    )
    assert "Broadcast" not in get_final_plan(
        join_dimension(fact_df, large_df, ["customer_id"], "left")
    )


def test_unused_line_numbers_do_not_trigger_shuffle(spark, tmp_path):
    (tmp_path / "file.json").write_text("{}")
    assert "Exchange" not in get_final_plan(
        jsonl.read_numbered_lines(spark, str(tmp_path)).drop("line_no")
    )


def test_archive_date_filter_uses_partition_pruning(verbose_spark, shop, tmp_path):
    path = str(tmp_path / "archive")
    create_archive(to_archive_rows(tables.topic(shop).replay(verbose_spark)), path)
    filtered_df = read_archive(verbose_spark, path).filter(
        "processing_date = DATE'2025-04-01'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2025-04-01", get_final_plan(filtered_df)
    )
