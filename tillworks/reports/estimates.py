"""Approximate reports that use sketches and sampling to trade a small error for much lower cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from tillworks.operators.copies import number_rows
from tillworks.operators.sampling import stratified_sample
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.scratch import materialize, create_scratch_dir

# Sketches hold 2^13 or 2^14 entries, for a standard error of about 1%.
_BUYER_SKETCH_BITS = 13
_OVERLAP_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# This many counters keep the count error per ID below 0.04% of the total row count.
_HEAVY_HITTER_COUNTERS = 10_000

QUANTILE_PERCENTS = (50, 90, 99)


def daily_buyer_sketches(dated_sales: DataFrame) -> DataFrame:
    """Build a sale count and a mergeable HLL sketch of buyers per date and category.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return dated_sales.groupBy("transaction_date", "product_category").agg(
        count("*").alias("sale_count"),
        hll_sketch_agg(xxhash64("customer_id"), _BUYER_SKETCH_BITS).alias("buyers"),
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, weekly and all-time buyer estimates per category."""
    periods_expr = """stack(3,
        'day', transaction_date,
        'week', trunc(transaction_date, 'week'),
        'all', NULL
    ) AS (grain, period_start)"""
    return (
        sketches.selectExpr(periods_expr, "product_category", "sale_count", "buyers")
        .groupBy("grain", "period_start", "product_category")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def monthly_quantiles(
    dated_sales: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate order value quantiles per country and month, without interpolation."""
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx("total_amount", fractions, _QUANTILE_ACCURACY)
    month = trunc("transaction_date", "month").alias("month_start")
    return dated_sales.groupBy("customer_country", month).agg(
        count("*").alias("sale_count"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def heavy_hitters(
    df: DataFrame, id_cols: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least `min_share` of each ID column, using bounded memory.

    `id_cols` maps labels to column names. The threshold is slightly below `min_share`, so sketch
    error can cause borderline false positives but never false negatives.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    num_counters = max(_HEAVY_HITTER_COUNTERS, 40 * top_k)
    unpivoted = df.selectExpr(
        *(f"{col} AS {label}" for label, col in id_cols.items())
    ).unpivot([], list(id_cols), "key_kind", "id")
    return (
        unpivoted.filter("id IS NOT NULL")
        .groupBy("key_kind")
        .agg(
            expr(f"approx_top_k(id, {top_k}, {num_counters}) AS frequent"),
            count("*").alias("total_rows"),
        )
        .selectExpr(
            "key_kind", "inline(frequent) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(f"approx_rows >= total_rows * double({threshold})")
    )


def estimate_category_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of buyers for each pair of categories.

    Sales are aggregated to one theta sketch per category before the self-join, which produces
    each pair exactly once.
    """
    sketches = (
        sales.filter("product_category IS NOT NULL")
        .groupBy(F.col("product_category").alias("category"))
        .agg(
            theta_sketch_agg(xxhash64("customer_id"), _OVERLAP_SKETCH_BITS).alias(
                "buyers"
            )
        )
    )
    numbered = materialize(number_rows(materialize(sketches), "category", "number"))
    other_sketches = numbered.filter("number > 0").selectExpr(
        "category AS other",
        "buyers AS other_buyers",
        "explode(sequence(0, number - 1)) AS number",
    )
    sketch_cols = ("buyers", "other_buyers")
    union_size = theta_sketch_estimate(theta_union(*sketch_cols, _OVERLAP_SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection(*sketch_cols))
    return numbered.join(other_sketches, "number").select(
        least("category", "other").alias("category_a"),
        greatest("category", "other").alias("category_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def draw_audit_sample(
    sales: DataFrame, one_in_n: int = 100, min_rows: int = 30, seed: int = 0
) -> DataFrame:
    """Draw a sample of sales stratified by country, with weights for estimating totals.

    Samples one in every `one_in_n` sales, and at least `min_rows` per country where available.
    """
    output_cols = ("transaction_id", "customer_id", "product_id", "total_amount")
    sample_size = expr(
        f"greatest((stratum_size + {one_in_n - 1}) DIV {one_in_n}, {min_rows})"
    )
    sampled = stratified_sample(
        sales.select("customer_country", *output_cols),
        "customer_country",
        sample_size,
        seed,
    )
    return sampled.select("customer_country", "stratum_size", "weight", *output_cols)


@query
def approx_buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time buyers per category from stored daily sketches."""
    sketches = daily_buyer_sketches(tables.read_dated_sales(spark, data_dir))
    return roll_up_buyers(
        overwrite_table(sketches, f"{create_scratch_dir(spark, 'buyers')}/sketches")
    )


@query
def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail order values for each country and month."""
    return monthly_quantiles(tables.read_dated_sales(spark, data_dir))


@query
def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for at least 0.5% of all payment attempts."""
    id_cols = {"customer": "customer_id", "product": "product_id"}
    return heavy_hitters(tables.transactions(spark, data_dir), id_cols)


@query
def approx_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return estimate_category_overlap(tables.sales(spark, data_dir))


@query
def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable, weighted 1% sample of sales, with at least 30 from each country."""
    return draw_audit_sample(tables.sales(spark, data_dir))
