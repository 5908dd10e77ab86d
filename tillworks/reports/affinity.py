"""Product affinity reports: products bought in the same checkout or in sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from tillworks.operators.baskets import Baskets
from tillworks.operators.components import connected_components
from tillworks.operators.overlaps import OverlapThreshold
from tillworks.operators.pagerank import pagerank
from tillworks.operators.sequences import count_transitions
from tillworks.operators.skew import HotKeys, join_dimension, join_node_attributes
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize, materialize_all


def build_checkout_baskets(dated_sales: DataFrame) -> Baskets:
    """Group products into baskets by transaction timestamp and customer."""
    # The timestamp goes first because it sorts faster than ids, which share a common prefix.
    return Baskets.of(
        dated_sales, ["transaction_timestamp", "customer_id"], "product_id"
    )


def find_associated_pairs(baskets: Baskets, min_count: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_count` baskets, with confidence and lift."""
    products, pairs = materialize_all(
        baskets.item_counts(), baskets.pair_counts(min_count)
    )
    return join_node_attributes(pairs, products, ["a", "b"]).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "baskets AS pair_baskets",
        "a_baskets AS baskets_a",
        "b_baskets AS baskets_b",
        "baskets / a_baskets AS confidence",
        f"baskets / a_baskets * {baskets.count} / b_baskets AS lift",
    )


def find_frequent_bundles(
    baskets: Baskets, min_count: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Find itemsets that occur in at least `min_count` baskets and have support >= 1 / `one_in`."""
    itemsets = baskets.frequent_sets(max(min_count, -(-baskets.count // one_in)))
    return itemsets.selectExpr(
        "array_join(itemset, ',') AS products",
        "size(itemset) AS set_size",
        "baskets AS basket_count",
        f"try_divide(baskets, {baskets.count}) AS support",
    )


def group_product_families(
    baskets: Baskets, min_count: int = 2, one_in: int = 20
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are linked if they share at least `min_count` baskets and their Jaccard similarity
    is at least 1 / `one_in`. The similarity threshold keeps best-sellers from linking everything.
    """
    links = OverlapThreshold(min_count, one_in).links(baskets)
    roots = connected_components(links.edges).toDF("item", "family_id")
    sizes = roots.groupBy("family_id").agg(count("*").alias("others"))
    members = links.items.join(roots, "item", "left")
    members = members.withColumn("family_id", coalesce("family_id", "item"))
    return join_dimension(
        members, sizes, ["family_id"], "left", HotKeys(roots, ["family_id"])
    ).selectExpr(
        "item AS product_id",
        "family_id",
        "zeroifnull(others) + 1 AS family_size",
        "link_count",
    )


def purchase_pagerank(dated_sales: DataFrame) -> DataFrame:
    """Compute product PageRank over the transitions between customers' consecutive purchases."""
    return pagerank(materialize(count_transitions(dated_sales))).withColumnRenamed(
        "node", "product_id"
    )


@query
def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of products bought together, with confidence and lift."""
    return find_associated_pairs(
        build_checkout_baskets(tables.read_dated_sales(spark, data_dir))
    )


@query
def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List frequent itemsets of any size as candidates for product bundles."""
    return find_frequent_bundles(
        build_checkout_baskets(tables.read_dated_sales(spark, data_dir))
    )


@query
def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a family, its connected component in the co-purchase graph."""
    return group_product_families(
        build_checkout_baskets(tables.read_dated_sales(spark, data_dir))
    )


@query
def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the purchase transition graph."""
    return purchase_pagerank(tables.read_dated_sales(spark, data_dir))
