"""Customer segmentation by RFM clustering and customer-product community detection."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from tillworks.operators.communities import detect_communities
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.reports.customers import compute_rfm
from tillworks.sources import tables
from tillworks.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# Exceeds the log of any finite double, so only infinite values are clipped.
_MAX_LOG = 710


def cluster_customers_by_rfm(
    dated_sales: DataFrame, num_clusters: int = 4, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Cluster customers with k-means on standardized log recency, frequency and spend.

    Cluster IDs are ordered by ascending spend to keep them roughly comparable across runs. Raises
    RuntimeError if k-means does not converge within `max_steps` iterations.
    """
    log_features = [
        expr(f"least(log1p({column}), {_MAX_LOG})") for column in _RFM_COLUMNS
    ]
    customers, metrics = materialize_with_metrics(
        compute_rfm(dated_sales),
        count=count("*"),
        means=array(*map(avg, log_features)),
        spreads=array(*map(stddev_pop, log_features)),
    )
    if not metrics["count"]:
        return customers.withColumn("cluster", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            log_features, metrics["means"], metrics["spreads"], strict=True
        )
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, maxIter=max_steps + 1).fit(
        features_df
    )
    if model.summary.numIter > max_steps:
        raise RuntimeError(f"the clusters did not settle in {max_steps} steps")
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    cluster_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, cluster_id.cast("int").alias("cluster")
    )


def detect_purchase_communities(sales: DataFrame) -> DataFrame:
    """Detect communities in the bipartite customer-product purchase graph.

    Returns one row per customer and per product. A community's ID is its best-selling product.
    """
    edges = sales.groupBy("customer_id", "product_id").agg(count("*").alias("weight"))
    communities = detect_communities(edges, "customer_id", "product_id")
    log.info("Modularity of the shopper communities: %.3f", communities.modularity)

    members = communities.left.selectExpr(
        "'customer' AS member_kind",
        "customer_id AS member_id",
        "degree AS sale_count",
        "label",
    ).union(communities.right.selectExpr("'product'", "product_id", "degree", "label"))
    is_product = "member_kind = 'product'"
    community_stats = members.groupBy("label").agg(
        expr(
            f"min_by(member_id, struct(NOT {is_product}, -sale_count, member_id)) community_id"
        ),
        expr(f"count_if(NOT {is_product}) AS community_customers"),
        expr(f"count_if({is_product}) AS community_products"),
    )
    return join_dimension(members, community_stats, ["label"]).drop("label")


@query
def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four clusters by recency, frequency and spend."""
    return cluster_customers_by_rfm(tables.read_dated_sales(spark, data_dir))


@query
def shopper_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer and product to a community, for merchandising and campaigns."""
    return detect_purchase_communities(tables.sales(spark, data_dir))
