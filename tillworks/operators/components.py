"""Connected components of a large undirected graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never increases, and even a long chain converges in a
logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillworks.operators.skew import join_dimension
from tillworks.sources.scratch import materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum ID in its component.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    edges = edges.toDF("x", "y").filter("x <> y")
    edges = edges.selectExpr("greatest(x, y) AS node", "least(x, y) AS root")
    steps = (_large_star, _small_star)
    previous_edges, unchanged_steps = edges, 0
    while unchanged_steps < len(steps):
        updated_edges = (
            steps[0](edges).groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        materialized_edges, metrics = materialize_with_metrics(
            updated_edges, moves=count_if("moved")
        )
        release(previous_edges)
        previous_edges = materialized_edges
        edges = materialized_edges.drop("moved")
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
        steps = steps[::-1]
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_min_neighbours = _min_neighbours(edges).toDF("root", "lowest")
    return join_dimension(edges, root_min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    return join_dimension(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node",
        "lowest AS root",
        "root <> lowest AS moved",
    )
