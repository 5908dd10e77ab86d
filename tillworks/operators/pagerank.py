"""PageRank on a weighted, directed graph, with a guaranteed relative error bound for every node."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from tillworks.operators.skew import (
    HotKeys,
    get_broadcast_threshold,
    join_dimension,
    join_node_attributes,
)
from tillworks.sources.scratch import (
    materialize,
    materialize_with_metrics,
    persisted,
    release,
)

_STEPS_PER_CHECKPOINT = 6

# Size of a Spark row holding a node's numeric ID and score.
_SCORE_BYTES = 24


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute `in_weight` and `score` per `node` from (`source`, `target`, `weight`) edges.

    A zero-weight edge only adds its endpoints to the graph. Dangling nodes distribute their score
    uniformly over all nodes. The scores sum to 1.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, away, to)"
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node")
        .agg(F.sum("away").alias("out_weight"), F.sum("to").alias("in_weight"))
        .withColumn("number", monotonically_increasing_id()),
        count=count("*"),
    )
    transitions = join_node_attributes(
        edges.filter("weight > 0"), nodes, ["source", "target"]
    ).selectExpr(
        "source_number AS source",
        "target_number AS target",
        f"{damping}D * weight / source_out_weight AS share",
    )
    # Zero-weight self-loops preserve each node and its previous score across an iteration.
    links = materialize(transitions.union(nodes.selectExpr("number", "number", "0D")))
    initial_state = nodes.selectExpr("number AS target", f"{damping}D AS inflow")

    if metrics["count"] * _SCORE_BYTES <= get_broadcast_threshold(edges.sparkSession):
        # Partition the links by target and broadcast the scores to avoid further shuffles.
        with persisted(
            links.repartition(max(links.rdd.getNumPartitions(), 1), "target")
        ) as links_by_target:
            scores = _run_power_iteration(
                lambda scores: links_by_target.join(broadcast(scores), "source"),
                initial_state,
                1 - damping,
                tolerance,
            )
    else:
        hot_sources = HotKeys(links, ["source"])
        scores = _run_power_iteration(
            lambda scores: join_dimension(
                links, scores, hot_sources.keys, hot=hot_sources
            ),
            initial_state,
            1 - damping,
            tolerance,
        )
    release(links)
    return nodes.join(scores, "number").select("node", "in_weight", "score")


def _run_power_iteration(
    join_links: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    teleport: float,
    tolerance: float,
) -> DataFrame:
    """Propagate scores along the links until convergence, then normalize them to sum to 1.

    Any score vector is the exact solution for some non-uniform teleport vector, namely each node's
    score minus its inflow. Scores are linear and monotonic in that vector, so once it is uniform to
    within `tolerance`, each score is within `tolerance` of its limit.
    """
    while True:
        previous_state = state
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = (
                join_links(
                    state.selectExpr(
                        "target AS source", f"inflow + {teleport}D AS score"
                    )
                )
                .groupBy("target")
                .agg(
                    expr("sum(share * score) AS inflow"),
                    expr("max(IF(share = 0, score, NULL)) AS score"),
                )
            )
        state, metrics = materialize_with_metrics(
            state,
            total=F.sum("score"),
            least_jump=expr("min(score - inflow)"),
            mean_jump=expr("avg(score - inflow)"),
            greatest_jump=expr("max(score - inflow)"),
        )
        release(previous_state)
        if (
            metrics["total"] is None
            or metrics["greatest_jump"] <= (1 + tolerance) * metrics["least_jump"]
        ):
            return state.select("target", col("score") / metrics["total"]).toDF(
                "number", "score"
            )
        teleport = metrics["mean_jump"]
