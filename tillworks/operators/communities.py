"""Community detection in bipartite graphs using modularity-based label propagation.

Standard label propagation lets hubs collapse the graph into one community. Here each node joins the
community where its edge weight most exceeds the weight expected from that community's size. The two
sides alternate, so all nodes on one side can update in parallel without lowering modularity. A
merge step combines communities that single-node moves cannot. See Liu and Murata, "An Efficient
Algorithm for Optimizing Bipartite Modularity in Bipartite Networks" (2010).
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64, zeroifnull

from tillworks.operators.skew import HotKeys, join_dimension, join_node_attributes
from tillworks.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    release,
)

# Labels are hashes, so scaling them by this tiny factor gives a deterministic tie-breaker.
_TIE_BREAK = "1e-28"


@dataclass(frozen=True)
class Communities:
    """Each side's nodes with their `degree` and community `label`, and the resulting modularity."""

    left: DataFrame
    right: DataFrame
    modularity: float


def detect_communities(
    edges: DataFrame, left: str, right: str, min_gain: float = 0.01
) -> Communities:
    """Detect communities from edges with `left` and `right` node columns and a positive `weight`.

    Iterates until modularity improves by at most `min_gain`, then returns the best assignment.
    Every community contains a right node. Only the best and current assignments stay materialized.
    """
    graph = _Graph(edges, left, right)

    def propagate_to_left(right_nodes: DataFrame) -> Communities:
        right_labels = graph.offers(right_nodes, right)
        left_nodes, modularity = graph.choose(graph.ties(right_labels, left), left)
        return Communities(left_nodes, right_labels, modularity)

    best = propagate_to_left(graph.degrees[right].withColumn("label", xxhash64(right)))
    gain = math.inf
    while gain > min_gain:
        left_labels = graph.offers(best.left, left)
        label_weights = materialize(graph.ties(left_labels, right))
        updated_right_nodes, _ = graph.choose(label_weights, right)
        merge_candidates = graph.wishes(label_weights, best.left, updated_right_nodes)
        current = propagate_to_left(
            _merge_communities(updated_right_nodes, merge_candidates)
        )
        gain = current.modularity - best.modularity
        best, discarded = (current, best) if gain > 0 else (best, current)
        release(
            left_labels,
            label_weights,
            updated_right_nodes,
            merge_candidates,
            discarded.left,
            discarded.right,
        )
    release(graph.edges, *graph.degrees.values())
    return replace(best, left=best.left.drop("gain"), right=best.right.drop("volume"))


def _merge_communities(
    right_nodes: DataFrame, merge_candidates: DataFrame
) -> DataFrame:
    """Relabel merged communities. To avoid chains, skip merges whose target is also a source."""
    merges = join_dimension(
        merge_candidates,
        merge_candidates.selectExpr("label AS united"),
        ["united"],
        "left_anti",
    )
    joined_df = join_dimension(right_nodes, merges, ["label"], "left")
    return joined_df.withColumn("label", coalesce("united", "label"))


class _Graph:
    """A materialized edge list with the weighted degrees of both endpoints."""

    def __init__(self, edges: DataFrame, left: str, right: str):
        materialized_edges, metrics = materialize_with_metrics(
            edges, weight=F.sum("weight")
        )
        self.total = float(metrics["weight"] or 1)
        self.left, self.right = sides = left, right
        self.hubs = self._hubs_of(materialized_edges)
        degree_dfs = (
            materialized_edges.groupBy(side).agg(F.sum("weight").alias("degree"))
            for side in sides
        )
        self.degrees = dict(zip(sides, materialize_all(*degree_dfs), strict=True))
        edges = materialized_edges
        for side, degrees in self.degrees.items():
            edges = self._attach(edges, degrees.toDF(side, f"{side}_degree"), side)
        self.edges = materialize(edges)
        # Hot keys are detected lazily, so they must reference a table that has not been released.
        self.hubs = self._hubs_of(self.edges)
        release(materialized_edges)

    def offers(self, nodes: DataFrame, side: str) -> DataFrame:
        """Return a side's labelled nodes with `volume`, their label's share of the total weight."""
        volumes = nodes.groupBy("label").agg(
            (F.sum("degree") / self.total).alias("volume")
        )
        return materialize(
            join_dimension(nodes.select(side, "degree", "label"), volumes, ["label"])
        )

    def ties(self, neighbour_labels: DataFrame, side: str) -> DataFrame:
        """Sum the edge weight (`tie`) from each node on `side` to each neighbouring label."""
        other_side = self.left if side == self.right else self.right
        return (
            self._attach(self.edges, neighbour_labels.drop("degree"), other_side)
            .groupBy(side, col(f"{side}_degree").alias("degree"), "label", "volume")
            .agg(F.sum("weight").alias("tie"))
        )

    def choose(self, label_weights: DataFrame, side: str) -> tuple[DataFrame, float]:
        """Return the best label for each node on `side` and the resulting modularity."""
        assignments = label_weights.groupBy(side, "degree").agg(
            expr(
                f"max_by(label, tie / degree - volume + label * {_TIE_BREAK}) AS label"
            ),
            expr("max(tie - degree * volume) AS gain"),
        )
        materialized_df, metrics = materialize_with_metrics(
            assignments, gain=zeroifnull(F.sum("gain"))
        )
        return materialized_df, metrics["gain"] / self.total

    def wishes(
        self, label_weights: DataFrame, left_nodes: DataFrame, right_nodes: DataFrame
    ) -> DataFrame:
        """Map each `label` to its best merge target (`united`), if larger, by right-side weights."""
        labelled_weights = self._attach(
            label_weights.selectExpr(self.right, "label AS a", "tie"),
            right_nodes.selectExpr(self.right, "label AS b"),
            self.right,
        )
        pairs, volumes = materialize_all(
            labelled_weights.filter("a <> b")
            .groupBy(expr("least(a, b) AS a"), expr("greatest(a, b) AS b"))
            .agg((F.sum("tie") / self.total).alias("tie")),
            left_nodes.selectExpr("label", "degree AS left", "0 AS right")
            .union(right_nodes.selectExpr("label", "0", "degree"))
            .groupBy("label")
            .agg(
                *((F.sum(side) / self.total).alias(side) for side in ("left", "right"))
            ),
        )
        merge_candidates = materialize(
            join_node_attributes(pairs, volumes, ["a", "b"])
            .withColumn("gain", expr("tie - a_left * b_right - b_left * a_right"))
            .filter("gain > 0")
            .withColumn(
                "larger", expr("IF(a_left + a_right >= b_left + b_right, a, b)")
            )
            .withColumn("label", expr("explode(array(a, b))"))
            .groupBy("label")
            .agg(expr("max(struct(gain, larger)).larger AS united"))
            .filter("label <> united")
        )
        release(pairs, volumes)
        return merge_candidates

    def _hubs_of(self, edges: DataFrame) -> dict[str, HotKeys]:
        hot_keys = HotKeys.together(edges, [self.left], [self.right])
        return dict(zip((self.left, self.right), hot_keys, strict=True))

    def _attach(self, edges: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
        return join_dimension(edges, nodes, [side], hot=self.hubs[side])
