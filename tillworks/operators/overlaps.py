"""Link items by Jaccard similarity of their baskets, without enumerating oversized baskets' pairs.

Items with the same oversized baskets and the same total basket count form an equivalence class:
those baskets link either all or none of them to a given item. Each class is therefore evaluated
through one representative, and link counts are multiplied by the class size. Only pairs that also
share an ordinary basket are evaluated individually.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillworks.operators.baskets import Baskets, add_oversized_counts
from tillworks.operators.skew import join_dimension, join_node_attributes
from tillworks.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class Links:
    """Each `item` with its `link_count`, and enough edges (`a`, `b`) to preserve connectivity."""

    items: DataFrame
    edges: DataFrame


@dataclass(frozen=True)
class OverlapThreshold:
    """A link requires `at_least` shared baskets and a Jaccard similarity >= 1 / `one_in`."""

    at_least: int
    one_in: int

    def links(self, baskets: Baskets) -> Links:
        """Compute the links between the items in `baskets`."""
        items, pairs = materialize_all(
            baskets.item_counts(), self._pairs_to_judge(baskets)
        )
        if baskets.oversized is None:
            linked_pairs = join_node_attributes(pairs, items, ["a", "b"]).filter(
                self._suffices("baskets")
            )
            edges = materialize(linked_pairs.select("a", "b"))
            return Links(_sum_link_counts(items, _explode_endpoints(edges)), edges)

        item_classes = _with_equivalent_items(items, baskets.oversized)
        pairs = materialize(
            join_node_attributes(pairs, item_classes, ["a", "b"])
            .filter(self._suffices("baskets + least(a_oversized, b_oversized)"))
            .withColumn("x", least("a_stand_in", "b_stand_in"))
            .withColumn("y", greatest("a_stand_in", "b_stand_in"))
        )
        class_overlaps = self._shared_by_stand_ins(
            baskets.oversized, item_classes, pairs
        )
        item_edges = materialize(
            join_dimension(
                pairs,
                class_overlaps.selectExpr("a x", "b y", "baskets shared"),
                ["x", "y"],
                "left",
            )
            .fillna({"shared": 0})
            .filter(self._suffices("baskets + shared") & ~self._suffices("shared"))
            .select("a", "b")
        )

        class_edges = class_overlaps.filter(self._suffices("baskets"))
        # For links within a class, use the class size minus one to exclude the item itself.
        endpoints_expr = (
            "stack(2, a, b_twins, b, IF(a = b, -1, a_twins)) AS (stand_in, links)"
        )
        class_degrees = class_edges.selectExpr(endpoints_expr)
        class_degrees = materialize(
            class_degrees.groupBy("stand_in").agg(F.sum("links").alias("links"))
        )
        member_degrees = join_dimension(item_classes, class_degrees, ["stand_in"])
        return Links(
            _sum_link_counts(
                items,
                _explode_endpoints(item_edges).union(
                    member_degrees.select("item", "links")
                ),
            ),
            item_edges.union(class_edges.select("a", "b")).union(
                member_degrees.select("item", "stand_in")
            ),
        )

    def _pairs_to_judge(self, baskets: Baskets) -> DataFrame:
        min_shared = self.at_least if baskets.oversized is None else 1
        return baskets.ordinary_pair_counts().filter(col("baskets") >= min_shared)

    def _suffices(self, overlap_expr: str) -> Column:
        overlap = expr(overlap_expr)
        union_size = expr(f"a_baskets + b_baskets - ({overlap_expr})")
        return (overlap >= self.at_least) & (overlap * self.one_in >= union_size)

    def _shared_by_stand_ins(
        self, oversized: DataFrame, item_classes: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Count shared oversized `baskets` for class representatives `a` <= `b`.

        Covers the pairs that may meet the threshold and those referenced in `pairs`.
        """
        representatives = item_classes.filter("item = stand_in AND oversized > 0")
        min_overlap_expr = (
            f"greatest({self.at_least}, ceil(baskets / {self.one_in})) AS needed"
        )
        memberships = materialize(
            join_dimension(
                oversized,
                representatives.selectExpr("item", min_overlap_expr),
                ["item"],
            )
        )
        requested_pairs = pairs.filter("x < y AND least(a_oversized, b_oversized) > 0")
        counts = add_oversized_counts(
            requested_pairs.selectExpr("x a", "y b", "0L baskets"), memberships
        )
        counts = materialize(
            counts.union(representatives.select("item", "stand_in", "oversized"))
        )
        return materialize(join_node_attributes(counts, representatives, ["a", "b"]))


def _with_equivalent_items(items: DataFrame, oversized: DataFrame) -> DataFrame:
    """Add each item's `oversized` basket count, class size (`twins`) and representative (`stand_in`)."""
    # Fingerprint each item's set of oversized baskets with two 64-bit hashes.
    fingerprints = (
        bit_xor(xxhash64(lit(seed), "basket")).alias(f"mark{seed}") for seed in (0, 1)
    )
    signatures = oversized.groupBy("item").agg(
        count("*").alias("oversized"), *fingerprints
    )
    signatures = materialize(signatures.join(items, "item"))
    class_keys = ["baskets", "oversized", "mark0", "mark1"]
    classes = signatures.groupBy(class_keys).agg(
        F.min("item").alias("stand_in"), count("*").alias("twins")
    )
    item_classes = join_dimension(signatures, classes, class_keys).drop("baskets")
    return materialize(
        items.join(item_classes, "item", "left").selectExpr(
            "item",
            "baskets",
            "zeroifnull(oversized) AS oversized",
            "coalesce(twins, 1) AS twins",
            "coalesce(stand_in, item) AS stand_in",
        )
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(a, b)) AS item", "1L AS links")


def _sum_link_counts(items: DataFrame, link_counts: DataFrame) -> DataFrame:
    all_counts = link_counts.union(items.selectExpr("item", "0L"))
    return all_counts.groupBy("item").agg(F.sum("links").alias("link_count"))
