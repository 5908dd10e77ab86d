"""Exact item co-occurrence counts for market basket analysis.

Regular baskets are small, so they are stored as arrays and their combinations are enumerated. A
shared account can produce an oversized basket covering much of the catalog. These are never
collected into one row, and are probed for candidate itemsets instead of being fully expanded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    element_at,
    expr,
    lit,
    size,
    struct,
    when,
)

from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.skew import join_dimension, get_shuffle_partitions
from tillworks.sources.scratch import materialize, materialize_with_metrics, release

MAX_REGULAR_BASKET_ROWS = 32

# Largest per-group row limit that Spark applies before the shuffle (window group limit).
_MAX_OVERSIZED_BASKETS = 1000


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets and their total count.

    `ordinary` has one sorted `items` array per regular basket. `oversized` has one row per
    (`basket`, `item`), or is None if there are no oversized baskets.
    """

    ordinary: DataFrame
    oversized: DataFrame | None
    count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], item_col: str) -> "Baskets":
        """Group distinct `item_col` values into baskets by `keys`. These columns must be non-null.

        The first pass collects just enough rows per basket to detect oversized ones. If there are
        any, a second pass fetches all of their items.
        """
        basket_items = df.select(*keys, col(item_col).alias("item"))
        collected_df = (
            top_n_per_group(basket_items, keys, ["item"], MAX_REGULAR_BASKET_ROWS + 1)
            .withColumn("items", collect_list("item").over(Window.partitionBy(*keys)))
            .filter("position = 1")
            .select(
                expr("sort_array(array_distinct(items)) AS items"),
                when(size("items") > MAX_REGULAR_BASKET_ROWS, struct(*keys)).alias(
                    "basket"
                ),
            )
        )
        baskets, metrics = materialize_with_metrics(
            collected_df, baskets=F.count("*"), oversized=F.count("basket")
        )
        oversized = None
        if metrics["oversized"]:
            oversized_keys = materialize(baskets.select("basket").dropna())
            keyed_items = basket_items.select(struct(*keys).alias("basket"), "item")
            oversized = materialize(
                join_dimension(
                    keyed_items, oversized_keys, ["basket"], "left_semi"
                ).distinct()
            )
        return cls(
            baskets.filter("basket IS NULL").select("items"),
            oversized,
            metrics["baskets"],
        )

    def item_counts(self) -> DataFrame:
        """Count the `baskets` containing each `item`."""
        items = self.ordinary.selectExpr("explode(items) AS item")
        if self.oversized is not None:
            items = items.union(self.oversized.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def ordinary_pair_counts(self) -> DataFrame:
        """Count the regular `baskets` containing each co-occurring item pair `a` < `b`."""
        pairs = self._ordinary_pairs(min_items=2)
        return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))

    def pair_counts(self, min_support: int) -> DataFrame:
        """Return item pairs `a` < `b` with a `baskets` count of at least `min_support`."""
        counts = self.ordinary_pair_counts()
        if self.oversized is not None:
            basket_items = self.oversized.withColumn("needed", lit(min_support))
            counts = add_oversized_counts(counts, basket_items)
        return counts.filter(f"baskets >= {min_support}")

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return each sorted `itemset` of two or more items in at least `min_support` baskets.

        As in Apriori, itemsets grow one item at a time and only frequent ones are extended.
        """
        pairs, metrics = materialize_with_metrics(
            self.pair_counts(min_support), sets=F.count("*")
        )
        result = current_level = pairs.selectExpr("array(a, b) AS itemset", "baskets")
        regular_itemsets = self._ordinary_pairs(min_items=3).selectExpr(
            "array(a, b) AS itemset", "rest"
        )
        oversized_itemsets = None
        if self.oversized is not None:
            oversized_itemsets = self._probe(
                self.oversized.selectExpr("basket", "array(item) itemset"), pairs
            )
        while metrics["sets"]:
            extendable_itemsets = regular_itemsets.filter("size(rest) > 0")
            regular_itemsets = _extend_itemsets(
                join_dimension(
                    extendable_itemsets, current_level, ["itemset"], "left_semi"
                )
            )
            occurrences = regular_itemsets.select("itemset")
            if oversized_itemsets is not None:
                previous_itemsets = oversized_itemsets
                oversized_itemsets = self._probe(
                    join_dimension(
                        previous_itemsets, current_level, ["itemset"], "left_semi"
                    ),
                    pairs,
                )
                release(previous_itemsets)
                occurrences = occurrences.union(oversized_itemsets.select("itemset"))
            counts = occurrences.groupBy("itemset").agg(F.count("*").alias("baskets"))
            current_level, metrics = materialize_with_metrics(
                counts.filter(f"baskets >= {min_support}"), sets=F.count("*")
            )
            result = result.union(current_level)
        return result

    def _ordinary_pairs(self, min_items: int) -> DataFrame:
        """List pairs `a` < `b` in baskets of `min_items` or more; `rest` holds items after `b`."""
        return (
            self.ordinary.filter(f"size(items) >= {min_items}")
            .selectExpr("items", "explode(items) AS a")
            .selectExpr("*", "posexplode(items) AS (at, b)")
            .filter("a < b")
            .selectExpr("a", "b", "slice(items, at + 2, size(items)) AS rest")
        )

    def _probe(self, occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
        """Extend each itemset with basket items that form a frequent pair with its last item."""
        candidates = join_dimension(
            occurrences.withColumn("a", element_at("itemset", -1)),
            pairs.selectExpr("a", "b AS item"),
            ["a"],
        )
        matches = candidates.join(self.oversized, ["basket", "item"], "left_semi")
        return materialize(
            matches.selectExpr("basket", "array_append(itemset, item) AS itemset")
        )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Emit one extended `itemset` for each remaining basket item in `rest`."""
    return occurrences.selectExpr(
        "itemset", "rest", "posexplode(rest) AS (at, item)"
    ).selectExpr(
        "array_append(itemset, item) AS itemset",
        "slice(rest, at + 2, size(rest)) AS rest",
    )


def add_oversized_counts(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add oversized basket counts to `pairs`, including any new pair that meets minimum support.

    `basket_items` has columns `basket`, `item` and `needed`, the item's minimum pair support.

    Uses prefix filtering, as in set-similarity joins. Each item's largest baskets, fewer than
    `needed`, form its suffix. A pair that meets minimum support must still share a basket in both
    prefixes, so suffix baskets only need checking for existing candidate pairs.
    """
    items_with_basket_size = join_dimension(
        basket_items, basket_items.groupBy("basket").count(), ["basket"]
    )
    largest_baskets = top_n_per_group(
        items_with_basket_size,
        ["item"],
        [desc("count"), "basket"],
        _MAX_OVERSIZED_BASKETS,
    )
    basket_items = basket_items.select("basket", "item")
    suffix_df = materialize(
        largest_baskets.filter("position < needed").select(basket_items.columns)
    )
    prefix_df = materialize(
        basket_items.join(suffix_df, basket_items.columns, "left_anti")
    )
    repartitioned_df = prefix_df.repartition(
        get_shuffle_partitions(pairs.sparkSession), *prefix_df.columns
    )
    prefix_pairs = join_dimension(
        repartitioned_df.toDF("basket", "a"), prefix_df.toDF("basket", "b"), ["basket"]
    )
    candidates = materialize(
        pairs.union(prefix_pairs.filter("a < b").selectExpr("a", "b", "1L"))
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    directed_pairs = candidates.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (owner, item)"
    )
    suffix_matches = (
        join_dimension(directed_pairs, suffix_df.toDF("basket", "owner"), ["owner"])
        .join(basket_items, basket_items.columns, "left_semi")
        .select("a", "b", "basket")
        .distinct()
    )
    return (
        candidates.union(suffix_matches.selectExpr("a", "b", "1L"))
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
