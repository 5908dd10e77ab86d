"""Hot key detection and skew-resistant joins.

A guest account or a best-selling product can account for a third of all rows. Plain aggregations
tolerate this thanks to map-side partial aggregation, but joins and windows need these helpers.
"""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# A key is hot when its rows alone would fill this fraction of an average shuffle partition.
HOT_TASK_SHARE = 0.25

_COUNTERS_PER_HOT_KEY = 10
_MAX_COUNTERS = 1_000_000
_SALT_COLUMN = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The hot values of `keys` in `rows`, detected lazily and cached.

    A value with fewer than about `min_rows` rows is never hot, regardless of its share of the data.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], min_rows: int = 0):
        self.keys = keys
        self._search = cache(partial(_find_hot_key_hashes, rows, [keys], min_rows))

    @classmethod
    def together(cls, rows: DataFrame, *key_sets: Sequence[str]) -> list["HotKeys"]:
        """Create one instance per key set, all sharing a single pass over `rows`."""
        find_hashes = cache(partial(_find_hot_key_hashes, rows, key_sets))
        instances = [cls(rows, keys) for keys in key_sets]
        for instance in instances:
            instance._search = find_hashes
        return instances

    @property
    def fingerprints(self) -> list[int]:
        """The hashes of the hot keys, found with a frequent-items sketch.

        By definition there are at most four per shuffle partition, so the list stays small at any
        data size. It affects only how work is partitioned, never the results.
        """
        return self._search()[_key_hash_expr(self.keys)]

    @property
    def condition(self) -> Column:
        """A predicate matching rows with a hot key, usable on any DataFrame with the key columns."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.fingerprints)
        return F.expr(
            f"{_key_hash_expr(self.keys)} IN ({hash_literals})"
            if hash_literals
            else "false"
        )


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _find_hot_key_hashes(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], min_rows: int = 0
) -> dict[str, list[int]]:
    max_hot_keys = int(get_shuffle_partitions(rows.sparkSession) / HOT_TASK_SHARE)
    max_hot_keys = min(max_hot_keys, _MAX_COUNTERS // _COUNTERS_PER_HOT_KEY)
    hash_exprs = list(map(_key_hash_expr, key_sets))
    sketches = (
        f"approx_top_k({expr}, {max_hot_keys}, {max_hot_keys * _COUNTERS_PER_HOT_KEY})"
        for expr in hash_exprs
    )
    total_rows, *frequent_items = rows.selectExpr("count(*)", *sketches).first()
    return {
        expr: [
            key_hash
            for key_hash, count in counts
            if count * max_hot_keys >= total_rows and count >= min_rows
        ]
        for expr, counts in zip(hash_exprs, frequent_items, strict=True)
    }


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= get_broadcast_threshold(rows.sparkSession)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension that has few rows per key.

    A small dimension is broadcast. Otherwise fact rows with a hot key are salted with their source
    partition ID, which is stable across retries, and only those keys' dimension rows are replicated.
    Pass `hot` to detect hot keys on a cheaper DataFrame than `facts`, or to reuse them across joins.
    `how` must be an inner join or any left join type.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    is_hot = (hot or HotKeys(facts, keys)).condition
    num_salts = get_shuffle_partitions(facts.sparkSession)
    salted = facts.withColumn(
        _SALT_COLUMN, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = dimension.withColumn(_SALT_COLUMN, explode(salts))
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def join_node_attributes(
    pairs: DataFrame, nodes: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Join `nodes` on each of the `endpoints` columns, using its first column as the join key.

    The other columns of `nodes` are added once per endpoint, as `<endpoint>_<column>`.
    """
    result = pairs
    for endpoint, hot in zip(
        endpoints,
        HotKeys.together(pairs, *([endpoint] for endpoint in endpoints)),
        strict=True,
    ):
        renamed = nodes.toDF(
            endpoint, *(f"{endpoint}_{column}" for column in nodes.columns[1:])
        )
        result = join_dimension(result, renamed, [endpoint], hot=hot)
    return result
