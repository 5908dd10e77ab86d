"""Exact order statistics for groups of any size.

Spark's built-in exact percentile collects all values of a group in one task. This module first
builds a histogram over narrow buckets, then sorts only the buckets that contain a requested rank.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# Column holding the group's row count, available to rank expressions and included in the result.
GROUP_SIZE = "group_size"

_BANDS_PER_DOUBLING = 64


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with its keys, its size and the value at each named rank in `ranks`.

    Ranks are 1-based expressions over `GROUP_SIZE`, in ascending order; tied values occupy separate
    ranks. Values must not be null or NaN. Null keys are grouped like any other key.
    """
    bucket_expr = f"sign(value) * rint(log2(1 + abs(value)) * {_BANDS_PER_DOUBLING})"
    histogram = (
        df.groupBy(*keys, col(value_column).alias("value"))
        .count()
        .selectExpr(
            f"struct({', '.join(keys)}) AS key",
            f"{bucket_expr} AS band",
            "value",
            "count",
        )
    )

    group_window = Window.partitionBy("wanted_key")
    buckets = (
        histogram.groupBy(
            col("key").alias("wanted_key"), col("band").alias("wanted_band")
        )
        .agg(F.sum("count").alias("in_band"))
        .withColumn(
            "to_band_end", F.sum("in_band").over(group_window.orderBy("wanted_band"))
        )
        .withColumn(GROUP_SIZE, F.sum("in_band").over(group_window))
        .withColumn("below_band", expr("to_band_end - in_band"))
    )
    first_rank = expr("below_band + 1")
    last_rank = col("to_band_end")
    target_buckets = buckets.filter(
        reduce(or_, (rank.between(first_rank, last_rank) for rank in ranks.values()))
    )

    # Null-safe equality adds no filter to the scan, so both sides reuse the histogram's shuffle.
    candidates = histogram.join(
        target_buckets, expr("key = wanted_key AND band <=> wanted_band")
    )
    bucket_window = Window.partitionBy("key", "band").orderBy("value")
    ranked = candidates.withColumn(
        "reach", col("below_band") + F.sum("count").over(bucket_window)
    )
    cumulative_count = col("reach")
    value = col("value")
    return (
        ranked.groupBy("key", GROUP_SIZE)
        .agg(
            *(
                F.min(when(cumulative_count >= rank, value)).alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("key.*", GROUP_SIZE, *ranks)
    )
