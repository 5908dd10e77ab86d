"""Running aggregates over ordered rows, without sending all rows of a key to one task.

A plain window sorts each key in a single task. This module splits a key's rows into consecutive
blocks, scans each block independently, and combines it with the aggregates of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillworks.functions.times import MICROS_PER_SECOND
from tillworks.operators.skew import HotKeys, get_shuffle_partitions
from tillworks.sources.scratch import materialize

_BLOCKS_PER_TASK = 4
# Block boundaries are accurate to within 1 / _QUANTILE_ACCURACY of a block.
_QUANTILE_ACCURACY = 4
_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A blockwise aggregate: its input, its aggregate function and how to merge partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows, 0 for the first row."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def greatest(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding rows, null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: Column | str) -> RunningAggregate:
    """Define a running minimum over the preceding rows, null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over the preceding rows with the same key.

    `block` must be non-decreasing along `order`. It may be null for all rows of a key that is too
    small to need splitting, or None if no key needs it. `keys` must not be null.
    """
    blocked = rows.withColumn(_BLOCK_COLUMN, lit(block).cast("bigint"))
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    key_window = (
        Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN).rowsBetween(*preceding_frame)
    )

    block_aggregates = (
        blocked.filter(isnotnull(_BLOCK_COLUMN))
        .groupBy(*keys, _BLOCK_COLUMN)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    block_prefixes = block_aggregates.select(
        *keys,
        _BLOCK_COLUMN,
        *(
            agg.aggregate(name).over(key_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
    )
    local_prefixes = blocked.withColumns(
        {
            name: agg.aggregate(agg.value).over(block_window)
            for name, agg in aggregates.items()
        }
    )
    return local_prefixes.join(block_prefixes, [*keys, _BLOCK_COLUMN], "left").select(
        *rows.columns,
        *(
            agg.combine(f"_{name}", name).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def time_quantile_block(rows: DataFrame, timestamp_column: str) -> Column:
    """Map each timestamp to a block index, splitting `rows` into blocks of roughly equal size.

    Boundaries are approximate quantiles, a few per task, so even very short bursts are split.
    """
    levels = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession) - 1
    ).bit_length()
    probabilities = ", ".join(f"{step / 2**levels}D" for step in range(1, 2**levels))
    micros_expr = f"unix_micros({timestamp_column})"
    quantiles_expr = f"percentile_approx({micros_expr}, array({probabilities}), {_QUANTILE_ACCURACY << levels})"
    bounds = rows.selectExpr(quantiles_expr).first()[0]
    if not bounds:
        return lit(0)
    steps = ", ".join(str(2**level) for level in reversed(range(levels)))
    bound_expr = (
        f"array({', '.join(f'{bound}L' for bound in bounds)})[passed + step - 1]"
    )
    binary_search_expr = (
        f"(passed, step) -> IF({micros_expr} >= {bound_expr}, passed + step, passed)"
    )
    return expr(f"aggregate(array({steps}), 0, {binary_search_expr})")


def hot_key_time_block(
    rows: DataFrame, keys: Sequence[str], timestamp_column: str
) -> Column:
    """Return the `time_quantile_block` index for hot keys, and null for all other keys."""
    is_hot = HotKeys(rows, keys).condition
    return when(is_hot, time_quantile_block(rows.filter(is_hot), timestamp_column))


def with_trailing_counts(
    rows: DataFrame,
    keys: Sequence[str],
    timestamp_column: str,
    count_columns: Sequence[str],
    window_seconds: Mapping[str, int],
) -> DataFrame:
    """Add `<column>_<window>`: the per-key sum of each count column over each trailing window.

    Requires one row per key and timestamp. Each row adds its counts at its own timestamp and
    subtracts them one window length later, so a running total replaces a range window.
    """
    offsets = ", ".join(
        str(seconds) for seconds in sorted({0, *window_seconds.values()})
    )
    shifted_time_expr = f"timestamp_micros(unix_micros({timestamp_column}) + _shift * {MICROS_PER_SECOND}L)"
    deltas = rows.withColumn("_shift", expr(f"explode(array({offsets}))"))
    totals = {
        f"{column}_{window}": total(
            expr(f"CASE _shift WHEN 0 THEN {column} WHEN {seconds} THEN -{column} END")
        )
        for window, seconds in window_seconds.items()
        for column in count_columns
    }
    deltas = deltas.withColumn(timestamp_column, expr(shifted_time_expr))
    block = hot_key_time_block(deltas, keys, timestamp_column)
    running_totals = with_running_aggregates(
        deltas, keys, [timestamp_column, "_shift"], block, **totals
    )
    return running_totals.filter("_shift = 0").drop("_shift")


def with_global_running_aggregates(
    rows: DataFrame, order: Sequence[Column | str], **aggregates: RunningAggregate
) -> DataFrame:
    """Apply `with_running_aggregates` over a global ordering, which must have no ties.

    The blocks are range partitions. They are materialized because Spark picks their boundaries by
    sampling, and every downstream step must see the same ones.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    return with_running_aggregates(
        materialize(partitioned), [], order, col("_range"), **aggregates
    ).drop("_range")
