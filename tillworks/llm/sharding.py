"""Hilbert-curve sharding for multi-column data skipping, using only built-in Spark functions.

Each column is bucketed by quantile, the rows are sorted along a Hilbert curve through the resulting
grid, and the sorted rows are split into equal-sized shards. A segment of the curve is a compact
region, so every shard covers a narrow range of every column and can be pruned using Parquet
statistics.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    spark_partition_id,
)

from tillworks.llm.columns import int_array_literal, unique_column_name
from tillworks.llm.hilbert import hilbert_index
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize, release

DEFAULT_NUM_SHARDS = 16
BITS_PER_DIMENSION = 8

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], place: str
) -> DataFrame:
    """Range-partition, sort and materialize `rows`, adding an increasing row id named `place`."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn(place, monotonically_increasing_id()))


def _block(place: str) -> Column:
    return shiftright(place, _ROW_INDEX_BITS)


def _partition_offsets(
    rows: DataFrame, place: str, weight: Column
) -> tuple[Column, int]:
    """Return the cumulative weight of preceding partitions, and the total weight.

    Collects one value per partition to the driver.
    """
    totals = dict(rows.groupBy(_block(place)).agg(F.sum(weight)).collect())
    partition_ids = range(max(totals, default=0) + 1)
    offsets = list(accumulate((totals.get(pid, 0) for pid in partition_ids), initial=0))
    return from_json(lit(str(offsets)), "array<long>")[_block(place)], offsets[-1]


def _quantile_bucket(rows: DataFrame, column: str, bits: int) -> Column:
    """Map each value to one of 2 ** `bits` buckets by its exact percentile rank.

    This spreads values of any orderable type evenly over the axis, with each value spanning a range
    proportional to its row count. Nulls go to bucket 0. Collects one boundary per bucket.
    """
    counts = rows.groupBy(rows[column].alias("value")).agg(count("*").alias("rows"))
    counts = _range_partition(counts, ["value"], "place")
    offset, total = _partition_offsets(counts, "place", col("rows"))
    running_count = F.sum("rows").over(
        Window.partitionBy(_block("place")).orderBy("place")
    )
    quantile = (offset + running_count - col("rows") / 2) / max(total, 1)
    buckets = counts.select(
        "value", floor(quantile * 2**bits).cast("int").alias("cell")
    )
    bounds = sorted(
        buckets.filter("value IS NOT NULL")
        .groupBy("cell")
        .agg(F.min("value"))
        .collect()
    )
    release(counts)
    if not bounds:
        return lit(0)
    bucket_ids, lower_bounds = zip(*bounds)
    bucket_index = size(
        F.filter(lit(list(lower_bounds)), lambda bound: bound <= rows[column])
    )
    return int_array_literal([0, *bucket_ids])[bucket_index]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int = DEFAULT_NUM_SHARDS,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, the row's zero-based position in its shard.

    Shard sizes differ by at most one row, so a dense grid cell may span several shards. Rows within
    a cell are ordered by `doc_id`, nulls first; remaining ties get adjacent positions. Nulls sort
    first in each dimension. With fewer rows than shards, some shards are empty. The three columns
    replace any of the same names, and all others pass through unchanged. Empty input returns no
    rows.
    """
    spark = docs.sparkSession
    index_col, source_col, row_id_col = (
        unique_column_name(docs, name) for name in ("index", "origin", "place")
    )
    buckets = run_concurrently(
        spark, *(partial(_quantile_bucket, docs, column, bits) for column in dimensions)
    )
    indexed = docs.withColumn(index_col, hilbert_index(buckets, bits))
    # Break ties by source partition so that a hot id is spread over many range partitions.
    indexed = indexed.withColumn(source_col, spark_partition_id())
    ordered = _range_partition(indexed, [index_col, "doc_id", source_col], row_id_col)

    offset, total = _partition_offsets(ordered, row_id_col, lit(1))
    rank = offset + col(row_id_col) % (1 << _ROW_INDEX_BITS)
    shard = call_function("div", rank * shards, lit(max(total, 1)))
    first_rank = call_function("div", shard * total + shards - 1, lit(shards))
    columns = {
        "curve_index": col(index_col),
        "shard": shard.cast("int"),
        "slot": rank - first_rank,
    }
    return ordered.withColumns(columns).drop(index_col, source_col, row_id_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet table partitioned by shard.

    Each task writes one contiguous segment of the curve, so a large shard is split into many files,
    each of them well clustered.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
