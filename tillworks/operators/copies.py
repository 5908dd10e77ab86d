"""Skew-tolerant row replication, numbering and deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from tillworks.operators import running
from tillworks.operators.skew import get_shuffle_partitions

_ROWS_PER_CHUNK = 10_000
_NUMBERING_BUCKETS = 16_384


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row by its positive `count_col` value, numbering copies from 1 in `index_col`.

    Rows with large counts are first split into chunks and repartitioned across the cluster.
    """
    single_chunk_df = df.filter(f"{count_col} <= {_ROWS_PER_CHUNK}").withColumn(
        "_first", expr("1L")
    )
    multi_chunk_df = (
        df.filter(f"{count_col} > {_ROWS_PER_CHUNK}")
        .withColumn(
            "_first", expr(f"explode(sequence(1L, {count_col}, {_ROWS_PER_CHUNK}))")
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    index_expr = (
        f"explode(sequence(_first, least(_first + {_ROWS_PER_CHUNK - 1}, {count_col})))"
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(index_col, expr(index_expr))
        .drop("_first")
    )


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Number identical rows from 1 in `index_col`, so each can get independent random draws."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return repeat_rows(row_counts, "_copies", index_col).drop("_copies")


def drop_nearby_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per `keys` within each Arrow batch. Duplicates across batches remain.

    Streaming `dropDuplicates` shuffles all rows for a key to one task. This step needs no shuffle
    and reduces that input to one row per key for each Arrow batch of several thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"place": np.arange(len(batch)), **{key: batch[key] for key in keys}}
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(np.sort(first_indices["place_min"].to_numpy()))

    return df.mapInArrow(deduplicate_batches, df.schema)


def number_rows(df: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Add a contiguous zero-based index, in an order determined only by the unique `key_col`."""
    bucket = pmod(xxhash64(key_col), lit(_NUMBERING_BUCKETS))
    return running.with_running_aggregates(
        df, [], [key_col], bucket, **{index_col: running.total(lit(1))}
    )
