"""Score recommendation candidates by summing weighted votes from the rules of purchased products.

Each purchase yields hundreds of votes, too many to shuffle as rows. Instead, each product's rules
are packed into one row, joined to its purchases, and unpacked and summed within a task.

Each purchase row holds a `customer_id`, an integer-indexed `product_id`, the purchase count
(`times`), the product's packed rules, and `slack`: an upper bound on the strength of any one of its
remaining rules.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.skew import join_dimension, get_shuffle_partitions
from tillworks.sources.scratch import materialize, release

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_BATCH = 1 << 19
_BYTES_PER_TASK = 1 << 28
# Outweighs any sum of votes, which excludes products the customer has already purchased.
_EXCLUSION_SCORE = -(1 << 62)


def index_byte_width(num_products: int) -> int:
    """Return the number of bytes needed to index `num_products` products."""
    return max(1, (num_products.bit_length() + 7) // 8)


def pack_rules(rules: DataFrame, byte_width: int) -> DataFrame:
    """Pack each product's rules into one row.

    `others` holds the target IDs at `byte_width` bytes each, and `runs` holds their run-length
    encoded strengths.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["rules"].flatten().to_numpy().astype("<i8")
            offsets = np.append(0, np.cumsum(batch["rules"].value_lengths().to_numpy()))
            run_offsets = np.union1d(offsets, np.flatnonzero(np.diff(values >> 32)) + 1)
            runs = np.column_stack(
                [values[run_offsets[:-1]] >> 32, np.diff(run_offsets)]
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "product_id": batch["product_id"],
                    "others": _pack_bytes(
                        values.view(np.uint8).reshape(-1, 8)[:, :byte_width], offsets
                    ),
                    "runs": _pack_bytes(runs, np.searchsorted(run_offsets, offsets)),
                }
            )

    sorted_rules = expr(
        "sort_array(collect_list(shiftleft(strength, 32) + other_id)) AS rules"
    )
    schema = "product_id int, others binary, runs binary"
    return (
        rules.groupBy("product_id").agg(sorted_rules).mapInArrow(pack_batches, schema)
    )


def select_candidates(
    purchases: DataFrame, n: int, byte_width: int, total_bytes: int
) -> DataFrame:
    """Return each `other_id` that could be in a customer's top `n`, with its partial score (`merit`).

    `slack` bounds how much a score can still increase. If even a product with no votes could reach
    the top `n`, the customer gets a single row with a null `other_id` instead. Each customer's votes
    must fit in memory. `total_bytes` is the approximate size of all packed rules in `purchases`.
    """

    def select_bucket_candidates(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        customers, customer_idx, other_ids, scores = _sum_votes(batch, byte_width)
        slacks = np.zeros(len(customers.dictionary), np.int64)
        max_gains = batch["slack"].to_numpy() * batch["times"].to_numpy()
        np.add.at(slacks, customers.indices.to_numpy(), max_gains)

        starts = np.searchsorted(customer_idx, np.arange(len(slacks)))
        sizes = np.diff(starts, append=len(customer_idx))
        remaining_scores = np.maximum(scores, 0)
        thresholds = slacks + 1
        for _ in range(n):
            thresholds = np.maximum.reduceat(remaining_scores, starts)
            max_idx = np.flatnonzero(remaining_scores == np.repeat(thresholds, sizes))
            remaining_scores[max_idx[np.searchsorted(max_idx, starts)]] = 0
        is_unresolved = (slacks > 0) & (thresholds <= slacks)
        candidate_idx = np.flatnonzero(
            scores >= np.repeat(np.maximum(thresholds - slacks, 1), sizes)
        )
        candidate_idx = candidate_idx[
            ~is_unresolved[customer_idx[candidate_idx]]
            & (
                (remaining_scores[candidate_idx] == 0)
                | (slacks[customer_idx[candidate_idx]] > 0)
            )
        ]
        output_idx = np.append(candidate_idx, starts[is_unresolved])
        return pa.table(
            {
                "customer_id": customers.dictionary.take(customer_idx[output_idx]),
                "other_id": pa.array(
                    other_ids[output_idx], mask=is_unresolved[customer_idx[output_idx]]
                ),
                "merit": scores[output_idx],
                "slack": slacks[customer_idx[output_idx]],
            }
        )

    bucket = pmod(xxhash64("customer_id"), lit(total_bytes // _BYTES_PER_BATCH + 1))
    num_partitions = max(
        get_shuffle_partitions(purchases.sparkSession), total_bytes // _BYTES_PER_TASK
    )
    buckets = (
        purchases.withColumn("pool", bucket)
        .repartition(num_partitions, "pool")
        .groupBy("pool")
    )
    return materialize(
        buckets.applyInArrow(
            select_bucket_candidates, f"{_score_schema(purchases)}, slack long"
        )
    )


def select_candidates_distributed(
    purchases: DataFrame, n: int, byte_width: int
) -> DataFrame:
    """Like `select_candidates`, but split each customer across tasks to handle any number of votes."""

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = _unpack_bytes(batch["others"])[1][:-1] // _BYTES_PER_BATCH
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                customers, customer_idx, other_ids, partial_scores = _sum_votes(
                    batch[start:end], byte_width
                )
                columns = [
                    customers.dictionary.take(customer_idx),
                    other_ids,
                    partial_scores,
                ]
                yield pa.record_batch(columns, ["customer_id", "other_id", "merit"])

    partitioned = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), "customer_id", "product_id"
    )
    scores = materialize(
        partitioned.mapInArrow(compute_partial_scores, _score_schema(purchases))
        .groupBy("customer_id", "other_id")
        .agg(F.sum("merit").alias("merit"))
        .filter("merit > 0")
    )
    top_scores = top_n_per_group(scores, ["customer_id"], [desc("merit")], n)
    thresholds = materialize(
        purchases.selectExpr("customer_id", "slack * times AS slack", "0 AS bar")
        .union(
            top_scores.filter(f"position = {n}").selectExpr("customer_id", "0", "merit")
        )
        .groupBy("customer_id")
        .agg(F.sum("slack").alias("slack"), F.max("bar").alias("bar"))
    )
    is_unresolved = expr("slack > 0 AND bar <= slack")
    candidates = join_dimension(
        scores, thresholds.filter(~is_unresolved), ["customer_id"]
    ).filter("merit + slack >= bar")
    unresolved = thresholds.filter(is_unresolved).selectExpr(
        "customer_id", "NULL", "0", "slack"
    )
    result = materialize(
        candidates.select("customer_id", "other_id", "merit", "slack").union(unresolved)
    )
    release(scores, thresholds)
    return result


def _score_schema(purchases: DataFrame) -> str:
    customer_type = purchases.schema["customer_id"].dataType.simpleString()
    return f"customer_id {customer_type}, other_id int, merit long"


def _pack_bytes(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the rows between each pair of consecutive offsets into one binary value."""
    return pa.array(
        [rows[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _sum_votes(
    purchases: pa.RecordBatch, byte_width: int
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Sum the votes per customer and product.

    Return the dictionary-encoded customers, followed by parallel arrays of customer index, product
    ID and score, sorted by customer index and product ID.
    """
    customers = purchases["customer_id"].dictionary_encode()
    key_prefixes = customers.indices.to_numpy().astype(np.int64) << 32
    runs, offsets = _unpack_bytes(purchases["runs"])
    strengths, run_lengths = runs.view("<u4").reshape(-1, 2).T
    purchase_idx = np.repeat(np.arange(len(purchases)), np.diff(offsets) // 8)
    padded = np.append(_unpack_bytes(purchases["others"])[0], np.zeros(4, np.uint8))
    other_ids = (
        np.ndarray(run_lengths.sum(), "<u4", padded, strides=(byte_width,))
        & (1 << 8 * byte_width) - 1
    )

    purchased_keys = key_prefixes | purchases["product_id"].to_numpy()
    keys = np.append(
        np.repeat(key_prefixes[purchase_idx], run_lengths) | other_ids, purchased_keys
    )
    votes = np.repeat(
        strengths * purchases["times"].to_numpy()[purchase_idx], run_lengths
    )
    order = np.argsort(keys)
    keys = keys[order]
    votes = np.append(votes, np.full(len(purchased_keys), _EXCLUSION_SCORE))[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[starts]
    return customers, keys >> 32, keys.astype(np.int32), np.add.reduceat(votes, starts)
