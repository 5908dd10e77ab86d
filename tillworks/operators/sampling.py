"""Exact-size stratified sampling that is deterministic regardless of input partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, least, lit, struct

from tillworks.functions.draws import DeterministicRandom
from tillworks.operators import running
from tillworks.operators.copies import number_duplicates
from tillworks.operators.skew import HotKeys, join_dimension
from tillworks.sources.scratch import materialize

# By the Chernoff bound, this threshold wrongly rejects a row with probability below 1e-21.
_SAMPLING_THRESHOLD_EXPR = "_wanted + 10 * sqrt(_wanted) + 100"

_DRAWS_PER_BLOCK = 50_000


def stratified_sample(
    df: DataFrame, stratum_column: str, sample_size: Column, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per stratum without replacement, or all rows if it has fewer.

    `sample_size` is an expression over `stratum_size`. That column is added to the result, along
    with a sampling `weight` for estimating input totals from the sample.

    Each row gets a random sort key between 0 and its stratum's size, and the lowest keys are
    selected. A key approximates its own rank, so only rows below a threshold need sorting, in
    blocks of roughly equal size. See Meng, "Scalable Simple Random Sampling and Stratified
    Sampling" (2013).
    """
    # Wrap the stratum in a struct to make the join null-safe.
    join_key = struct(stratum_column).alias("_stratum")
    quotas = materialize(
        df.groupBy(stratum_column)
        .agg(count("*").alias("stratum_size"))
        .select(
            join_key,
            "stratum_size",
            least(sample_size, col("stratum_size")).alias("_wanted"),
        )
    )
    keyed_rows = number_duplicates(df, "_copy").select("*", join_key)
    sort_key = DeterministicRandom(seed, [*df.columns, "_copy"]).fraction(
        "sample"
    ) * col("stratum_size")
    candidates = materialize(
        join_dimension(
            keyed_rows,
            quotas,
            ["_stratum"],
            hot=HotKeys(df.select(join_key), ["_stratum"]),
        )
        .withColumn("_lot", sort_key)
        .filter(f"_lot <= {_SAMPLING_THRESHOLD_EXPR}")
    )
    ranked = running.with_running_aggregates(
        candidates,
        keys=["_stratum"],
        order=["_lot", *df.columns],
        block=floor(col("_lot") / _DRAWS_PER_BLOCK),
        lower_lots=running.total(lit(1)),
    )
    return ranked.filter("lower_lots < _wanted").selectExpr(
        *df.columns, "stratum_size", "stratum_size / _wanted AS weight"
    )
