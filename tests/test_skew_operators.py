"""Tests that skew-aware operators exactly match their plain, one-task-per-key equivalents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    desc,
    expr,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_seconds,
    zeroifnull,
)

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tillworks.operators import running
from tillworks.operators.copies import (
    number_duplicates,
    number_rows,
    repeat_rows,
    drop_nearby_duplicates,
)
from tillworks.operators.quantiles import GROUP_SIZE, values_at_ranks
from tillworks.operators.sampling import stratified_sample
from tillworks.operators.skew import HotKeys, join_dimension


@pytest.fixture(scope="module")
def skewed(strict_spark):
    """Return 30,000 rows in eight partitions, a third of which share one hot key."""
    return strict_spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        "timestamp_seconds(id * 7 % 30000) AS time",
        "double(hash(id) % 100) AS amount",
    )


def test_only_keys_that_would_overload_a_task_are_hot(skewed):
    hot_df = skewed.filter(HotKeys(skewed, ["key"]).condition)
    assert collect_rows(hot_df.select("key").distinct()) == [("hot",)]


@pytest.mark.parametrize("min_rows, found", [(9_000, 1), (11_000, 0)])
def test_key_below_min_rows_is_not_hot(skewed, min_rows, found):
    assert len(HotKeys(skewed, ["key"], min_rows).fingerprints) == found


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strict_spark, skewed, how):
    fact_df = skewed.withColumn("key", expr("IF(id % 5 = 1, NULL, key)"))
    rows = [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)]
    dim_df = create_df(strict_spark, rows, "key string, detail int")
    assert_same_rows(
        join_dimension(fact_df, dim_df, ["key"], how), fact_df.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = session.range(8_000, numPartitions=8).selectExpr("'hot' AS key")
    joined_df = join_dimension(
        fact_df, create_df(session, [("hot",)], "key string"), ["key"]
    )
    rows_per_task = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert sum(rows_per_task.values()) == 8_000
    assert max(rows_per_task.values()) <= 3_000


def test_blockwise_running_aggregates_match_plain_window(skewed):
    actual_df = running.with_running_aggregates(
        skewed,
        ["key"],
        ["time"],
        running.hot_key_time_block(skewed, ["key"], "time"),
        spent=running.total("amount"),
        highest=running.greatest("amount"),
        lowest=running.least("amount"),
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("amount").over(window)),
        F.max("amount").over(window),
        F.min("amount").over(window),
    )
    assert_same_rows(actual_df, expected_df)


def test_subsecond_burst_is_split_into_blocks(skewed):
    burst_df = skewed.withColumn("time", timestamp_micros("id"))
    counts_df = burst_df.groupBy(
        running.hot_key_time_block(burst_df, ["key"], "time").alias("block")
    ).count()
    assert (
        max(count for block, count in collect_rows(counts_df) if block is not None)
        < 600
    )


def test_detects_hot_values_of_multiple_keys_in_one_pass(strict_spark, skewed):
    partition_scans = strict_spark.sparkContext.accumulator(0)

    def count_scans(batches):
        partition_scans.add(1)
        yield from batches

    by_key, by_id = HotKeys.together(
        skewed.mapInArrow(count_scans, skewed.schema), ["key"], ["id"]
    )
    assert (len(by_key.fingerprints), by_id.fingerprints, partition_scans.value) == (
        1,
        [],
        8,
    )


def test_global_rank_is_exact_with_many_ties(skewed):
    ranked_df = running.with_global_running_aggregates(
        skewed, [desc("key"), "id"], ahead=running.total(lit(1))
    )
    sorted_ids = [row.id for row in skewed.orderBy(desc("key"), "id").collect()]
    assert_same_rows(ranked_df.select("ahead", "id"), enumerate(sorted_ids))


def test_values_at_ranks_match_sorted_list(strict_spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(3, 2) for _ in range(3_000)],
        "tied": [rng.choice([9.99, 10.0, 10.01]) for _ in range(1_000)],
        None: [-math.inf, -3.0, -1e-9, 0.0, 1e-9, 1e300, math.inf],
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    ranks = {f"q{n}": expr(f"{n} * ({GROUP_SIZE} - 1) DIV 6 + 1") for n in range(7)}
    assert_same_rows(
        values_at_ranks(
            create_df(strict_spark, rows, "name string, x double"), ["name"], "x", ranks
        ),
        [
            (
                key,
                len(values),
                *(sorted(values)[n * (len(values) - 1) // 6] for n in range(7)),
            )
            for key, values in groups.items()
        ],
    )


def test_repeated_rows_are_numbered_without_gaps_across_chunks(spark):
    counts = [1, 10_000, 10_001, 35_000]
    repeated_df = repeat_rows(
        create_df(spark, [(n,) for n in counts], "n bigint"), "n", "copy"
    )
    summary_df = repeated_df.groupBy("n").agg(
        F.count("*"), count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(summary_df, [(n, n, n, n) for n in counts])


def test_duplicate_rows_get_distinct_numbers(spark):
    df = create_df(
        spark, [("a", math.nan)] * 2 + [(None, None)] * 2, "key string, x double"
    )
    expected = [
        ("a", math.nan, 1),
        ("a", math.nan, 2),
        (None, None, 1),
        (None, None, 2),
    ]
    assert_same_rows(number_duplicates(df, "copy"), expected)


def test_drop_nearby_duplicates_keeps_one_hot_row_per_partition_and_all_unique_rows(
    skewed,
):
    df = skewed.selectExpr("id", "IF(key = 'hot', NULL, binary(string(id))) AS value")
    deduplicated_rows = collect_rows(drop_nearby_duplicates(df, ["value"]))
    assert sum(value is None for _, value in deduplicated_rows) == 8
    assert_same_rows([row for row in deduplicated_rows if row[1]], df.dropna())


def test_trailing_counts_match_plain_range_window(skewed):
    df = skewed.selectExpr("key", "time", "id % 4 AS n")
    spans = {"short": 21, "long": 7_000}
    window = Window.partitionBy("key").orderBy(unix_seconds("time"))
    range_sums = (
        F.sum("n").over(window.rangeBetween(-seconds, -1)) for seconds in spans.values()
    )
    assert_same_rows(
        running.with_trailing_counts(df, ["key"], "time", ["n"], spans),
        df.select("*", *map(zeroifnull, range_sums)),
    )


def test_row_numbers_are_gapless_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        number_rows(spark.range(0, 20_000, 1, n), "id", "number") for n in (1, 7)
    )
    assert sorted(number for _, number in collect_rows(single_partition_df)) == list(
        range(20_000)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_stratified_sample_has_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(6_005).selectExpr(
        "CASE WHEN id < 5 THEN 'tiny' WHEN id < 1005 THEN NULL ELSE 'large' END AS stratum",
        "IF(id % 2 = 0, -1, id) AS value",
    )
    sample_size = expr("greatest(stratum_size DIV 10, 30)")
    sample = collect_rows(stratified_sample(df, "stratum", sample_size, seed=1))

    strata = Counter((stratum, n, weight) for stratum, _, n, weight in sample)
    assert strata == {
        ("tiny", 5, 1.0): 5,
        (None, 1_000, 10.0): 100,
        ("large", 5_000, 10.0): 500,
    }
    assert not Counter(row[:2] for row in sample) - Counter(collect_rows(df))
    # Half of the large stratum is duplicates of one row; each must be sampled individually.
    assert 195 < sum(row[:2] == ("large", -1) for row in sample) < 305
    assert_same_rows(
        stratified_sample(df.repartition(3), "stratum", sample_size, seed=1), sample
    )
    assert set(
        collect_rows(stratified_sample(df, "stratum", sample_size, seed=2))
    ) != set(sample)
