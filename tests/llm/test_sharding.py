"""The Hilbert index is correct, and shards are balanced, deterministic and preserve locality."""

import datetime
import math
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, count_distinct, input_file_name

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import add_placeholder_columns
from tillworks.llm.hilbert import hilbert_index
from tillworks.llm.sharding import assign_shards, write_shards


@pytest.fixture(scope="module")
def many_blocks(spark):
    """Return a session with AQE partition coalescing off, so small shuffles mimic large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def assert_balanced_and_contiguous(sharded, n_rows: int, n_shards: int) -> None:
    rows = sorted(collect_rows(sharded.select("shard", "slot", "curve_index")))
    sizes = Counter(shard for shard, *_ in rows)
    assert sizes.total() == n_rows
    assert {sizes[shard] for shard in range(n_shards)} <= {
        n_rows // n_shards,
        -(-n_rows // n_shards),
    }
    assert [row[:2] for row in rows] == [
        (s, n) for s in range(n_shards) for n in range(sizes[s])
    ]
    assert all(a[2] <= b[2] for a, b in pairwise(rows))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    cells = product(range(2**bits), repeat=dimensions)
    grid = create_df(spark, cells, ", ".join(f"{name} int" for name in columns))
    path = sorted(
        collect_rows(
            grid.select(hilbert_index(list(map(col, columns)), bits), *columns)
        )
    )
    assert [index for index, *_ in path] == list(range(2 ** (bits * dimensions)))
    assert all(math.dist(a[1:], b[1:]) == 1 for a, b in pairwise(path))


def test_grid_splits_into_square_shards_regardless_of_value_spacing(
    many_blocks, tmp_path
):
    grid = many_blocks.range(1024).selectExpr(
        "id AS doc_id",
        "pow(2, id % 32) AS size",
        "format_string('s%02d', id DIV 32) AS source",
    )
    write_shards(assign_shards(grid, ["size", "source"]), str(tmp_path / "shards"))
    stored = many_blocks.read.parquet(str(tmp_path / "shards"))
    distinct_counts = stored.groupBy("shard").agg(
        count_distinct("size"), count_distinct("source")
    )
    assert_same_rows(distinct_counts, [(shard, 8, 8) for shard in range(16)])


def test_skewed_cell_is_split_identically_regardless_of_partitioning(
    spark, many_blocks
):
    columns = (
        "id AS doc_id",
        "IF(id % 2 = 0, 0, id % 37) AS a",
        "IF(id % 2 = 0, 0, id % 11) AS b",
    )
    sharded = assign_shards(
        many_blocks.range(1003).selectExpr(*columns), ["a", "b"], shards=7
    )
    assert_balanced_and_contiguous(sharded, 1003, 7)
    repartitioned = spark.range(1003).repartition(3).selectExpr(*columns)
    assert_same_rows(sharded, assign_shards(repartitioned, ["a", "b"], shards=7))


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_skewed_doc_id_is_sorted_across_multiple_tasks(many_blocks, hot_id):
    docs = many_blocks.range(4_000, numPartitions=16).selectExpr(
        f"IF(id % 2 = 0, {hot_id}, id) AS doc_id", "IF(id % 2 = 0, 0, id % 37) AS a"
    )
    sharded = assign_shards(docs, ["a"])
    assert_balanced_and_contiguous(sharded, 4_000, 16)
    assert (
        max(Counter(collect_rows(sharded.select(input_file_name()))).values()) < 1_000
    )


def test_assigns_every_edge_case_row_to_a_shard(many_blocks):
    day = datetime.date(2024, 1, 1)
    rows = [(1, None, None, day), (1, None, None, day), (None, math.nan, None, None)]
    rows += [(2, math.inf, None, day), (3, -1.0, None, None)]
    docs = create_df(
        many_blocks, rows, "doc_id long, value double, rows string, place date"
    )
    docs = add_placeholder_columns(docs, "shard", "slot", "_index", "_place")
    sharded = assign_shards(docs, ["value", "rows", "place"])
    assert_balanced_and_contiguous(sharded, 5, 16)
    assert_same_rows(
        sharded.drop("shard", "slot", "curve_index"), docs.drop("shard", "slot")
    )
