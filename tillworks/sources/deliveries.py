"""Replay a retained topic in batches to test how a stream handles restarts and late data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillworks.operators.skew import join_dimension
from tillworks.sources import files
from tillworks.sources.scratch import materialize, create_scratch_dir
from tillworks.sources.topics import FileTopic

# A batch may be written by only a few tasks. Small row groups let many tasks read it in parallel.
_RECORDS_PER_ROW_GROUP = 20_000


def replay_in_equal_ranges(records: DataFrame, num_batches: int) -> Iterator[FileTopic]:
    """Replay each topic partition in `num_batches` equal-width offset ranges."""
    batch_expr = expr(
        f"{num_batches} * (record_offset - least) DIV (greatest - least + 1)"
    )
    return _replay_batches(records, batch_expr, num_batches)


def replay_in_halves(records: DataFrame) -> Iterator[FileTopic]:
    """Replay each topic partition up to and including its midpoint offset, then the rest."""
    return _replay_batches(
        records, expr("int(record_offset - least > greatest - record_offset)"), 2
    )


def _replay_batches(
    records: DataFrame, batch_expr: Column, num_batches: int
) -> Iterator[FileTopic]:
    """Yield the same topic `num_batches` times, appending the next batch before each yield."""
    spark = records.sparkSession
    scratch_dir = create_scratch_dir(spark, "deliveries")
    offset_ranges = records.groupBy("topic_partition").agg(
        F.min("record_offset").alias("least"), F.max("record_offset").alias("greatest")
    )
    batched = join_dimension(
        records, materialize(offset_ranges), ["topic_partition"]
    ).select(*records.columns, batch_expr.alias("delivery"))
    writer = batched.write.option(
        "parquet.block.row.count.limit", _RECORDS_PER_ROW_GROUP
    )
    writer.partitionBy("delivery").parquet(f"{scratch_dir}/waiting")
    files.create_directory(spark, f"{scratch_dir}/topic")
    for batch_id in range(num_batches):
        pending_dir = f"{scratch_dir}/waiting/delivery={batch_id}"
        if files.exists(spark, pending_dir):
            files.move(spark, pending_dir, f"{scratch_dir}/topic/{batch_id}")
        yield FileTopic(f"{scratch_dir}/topic/*")
