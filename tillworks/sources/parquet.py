"""Read and write Parquet tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from tillworks.session import using_defaults
from tillworks.sources import files

# File creation dominates the cost of a small write, so spread small partitions across tasks too.
PARTITIONED_WRITE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    reader = spark.read.schema(schema)
    return (
        reader.parquet(path) if files.exists(spark, path) else reader.parquet().limit(0)
    )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with `rows` and return a DataFrame that reads the written files."""
    files.require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_folders(
    rows: DataFrame, path: str, *partition_columns: str, **options: str
) -> None:
    """Write `rows` partitioned by the given columns, passing `options` to `DataFrameWriter.save`.

    Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    """
    with using_defaults(rows.sparkSession, PARTITIONED_WRITE_DEFAULTS):
        writer = rows.hint("rebalance", *partition_columns).write.format("parquet")
        writer.save(path, partitionBy=list(partition_columns), **options)


def build_partition_filter(rows: DataFrame, *columns: str) -> Column | None:
    """Build a literal predicate from the distinct values in `rows` to enable partition pruning.

    Intended for low-cardinality columns such as dates and buckets. Returns None if `rows` is empty.
    """
    partitions = rows.select(*columns).distinct().collect()

    def build_predicate(column: str) -> Column:
        values = {row[column] for row in partitions}
        in_values = col(column).isin(sorted(values - {None}))
        return in_values | isnull(column) if None in values else in_values

    return reduce(and_, map(build_predicate, columns)) if partitions else None
