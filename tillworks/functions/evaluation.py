"""Helpers that avoid redundant computation in Spark query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Predicate pushdown inlines an expression into every filter, which would parse a JSON message
    five times to check five fields. The optimizer does not push these through a generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.expr(f"explode(array({name}))"))


def global_max(aggregated_df: DataFrame, column: str) -> Column:
    """Return the maximum of `column` as a scalar subquery for use on `aggregated_df`.

    Selecting the whole row keeps the subquery's aggregation identical to the outer one, so both
    reuse the same shuffle and the input is scanned once.
    """
    return aggregated_df.agg(max_by(struct("*"), column)[column]).scalar()
