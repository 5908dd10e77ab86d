"""Small helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    transform,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def identity() -> list[Column]:
    """Return the document key columns, `doc` and `text_hash`. Keys sort by ID, nulls last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [doc_id.alias("doc"), xxhash64("text").alias("text_hash")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression at every reference, and once per element inside a higher-order
    function. Binding it to a lambda variable evaluates it once.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, sent to the JVM as one JSON string regardless of length.

    Bind it with `let` before using it in a higher-order function: for a DataFrame created from
    local data, Spark skips constant folding and would parse the string for every element.
    """
    return from_json(lit(json.dumps(list(values), separators=(",", ":"))), "array<int>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_expr)
    columns = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(columns).drop(temp_col)
