"""Date utilities for date spines, month-over-month comparisons and holdout splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)


def latest_date(df: DataFrame, date_col: str = "transaction_date") -> Column:
    """Return the latest date in `df` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def explode_date_range(df: DataFrame, date_col: str = "transaction_date") -> Column:
    """Return a column that generates one row per day from the earliest to latest date in `df`."""
    return explode(df.agg(sequence(F.min(date_col), F.max(date_col))).scalar()).alias(
        date_col
    )


def with_previous_month(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each measure's prior-month value as `previous_<measure>`, per key and `month_start`.

    A key gets a row whenever either month has data, with nulls for the missing one. This includes
    the month after the data ends; use `drop_boundary_months` to remove it from the final report.
    """
    measure_cols = [
        name for name in monthly_df.columns if name not in (*keys, "month_start")
    ]
    return (
        monthly_df.withColumn("age", expr("explode(array(0, 1))"))
        .groupBy(*keys, add_months("month_start", col("age")).alias("month_start"))
        .agg(
            *(
                expr(f"max(IF(age = 0, {name}, NULL)) AS {name}")
                for name in measure_cols
            ),
            *(
                expr(f"max(IF(age = 1, {name}, NULL)) AS previous_{name}")
                for name in measure_cols
            ),
        )
    )


def drop_boundary_months(report: DataFrame) -> DataFrame:
    """Drop the first month (no prior month) and last month (past the data) of a small report."""
    is_interior_month = "month_start > min(month_start) OVER () AND month_start < max(month_start) OVER ()"
    return (
        report.withColumn("is_inner", expr(is_interior_month))
        .filter("is_inner")
        .drop("is_inner")
    )


def split_by_recency(
    df: DataFrame, holdout_days: int, date_col: str = "transaction_date"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into earlier rows and rows in the `holdout_days` days ending at its max date."""
    max_date = lit(df.agg(F.max(date_col)).first()[0]).cast("date")
    is_earlier = datediff(max_date, date_col) >= holdout_days
    return df.filter(is_earlier), df.filter(~is_earlier)
