"""Top-k selection. Each task selects its local top rows first, so few rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from tillworks.functions.money import round_to_cents
from tillworks.operators.skew import fits_broadcast
from tillworks.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def order_by_amount_desc(amount_column: str, *tie_breakers: str) -> SortOrder:
    """Order by amount rounded to cents, descending, then by `tie_breakers` with nulls first."""
    return [round_to_cents(amount_column).desc(), *tie_breakers]


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows by `order`, with a 1-based `position` column."""
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(n).select(position, *df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `position` column."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {n}")


def join_details(top_rows: DataFrame, details: DataFrame, join_key: str) -> DataFrame:
    """Left join `details` onto the result of `top_n`. Unmatched rows get nulls.

    A large `details` table is filtered to the top rows' keys during the scan and never shuffled.
    """
    if not fits_broadcast(details):
        top_rows = materialize(top_rows)
        details = details.join(top_rows.select(join_key), join_key, "left_semi")
    return top_rows.join(details, join_key, "left").orderBy("position")
