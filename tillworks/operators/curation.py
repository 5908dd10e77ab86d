"""Transform raw transactions into curated sales. All steps are shuffle-free and streaming-safe."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofweek

from tillworks.functions.evaluation import with_column_computed_once
from tillworks.functions.money import order_size
from tillworks.functions.rules import is_valid_sale
from tillworks.functions.times import is_weekend, parse_timestamp, utc_date, utc_hour

_TIMESTAMP_COLUMN = "transaction_timestamp"


def clean(transactions: DataFrame) -> DataFrame:
    """Filter to valid sales and parse their timestamps.

    Nothing is trimmed or deduplicated. Sales with unparseable timestamps are kept with a null date.
    """
    return parse_timestamps(transactions.filter(is_valid_sale()))


def parse_timestamps(transactions: DataFrame) -> DataFrame:
    """Add `transaction_timestamp` and convert `transaction_date` from a string to a UTC date."""
    return _with_date(
        transactions.withColumn(_TIMESTAMP_COLUMN, parse_timestamp("transaction_date"))
    )


def parse_and_filter_timestamps(transactions: DataFrame) -> DataFrame:
    """Parse timestamps for transactions of any status and drop rows without a valid timestamp."""
    parsed = with_column_computed_once(
        transactions, _TIMESTAMP_COLUMN, parse_timestamp("transaction_date")
    )
    return _with_date(parsed.filter(f"{_TIMESTAMP_COLUMN} IS NOT NULL"))


def add_features(transactions: DataFrame) -> DataFrame:
    """Add the hour of day, day of week (1 is Sunday), weekend flag and order size category."""
    calendar_features = {
        "hour_of_day": utc_hour(_TIMESTAMP_COLUMN),
        "day_of_week": dayofweek("transaction_date"),
    }
    return transactions.withColumns(calendar_features).withColumns(
        {
            "is_weekend": is_weekend("day_of_week"),
            "amount_category": order_size("total_amount"),
        }
    )


def curate(transactions: DataFrame) -> DataFrame:
    """Build the curated sales dataset used by all reports."""
    return add_features(clean(transactions))


def curate_dated(transactions: DataFrame) -> DataFrame:
    """Build the curated sales that have a valid timestamp, for time-based analyses."""
    return add_features(
        parse_and_filter_timestamps(transactions.filter(is_valid_sale()))
    )


def _with_date(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("transaction_date", utc_date(_TIMESTAMP_COLUMN))
