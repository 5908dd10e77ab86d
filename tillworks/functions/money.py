"""Sales metrics and monetary arithmetic.

Amounts are summed as stored, without rounding. Sums used for ranking or tiering are first rounded
to cents, so that floating-point summation order across tasks cannot change the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, rint, when, zeroifnull

# Order size buckets with their exclusive upper bounds, and the bucket for all larger orders.
ORDER_SIZES = (("Small", 50), ("Medium", 200))
LARGEST_ORDER_SIZE = "Large"

# Customer segments with their exclusive lower bounds on spend, and the fallback segments.
SPEND_SEGMENTS = (("VIP", 1000), ("Premium", 500), ("Regular", 100))
LOWEST_SEGMENT = "Occasional"
NO_SPEND_SEGMENT = "None"

# Fraction of the list amount paid in a flash sale.
FLASH_SALE_FACTOR = 0.7


def revenue() -> Column:
    """Sum `total_amount`, returning null if there are no amounts."""
    return expr("sum(total_amount)")


def orders() -> Column:
    """Count rows with a non-null transaction ID, including duplicates."""
    return expr("count(transaction_id)")


def mean_order_value() -> Column:
    """Average `total_amount`. Unlike `orders`, this includes rows with a null transaction ID."""
    return expr("avg(total_amount)")


def buyers() -> Column:
    """Return the exact count of distinct customers."""
    return expr("count(DISTINCT customer_id)")


def sum_where(condition: Column, amount: Column | str = "total_amount") -> Column:
    """Sum `amount` over rows matching `condition`, returning 0 if there are none."""
    value = col(amount) if isinstance(amount, str) else amount
    return zeroifnull(F.sum(when(condition, value)))


def is_positive(column: str) -> Column:
    """Check whether a value is positive. Excludes NaN, which Spark orders above every number."""
    return expr(f"{column} > 0 AND NOT isnan({column})")


def is_finite(column: str) -> Column:
    """Check whether a value is neither NaN nor infinite."""
    return expr(f"abs({column}) < double('Infinity')")


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2)


def to_whole_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents. The result is a double, so sums are exact up to 2^53."""
    return rint(round_to_cents(amount) * 100)


def multiply_amount(amount: str, factor: Column) -> Column:
    """Multiply `amount` by `factor` and round to cents, with ties rounded away from zero.

    Uses decimal arithmetic because 1.005 * 3 is slightly below 3.015 in floating point. Amounts
    that cannot be cast to decimal, such as NaN, fall back to floating-point multiplication.
    """
    decimal_product = expr(f"try_cast({amount} AS DECIMAL(23, 10))") * factor.cast(
        "decimal(14, 4)"
    )
    return coalesce(
        round_to_cents(decimal_product).cast("double"),
        round_to_cents(col(amount) * factor),
    )


def order_size(amount: str) -> Column:
    """Return the size bucket for an order. Boundary values fall into the larger bucket."""
    cases = " ".join(
        f"WHEN {amount} < {threshold} THEN '{size}'" for size, threshold in ORDER_SIZES
    )
    return expr(f"CASE {cases} ELSE '{LARGEST_ORDER_SIZE}' END")


def spend_segment(spend: str) -> Column:
    """Return the segment for a customer's spend. Boundary values fall into the lower segment."""
    cases = " ".join(
        f"WHEN round({spend}, 2) > {threshold} THEN '{segment}'"
        for segment, threshold in SPEND_SEGMENTS
    )
    return expr(
        f"CASE {cases} WHEN {spend} IS NULL THEN '{NO_SPEND_SEGMENT}' ELSE '{LOWEST_SEGMENT}' END"
    )
