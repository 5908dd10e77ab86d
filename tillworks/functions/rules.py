"""Validation rules that determine whether a transaction is a valid sale."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Payment statuses. Matching is exact, so any other spelling is an unknown status.
COMPLETED, PENDING, FAILED = STATUSES = ("completed", "pending", "failed")

# Predicates a valid sale must satisfy, in evaluation order, keyed by rejection reason.
SALE_RULES = {
    "not_completed": f"status = '{COMPLETED}'",
    "bad_amount": "total_amount > 0 AND NOT isnan(total_amount)",
    "bad_quantity": "quantity > 0",
    "missing_id": "customer_id IS NOT NULL AND product_id IS NOT NULL",
}

# Columns referenced by `SALE_RULES`.
SALE_FIELDS = ("status", "total_amount", "quantity", "customer_id", "product_id")


def has_status(*statuses: str) -> Column:
    """Check whether a row's status exactly matches one of `statuses`."""
    return col("status").isin(*statuses)


def is_valid_sale() -> Column:
    """Check whether a row passes every rule. The comparisons are pushed down to Parquet scans."""
    return expr(" AND ".join(SALE_RULES.values()))


def first_failed_rule() -> Column:
    """Return the name of the first rule a row fails, or null for a valid sale."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in SALE_RULES.items()
    )
    return expr(f"CASE {cases} END")
