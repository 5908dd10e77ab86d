"""Data quality checks for strings that differ only in case, padding or Unicode form.

Reports compare strings exactly, so these variants split groups and cause missed matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    count,
    desc,
    first,
    lower,
    substring_index,
    trim,
    zeroifnull,
)

from tillworks.functions.money import revenue, spend_segment
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.scratch import materialize

LABEL_COLUMNS = ("payment_method", "status", "customer_country", "product_category")

_EMAIL_REGEX = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Local parts of the dummy addresses that users enter when an email field is required.
_PLACEHOLDERS = (
    "-",
    "n/a",
    "no-reply",
    "noemail",
    "none",
    "noreply",
    "null",
    "test",
    "unknown",
)


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return each spelling variant in `columns` with its canonical form and both row counts.

    The canonical spelling is the most frequent one, with ties broken by code point order. Rows are
    aggregated first, so the slower collated comparison only runs on distinct spellings.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    variant_window = Window.partitionBy("column_name", _normalize_text("spelling"))
    by_count = variant_window.orderBy(desc("row_count"), "spelling")
    canonical = {
        f"usual_{col}": first(col).over(by_count) for col in ("spelling", "row_count")
    }
    return counts.withColumns(canonical).filter("spelling <> usual_spelling")


def find_duplicate_accounts(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return accounts that share an email, with account-level and person-level spend segments.

    Accounts with the same normalized email form one person, identified by the lowest customer id.
    Placeholder and malformed emails are excluded. Accounts are pre-aggregated by raw email, so a
    widely shared address cannot skew a window partition.
    """
    spend = sales.groupBy("customer_id").agg(revenue().alias("spend"))
    email = lower(trim("email"))
    is_valid = email.rlike(_EMAIL_REGEX) & ~substring_index(email, "@", 1).isin(
        *_PLACEHOLDERS
    )
    valid_accounts = accounts.select("customer_id", "email").filter(is_valid)
    account_spend = materialize(valid_accounts.join(spend, "customer_id", "left"))
    person_window = Window.partitionBy(_normalize_text("email"))
    people = account_spend.groupBy("email").agg(
        F.min(F.min("customer_id")).over(person_window).alias("person_id"),
        F.sum(count("*")).over(person_window).alias("person_accounts"),
        F.sum(F.sum("spend")).over(person_window).alias("person_spend"),
    )
    return join_dimension(
        account_spend, materialize(people.filter("person_accounts > 1")), ["email"]
    ).select(
        "customer_id",
        "person_id",
        "person_accounts",
        zeroifnull("spend").alias("account_spend"),
        zeroifnull("person_spend").alias("person_spend"),
        spend_segment("spend").alias("account_segment"),
        spend_segment("person_spend").alias("person_segment"),
    )


def _normalize_text(col_name: str) -> Column:
    """Trim and collate a column so comparisons ignore case and Unicode form, but not accents."""
    return collate(trim(col_name), "UNICODE_CI")


@query
def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map payment method, status, country and category variants to their canonical spellings."""
    return find_spelling_variants(tables.transactions(spark, data_dir))


@query
def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that share an email address, with the segment for their combined spend."""
    accounts = tables.customers(spark, data_dir)
    return find_duplicate_accounts(accounts, tables.sales(spark, data_dir))
