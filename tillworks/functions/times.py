"""Parse timestamps and extract date and time parts.

The business calendar uses UTC. All results are independent of the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    lpad,
    pmod,
    trunc,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Sunday and Saturday, as numbered by `dayofweek`.
WEEKEND_DAYS = (1, 7)


def parse_timestamp(column: str) -> Column:
    """Parse an ISO-8601 string column, assuming UTC if there is no offset. Invalid input is null.

    The string must start with a full date, because Spark would give a time-only value today's date.
    In a UTC session the optimizer prunes the two branches that append an explicit time zone.
    """
    return expr(f"""
        CASE
            WHEN substring({column}, 8, 1) <> '-' THEN NULL
            WHEN current_timezone() IN ('UTC', 'Etc/UTC') OR {column} RLIKE '(Z|[+-]..:..)$'
                THEN try_cast({column} AS TIMESTAMP_LTZ)
            WHEN length({column}) = 10 THEN try_cast({column} || 'T00:00:00Z' AS TIMESTAMP_LTZ)
            ELSE try_cast({column} || 'Z' AS TIMESTAMP_LTZ)
        END
    """)


def parse_date(column: str) -> Column:
    """Parse a `yyyy-MM-dd` string column, returning null for other formats and invalid dates."""
    return expr(
        f"CASE WHEN {column} RLIKE r'^\\d{{4}}-\\d\\d-\\d\\d\\z' THEN try_cast({column} AS DATE) END"
    )


def time_bucket(ts_col: str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, for epoch-aligned buckets of `bucket_seconds`."""
    return expr(_time_bucket_sql(ts_col, bucket_seconds))


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST({_time_bucket_sql(ts_col, SECONDS_PER_DAY)} AS INT))"
    )


def utc_hour(ts_col: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return expr(f"CAST(pmod({_time_bucket_sql(ts_col, SECONDS_PER_HOUR)}, 24) AS INT)")


def week_start(date_col: str) -> Column:
    """Truncate a date to the first day of its week."""
    return trunc(date_col, "week")


def hour_label(ts_col: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd-HH` in UTC, suitable for a directory name."""
    return format_string("%s-%02d", utc_date(ts_col).cast("string"), utc_hour(ts_col))


def format_iso_timestamp(epoch_seconds: str) -> Column:
    """Format epoch seconds as `yyyy-MM-ddTHH:mm:ss` in UTC, without a time zone suffix."""
    timestamp_sql = f"timestamp_seconds({epoch_seconds})"
    time_parts = [
        utc_hour(timestamp_sql),
        pmod(time_bucket(timestamp_sql, 60), lit(60)),
        pmod(epoch_seconds, lit(60)),
    ]
    time_text = concat_ws(
        ":", *(lpad(part.cast("string"), 2, "0") for part in time_parts)
    )
    return concat(utc_date(timestamp_sql).cast("string"), lit("T"), time_text)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed from `start_col` to `end_col`."""
    return expr(
        f"(unix_micros({end_col}) - unix_micros({start_col})) DIV {MICROS_PER_SECOND}"
    )


def is_weekend(day_of_week: str) -> Column:
    """Check whether a day-of-week number is a weekend day. Null input returns false."""
    return expr(f"coalesce({day_of_week} IN {WEEKEND_DAYS}, false)")


def to_utc(dt: datetime.datetime) -> datetime.datetime:
    """Convert a Python datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=datetime.timezone.utc)
    return dt.astimezone(datetime.timezone.utc)


def _time_bucket_sql(ts_col: str, bucket_seconds: int) -> str:
    micros = f"unix_micros({ts_col})"
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return f"({micros} - pmod({micros}, {bucket_micros})) DIV {bucket_micros}"
