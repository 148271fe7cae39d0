"""Column expressions for report times. All use ``timestamp_ntz``, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    timestamp_add,
    try_divide,
)

# Report timestamps have no year. Default to a leap year so that 29 February can be parsed.
DEFAULT_YEAR = 2000

# First and last hour of the working day, inclusive.
DAYTIME_HOURS = (5, 19)

SECONDS_PER_HOUR = 3600

_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_report_time(column: str, year: int = DEFAULT_YEAR) -> Column:
    """Parse a string column strictly as ``MMdd HH:mm:ss``, returning null for other formats and invalid dates or times.

    The cast alone would also accept short fields, padding, fractional seconds and time zones. Checking the length,
    two separators and the last digit rejects those, at a fraction of the cost of a regular expression.
    """
    return expr(f"""
        IF(octet_length({column}) = 13 AND substr({column}, 5, 1) = ' ' AND substr({column}, 11, 1) = ':'
                AND substr({column}, 13) BETWEEN '0' AND '9',
            try_cast(concat('{year:04d}-', substr({column}, 1, 2), '-', substr({column}, 3)) AS timestamp_ntz), NULL)
    """)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier.

    Avoids ``timestamp_diff``, which converts through the session time zone and is affected by daylight-saving gaps.
    """
    microseconds = call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))
    return microseconds / 1e6


def hourly_rate(delta: Column, seconds: Column) -> Column:
    """Return the absolute rate of change per hour, or null if ``seconds`` is zero."""
    return F.abs(try_divide(SECONDS_PER_HOUR * delta, seconds))


def is_daytime(time: Column, hours: tuple[int, int] = DAYTIME_HOURS) -> Column:
    """Check whether the timestamp falls within the working day."""
    return hour(time).between(*hours)


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets of ``bucket_seconds`` counted from a midnight epoch."""
    return call_function(
        "div", (time - expr(_EPOCH_SQL)).cast("bigint"), lit(bucket_seconds)
    )


def slot_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket_index`."""
    return timestamp_add("SECOND", bucket_index * bucket_seconds, expr(_EPOCH_SQL))
