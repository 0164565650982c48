"""Date parsing helpers. Source dates are timezone-naive and unaffected by the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_AFTER_HOURS = 24

# Casts accept many formats, so a regex checks the format first and the cast only validates values.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DATE_PATTERN = r"\A\d{4}-\d{1,2}-\d{1,2}\z"


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-dd HH:mm:ss, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse a yyyy-M-d date with no trailing characters, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_number(month: Column | str) -> Column:
    """Convert yyyy-MM to an integer index where consecutive months differ by one."""
    return F.substring(month, 1, 4).cast("bigint") * 12 + F.substring(month, 6, 2).cast(
        "bigint"
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since the Unix epoch."""
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )


def is_late_arrival() -> Column:
    """Check whether a change feed record arrived more than a day after its event time."""
    deadline = F.timestamp_add("HOUR", F.lit(LATE_AFTER_HOURS), F.col("changed_at"))
    return F.col("arrived_at") > deadline
