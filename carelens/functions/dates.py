"""Date and time expressions. All values are timezone-naive and independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    day,
    expr,
    extract,
    lit,
    lpad,
    month,
    regexp_extract,
    regexp_like,
    regexp_replace,
    sequence,
    substring,
    timestamp_add,
    timestamp_diff,
    to_date,
    trunc,
    when,
    year,
)

from carelens.codes import LOCAL_ZONE

_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{3})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:?\d\d)"
ISO_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:\z|{_TIME_PATTERN}(?={_OFFSET_PATTERN}?\z))"
)
DAY_FIRST_PATTERN = r"^(\d\d?)-(\d\d?)-(?!0000)(\d{4})\z"

# Epoch milliseconds for the years 2 to 9998; values outside this range are not valid record timestamps.
_EPOCH_MILLIS_RANGE = (-62_104_060_800_000, 253_370_764_800_000)


def wall_time(text: Column | str) -> Column:
    """Parse an ISO or day-first string as a wall-clock `timestamp_ntz`; null for other formats or invalid dates.

    Any UTC offset is dropped, not applied: tablets record visits at local midnight, so a time zone conversion
    could change the date.
    """
    iso = when(
        regexp_like(text, lit(DAY_FIRST_PATTERN)),
        regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1"),
    )
    return iso.otherwise(regexp_extract(text, ISO_PATTERN, 0)).try_cast("timestamp_ntz")


def wall_date(text: Column | str) -> Column:
    """Return the date part of `wall_time`."""
    return wall_time(text).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal, dropping any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def local_time(epoch_millis: Column, time_zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch milliseconds to local time in `time_zone`, truncated to whole seconds."""
    seconds = when(
        epoch_millis.between(*_EPOCH_MILLIS_RANGE), (epoch_millis / 1000).cast("bigint")
    )
    utc = timestamp_add("SECOND", seconds, time_literal(datetime(1970, 1, 1)))
    return convert_timezone(lit("UTC"), lit(time_zone), utc)


def timestamp_ntz_to_micros(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to microseconds since 1970-01-01, without any time zone conversion."""
    return timestamp_diff("MICROSECOND", time_literal(datetime(1970, 1, 1)), timestamp)


def micros_to_timestamp_ntz(micros: Column | str) -> Column:
    """Convert microseconds since 1970-01-01 to a `timestamp_ntz`. Inverse of `timestamp_ntz_to_micros`."""
    return timestamp_add("MICROSECOND", micros, time_literal(datetime(1970, 1, 1)))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(to_date(timestamp), "quarter")


def month_sequence(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month from the start month through the end month; null if the start is later."""
    start_month = month_start(start_date)
    end_month = month_start(end_date)
    return when(
        start_month <= end_month,
        sequence(start_month, end_month, expr("INTERVAL 1 MONTH")),
    )


def age_months(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in completed months. 31 January to 28 February gives 0, whereas `months_between` gives 1."""
    months = (
        (year(as_of_date) - year(birth_date)) * 12
        + month(as_of_date)
        - month(birth_date)
    )
    return months - (day(as_of_date) < day(birth_date)).cast("int")


def nullify_invalid_date(timestamp: Column) -> Column:
    """Return null for years below 100, which are two-digit years entered in a four-digit field."""
    return when(year(timestamp) >= 100, timestamp)


def format_iso(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string with milliseconds, matching the format used in documents."""
    date_part = to_date(timestamp).cast("string")
    seconds = extract(lit("SECOND"), timestamp).cast("decimal(5,3)").cast("string")
    hour_minute = substring(timestamp.cast("string"), 12, 6)
    return concat(date_part, lit("T"), hour_minute, lpad(seconds, 6, "0"), lit("Z"))
