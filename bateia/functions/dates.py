"""Date and time expressions. Invalid values yield null, never an error, in any ANSI mode or session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1)


def date_from_parts(
    year: Column, month: Column, day: Column, *, strict: bool = False
) -> Column:
    """Build a date from its parts, returning null unless it is a valid date with a four-digit year.

    Null parts are skipped, the rest shift left, and missing trailing parts default to 1: (2024, 3, null) is
    1 March and (2024, null, 7) is 1 July. With `strict`, any null part yields null instead.
    """
    # Fast path for days that are valid in every month. The few remaining values are parsed as strings.
    always_valid = year.between(1000, 9999) & month.between(1, 12) & day.between(1, 28)
    if strict:
        four_digit_year = year.between(1000, 9999) & month.isNotNull() & day.isNotNull()
    else:
        four_digit_year = F.coalesce(year, month, day).between(1000, 9999)
    fast_path = F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))
    return F.when(always_valid, fast_path).when(
        four_digit_year, F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Parse a strict HH:mm:ss string as a timestamp on 1970-01-01 UTC, returning null for anything else."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        text.rlike(_TIME_PATTERN),
        F.timestamp_seconds(hours * 3600 + minutes * 60 + seconds),
    )


def to_sale_timestamp(day: Column, time_of_day: Column) -> Column:
    """Combine a UTC date and a time from `parse_time` into a timestamp."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY + F.unix_seconds(time_of_day)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a timestamp. The inverse of `to_utc_ntz`."""
    return F.timestamp_seconds(
        (timestamp_ntz - timestamp_ntz_literal(_EPOCH)).cast("decimal(18, 6)")
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a literal to compare with TIMESTAMP_NTZ columns, such as a row's arrival time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)
