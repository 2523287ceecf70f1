"""Parsing of hand-entered timestamps, and date arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from stallwatch.functions.text import quoted

DAY_SECONDS = 24 * 60 * 60

_PADDING = r"\p{IsWhite_Space}*+"
_ISO = r"^[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_YEAR_FIRST = rf"^{_PADDING}((?!0000)\d{{4}}[-/]\d\d?[-/]\d\d?(?:[ T]\d\d?:\d\d(?::\d\d)?)?){_PADDING}\z"
_MONTH_FIRST = rf"^{_PADDING}(\d\d?)/(\d\d?)/(\d{{4}})(?![\dT])"
_DIGITS_ONLY = rf"^{_PADDING}(\d{{4}})(\d\d)(\d\d){_PADDING}\z"


def _parse_year_first_sql(col_sql: str) -> str:
    """Build SQL to parse a year-first timestamp; the regex is stricter than a plain cast."""
    extracted = f"regexp_extract({col_sql}, r'{_YEAR_FIRST}', 1)"
    return f"try_cast(replace({extracted}, '/', '-') AS TIMESTAMP_NTZ)"


def read_time(name: str) -> Column:
    """Parse a string column as timestamp_ntz; malformed values and invalid dates become null.

    Accepts a year, month and day separated by `-` or `/`, optionally followed by a space or `T`
    and `H:mm` or `H:mm:ss`. Each value is parsed independently, so formats may be mixed.
    """
    col = quoted(name)
    return expr(
        f"if({col} RLIKE r'{_ISO}', try_cast({col} AS TIMESTAMP_NTZ), {_parse_year_first_sql(col)})"
    )


def read_log_time(name: str) -> Column:
    """Parse like `read_time`, also accepting the `M/d/yyyy` and `yyyyMMdd` used in manual logs."""
    normalized = f"regexp_replace({quoted(name)}, r'{_MONTH_FIRST}', '$3-$1-$2')"
    normalized = f"regexp_replace({normalized}, r'{_DIGITS_ONLY}', '$1-$2-$3')"
    return expr(_parse_year_first_sql(normalized))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(timestamp: Column | str) -> Column:
    """Return the date of a timestamp."""
    return _to_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(timestamp), "month")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp_ntz at midnight."""
    return _to_column(day).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole wall-clock seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01."""
    return seconds_between(expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), timestamp)
