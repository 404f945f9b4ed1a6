"""UTC timestamp parsing, formatting and calendar fields.

Everything is computed from microseconds since the epoch, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    cos,
    date_from_unix_date,
    expr,
    lit,
    month,
    octet_length,
    pmod,
    raise_error,
    rpad,
    sin,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_OFFSET_PATTERN})?)?\z"
)


def parse_utc(text: Column) -> Column:
    """Parse an ISO date or datetime string to a timestamp, or null if invalid. The offset defaults to UTC.

    Spark's cast also accepts bare years, padding and region names, so the format is validated first.
    """
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(octet_length(text) == 10, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, suffix).try_cast("timestamp")
    )


def is_time_text(text: Column) -> Column:
    """Check whether ``parse_utc`` can parse the string, at half the cost of parsing it."""
    return text.try_cast("date").isNotNull() & text.rlike(_TIMESTAMP_PATTERN)


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO string. Invalid input fails the query instead of matching nothing."""
    return coalesce(
        parse_utc(lit(text)), raise_error(f"Not an ISO date or date-time: {text!r}")
    )


def format_utc(ts: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS`` in UTC, adding six-digit fractional seconds only when nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    text = timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")
    return rpad(text, when(unix_micros(ts) % 1_000_000 == 0, 19).otherwise(26), "0")


def add_hours(ts: Column, hours: Column | int) -> Column:
    return timestamp_micros(unix_micros(ts) + hours * MICROS_PER_HOUR)


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = unix_micros(ts)
    return micros - pmod(micros, unit)


def hour_start(ts: Column) -> Column:
    return timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    return date_from_unix_date(
        (_floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    return timestamp_micros(unix_date(date) * MICROS_PER_DAY)


def month_start(ts: Column) -> Column:
    return utc_midnight(trunc(utc_date(ts), "month"))


def month_label(ts: Column) -> Column:
    """Format as ``YYYY-MM`` in UTC."""
    return substring(utc_date(ts).cast("string"), 1, 7)


def utc_year(ts: Column) -> Column:
    return year(utc_date(ts))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Extract the UTC ``hour`` (0 to 23), ``weekday`` (0 is Monday) and ``month`` (1 to 12)."""
    date = utc_date(ts)
    hour = (pmod(unix_micros(ts), MICROS_PER_DAY) / MICROS_PER_HOUR).cast("int")
    return {"hour": hour, "weekday": weekday(date), "month": month(date)}


def cyclical_encoding(position: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclical feature as sine and cosine, so the end of the cycle is adjacent to its start."""
    angle = position * math.tau / period
    return sin(angle), cos(angle)
