"""Date and timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    translate,
    trim,
    unix_seconds,
    when,
)

from ticketlake.functions.binding import bind

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = r":[0-5]\d"
_OFFSET = r"[+-]\d\d:[0-5]\d"

_MONTH_FIRST = r"^(\d\d)/(\d\d)/(\d{4})"
# Capture groups: date, hour and minute, second, non-zero fraction, non-zero offset.
_LENIENT_TIMESTAMP = (
    rf"^({_DATE})(?:[ T]({_HOUR_MINUTE})(?:({_SECOND})(?:\.(?:0{{1,6}}|(\d{{1,6}})))?)?"
    rf"(?:Z|[+-]00:00|({_OFFSET}))?)?\z"
)
_RFC_3339 = rf"^{_DATE}[Tt]{_HOUR_MINUTE}{_SECOND}(?:\.\d+)?(?:[Zz]|{_OFFSET})\z"


def iso_timestamp(text: Column | str) -> Column:
    """Normalise a date with an optional time to an ISO-8601 string with an offset, or null if it is invalid.

    Accepts ``yyyy-MM-dd`` and ``MM/dd/yyyy`` dates. The time defaults to midnight and the offset to UTC; an
    explicit offset is preserved. Fractional seconds are padded to six digits, or omitted if zero.
    """

    def format_iso(year_first: Column) -> Column:
        date, hour_minute, second, fraction, offset = (
            nullif(regexp_extract(year_first, _LENIENT_TIMESTAMP, group), lit(""))
            for group in range(1, 6)
        )
        return concat(
            date,
            lit("T"),
            coalesce(hour_minute, lit("00:00")),
            coalesce(second, lit(":00")),
            coalesce(concat(lit("."), rpad(fraction, 6, "0")), lit("")),
            coalesce(offset, lit("+00:00")),
        )

    formatted = bind(regexp_replace(trim(text), _MONTH_FIRST, "$3-$1-$2"), format_iso)
    return bind(formatted, lambda iso: when(iso.try_cast("timestamp").isNotNull(), iso))


def rfc3339_instant(text: Column | str) -> Column:
    """Parse a complete RFC 3339 date-time, truncating to microseconds. Return null for any other input."""
    return translate(regexp_extract(text, _RFC_3339, 0), "tz", "TZ").try_cast(
        "timestamp"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
