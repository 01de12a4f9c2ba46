"""Expressions for timezone-naive (`TIMESTAMP_NTZ`) timestamps.

Timestamps are stored and read without time zone conversion. Spark's `date_trunc`, `date_format` and
`unix_timestamp` convert such values through the session time zone, which shifts any that fall in a
daylight-saving gap. The expressions here are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE = r"[T ](?:[01]\d|2[0-3]):[0-5]\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)?"
# Validates the whole string but matches only up to the seconds: fraction and offset are lookaheads.
_ISO_TIME = (
    rf"\A{_DATE}(?:\z|{_MINUTE}(?={_ZONE}\z)|{_MINUTE}:[0-5]\d(?=(?:\.\d+)?{_ZONE}\z))"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return moment(datetime(1970, 1, 1))


def load_time() -> datetime:
    """Return the default load timestamp: the current UTC time, naive and truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def moment(value: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string, truncating to seconds and ignoring any offset; null if malformed."""
    return F.regexp_extract(text, _ISO_TIME, 0).try_cast("timestamp_ntz")


def parse_capture_time(text: Column | str, fallback: datetime) -> Column:
    """Parse a camera's capture time, using `fallback` if it is missing or malformed."""
    return F.coalesce(parse_iso_time(text), moment(fallback))


def capture_hour(text: Column | str) -> Column:
    """Extract the hour of a capture time, ignoring any offset; 12 if missing or malformed."""
    return F.coalesce(F.hour(parse_iso_time(text)), F.lit(12))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`."""
    return F.substring(_to_column(timestamp).cast("string"), 1, 19)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS.ffffff`, omitting the fraction if it is zero."""
    text = F.translate(_to_column(timestamp).cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + hours_interval(
        F.hour(timestamp)
    )


def hours_interval(num_hours: Column) -> Column:
    """Cast a number of hours to an interval."""
    return num_hours.cast("interval hour")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL {num_seconds:d} SECONDS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`; negative if `end` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the whole seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(_epoch(), timestamp)


def year_month_key(timestamp: Column | str) -> Column:
    """Return the year and month as the integer `YYYYMM`."""
    return F.year(timestamp) * 100 + F.month(timestamp)
