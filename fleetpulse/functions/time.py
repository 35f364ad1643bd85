"""Time parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time in UTC as devices send it: a 'Z' or '+00:00' suffix,
# with or without a fraction of a second.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"

# Range of epoch milliseconds that map to a valid timestamp (years 1 to 9999).
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300799999

_DAY_US = 86_400_000_000


def _pad(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _utc_fields(us: Column) -> tuple[Column, Column, Column, Column, Column]:
    """UTC date text and hour, minute, second and microsecond of epoch
    microseconds, computed with integer arithmetic so that no session time
    zone (and no daylight-saving gap) can shift them."""
    day = F.floor(us / F.lit(_DAY_US))
    in_day = us - day * F.lit(_DAY_US)
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    hour = (in_day / F.lit(3_600_000_000)).cast("long")
    minute = (F.pmod(in_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long")
    second = (F.pmod(in_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long")
    micro = F.pmod(in_day, F.lit(1_000_000))
    return date, hour, minute, second, micro


def _clock(date: Column, hour: Column, minute: Column, second: Column) -> list[Column]:
    return [date, F.lit("T"), _pad(hour, 2), F.lit(":"), _pad(minute, 2), F.lit(":"), _pad(second, 2)]


def iso_millis(ts: Column) -> Column:
    """Format an instant as UTC text with milliseconds, e.g. 2025-10-27T10:07:18.363Z."""
    date, hour, minute, second, micro = _utc_fields(F.unix_micros(ts))
    millis = (micro / F.lit(1000)).cast("long")
    return F.concat(*_clock(date, hour, minute, second), F.lit("."), _pad(millis, 3), F.lit("Z"))


def iso_offset_from_millis(ms: Column) -> Column:
    """Format epoch milliseconds as 2025-10-27T10:07:23.151000+00:00.

    Whole seconds carry no fraction, matching how the event producer writes
    its eventTime and receivedTime fields.
    """
    date, hour, minute, second, micro = _utc_fields(ms * F.lit(1000))
    clock = F.concat(*_clock(date, hour, minute, second))
    fraction = F.when(micro == 0, F.lit("")).otherwise(F.concat(F.lit("."), _pad(micro, 6)))
    return F.when(ms.isNotNull(), F.concat(clock, fraction, F.lit("+00:00")))


def utc_date(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return _utc_fields(F.unix_micros(ts))[0].cast("date")


def iso_instant(text: Column) -> Column:
    """Read ISO-8601 UTC text (Z or +00:00 suffix) as an instant; null otherwise."""
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text))


def millis_instant(ms: Column) -> Column:
    """Epoch milliseconds as an instant; null when out of the timestamp range."""
    return F.when(ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms))


def event_instant(event_time: Column, epoch_ms: Column, record_ts: Column) -> Column:
    """When an event happened: its eventTime, else its device timestamp, else
    the time it was appended to the log."""
    return F.coalesce(iso_instant(event_time), millis_instant(epoch_ms), record_ts)
