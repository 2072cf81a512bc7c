"""Wall-clock times of the feed and the ISO text of the messages.

The feed writes local times as ``d/M/yyyy H:m:s`` with one- or two-digit fields.
Every conversion goes through epoch seconds: the text is parsed with an explicit
zone appended (UTC for wall-clock arithmetic, or the local zone), so no result
depends on the session time zone, and text is rebuilt from the seconds with
integer arithmetic rather than ``date_format`` (which renders in the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaycast.config import LOCAL_OFFSET_HOURS

# day/month/year hour:minute:second, one or two digits except the four-digit year.
_LOCAL_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# yyyy-MM-ddTHH:mm:ss.SSSZ as the ingest writes it.
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_epoch_seconds(c: Column | str, zone: str | None = None) -> Column:
    """Epoch seconds of a ``d/M/yyyy H:m:s`` text naming a real date and time.

    With ``zone`` the text is wall-clock time there (a time in the spring-forward
    gap moves forward by the gap; a repeated autumn hour takes the earlier
    instant).  Without, the text is read as UTC, so the result is its wall clock
    as seconds, fit for fixed-offset arithmetic.  Anything else (empty, other
    layout, 31/02, 24:00:00, second 60) gives null.
    """
    s = _col(c)
    if zone is None:
        ts = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("d/M/yyyy H:m:s xx"))
    else:
        ts = F.try_to_timestamp(F.concat(s, F.lit(" " + zone)), F.lit("d/M/yyyy H:m:s VV"))
    return F.unix_seconds(F.when(s.rlike(_LOCAL_TIME), ts))


def local_date(c: Column | str) -> Column:
    """Calendar date of a feed time text (its own wall clock), null if it does not parse."""
    return F.date_from_unix_date(F.floor(local_epoch_seconds(c) / _DAY).cast("int"))


def _clock(seconds: Column) -> tuple[Column, list[Column]]:
    """Date of epoch seconds, and the two-digit hour, minute and second."""
    day = F.floor(seconds / _DAY)
    sod = seconds - day * _DAY
    parts = [F.floor(sod / 3600), F.floor(sod % 3600 / 60), sod % 60]
    return F.date_from_unix_date(day.cast("int")).cast("string"), [F.lpad(x.cast("string"), 2, "0") for x in parts]


def format_epoch_iso(seconds: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.000Z`` text of epoch seconds, in UTC."""
    date, clock = _clock(seconds)
    return F.concat(date, F.lit("T"), F.concat_ws(":", *clock), F.lit(".000Z"))


def format_epoch_local(seconds: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text of a wall clock's seconds, as the feed writes times."""
    date, clock = _clock(_col(seconds))
    return F.concat(F.concat_ws("/", F.substring(date, 9, 2), F.substring(date, 6, 2), F.substring(date, 1, 4)), F.lit(" "), F.concat_ws(":", *clock))


def local_text_to_utc_iso(c: Column | str, zone: str | None = None, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Feed time text to UTC ISO text.

    Without ``zone``: the local time minus a fixed ``offset_hours`` (right for
    summer time).  With ``zone`` (e.g. ``Europe/Rome``): the offset follows the
    zone's summer and winter time.
    """
    if zone is None:
        return format_epoch_iso(local_epoch_seconds(c) - F.lit(offset_hours * 3600))
    return format_epoch_iso(local_epoch_seconds(c, zone))


def parse_iso_utc(c: Column | str) -> Column:
    """Timestamp of a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text (UTC), null if malformed."""
    s = _col(c)
    ts = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(s.rlike(_ISO_UTC), ts)


def parse_iso_utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour of a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(parse_iso_utc(c)) / 3600) * 3600)


__all__ = [
    "format_epoch_iso",
    "format_epoch_local",
    "local_date",
    "local_epoch_seconds",
    "local_text_to_utc_iso",
    "parse_iso_utc",
    "parse_iso_utc_hour",
]
