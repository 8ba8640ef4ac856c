"""Column expressions for till times, time zones, calendar parts and request text.

All expressions assume the session time zone is UTC (see ``hourcast.session.use_utc``):
a ``timestamp`` is an instant shown in UTC, a ``timestamp_ntz`` is a wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the shops' wall clocks.
HELSINKI = "Europe/Helsinki"

# The till prints month/day/year, comma, 12-hour time and AM or PM, with optional
# leading zeros on month, day and hour.
SALE_TIME_REGEX = r"^(\d{1,2})/(\d{1,2})/(\d{4}), (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$"

SALE_TIME_FORMAT = "M/d/yyyy, h:mm:ss a"

HOUR_MICROS = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_time(text: Column | str) -> Column:
    """Till time text to a wall-clock ``timestamp_ntz``; NULL for anything invalid.

    The text is trimmed first.  The regular expression fixes the layout (one or two
    digits for month, day and hour); the parse rejects impossible dates and times
    (month 13, hour 0 or 25, day 0, February 30).  12 AM is midnight and 12 PM noon.
    """
    s = F.trim(_col(text))
    parsed = F.try_to_timestamp(s, F.lit(SALE_TIME_FORMAT)).cast("timestamp_ntz")
    return F.when(s.rlike(SALE_TIME_REGEX), parsed)


def _wall_as_instant(local: Column) -> Column:
    # In a UTC session this keeps the digits: 03:30 wall clock becomes 03:30Z.
    return local.cast("timestamp")


def _conversion(t: Column, zone: str):
    """(instant, status) of wall clock ``t`` (as a UTC-session timestamp) in ``zone``.

    Spark maps a repeated wall clock to its earlier instant and a skipped one past the
    gap.  A repeated time is one that the instant an hour later also shows; a skipped
    time is one that its own instant does not show.  Assumes one-hour changes.
    """
    u = F.to_utc_timestamp(t, zone)
    status = (
        F.when(F.from_utc_timestamp(u + F.expr("INTERVAL 1 HOUR"), zone) == t, "ambiguous")
        .when(F.from_utc_timestamp(u, zone) != t, "skipped")
        .otherwise("ok")
    )
    return u, status


def local_status(local: Column | str, zone: str = HELSINKI) -> Column:
    """'ok', 'ambiguous' (a repeated autumn time) or 'skipped' (a missing spring time)."""
    return _conversion(_wall_as_instant(_col(local)), zone)[1]


def local_to_utc(
    local: Column | str,
    zone: str = HELSINKI,
    ambiguous: str = "null",
    skipped: str = "forward",
) -> Column:
    """Wall clock (``timestamp_ntz``) in ``zone`` to a UTC instant (``timestamp``).

    ambiguous: 'null' (default), 'earlier' or 'later' instant of a repeated time.
    skipped: 'forward' (default) gives the first valid instant after the gap, so
    03:30 on the spring change day gives the instant of 04:00 local; 'null' drops it.
    """
    t = _wall_as_instant(_col(local))
    u, status = _conversion(t, zone)
    next_hour = F.to_utc_timestamp(F.date_trunc("hour", t) + F.expr("INTERVAL 1 HOUR"), zone)
    amb = {
        "null": F.lit(None).cast("timestamp"),
        "earlier": u,
        "later": u + F.expr("INTERVAL 1 HOUR"),
    }[ambiguous]
    skip = {"forward": next_hour, "null": F.lit(None).cast("timestamp")}[skipped]
    return F.when(status == "ambiguous", amb).when(status == "skipped", skip).otherwise(u)


def utc_to_local(instant: Column | str, zone: str = HELSINKI) -> Column:
    """UTC instant to the wall clock of ``zone`` as ``timestamp_ntz``."""
    return F.from_utc_timestamp(_col(instant), zone).cast("timestamp_ntz")


def local_date(instant: Column | str, zone: str = HELSINKI) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(utc_to_local(instant, zone))


def iso_weekday(t: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(_col(t)) + 1


def iso_week(t: Column | str) -> Column:
    """ISO-8601 week number; 2025-12-29 is week 1."""
    return F.weekofyear(_col(t))


def round_to_hour(t: Column | str) -> Column:
    """Nearest whole hour; an exact half hour goes to the even hour (00:30 to 00:00)."""
    us = F.unix_micros(_col(t))
    h = F.floor(us / F.lit(HOUR_MICROS))
    rest = us - h * F.lit(HOUR_MICROS)
    half = HOUR_MICROS // 2
    up = (rest > half) | ((rest == half) & (h % 2 == 1))
    hours = h + F.when(up, 1).otherwise(0)
    return F.timestamp_micros(hours * F.lit(HOUR_MICROS))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (both instants)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(HOUR_MICROS))


def format_utc(t: Column | str) -> Column:
    """Request text such as ``2025-01-01T00:00:00Z``, whole seconds."""
    return F.date_format(_col(t), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def hour_sequence(start: Column, end: Column) -> Column:
    """Hourly times from ``start`` to ``end``, both included; empty if end < start."""
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp>")
    )


def kelvin_to_celsius(k: Column | str) -> Column:
    return _col(k) - F.lit(273.15)
