"""Time expressions: local dates and months in a fixed zone, load windows,
and wall-clock (timestamp_ntz) bounds turned into instants and back.

Everything is arithmetic on epoch microseconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def offset_seconds(zone: str) -> int:
    """Seconds east of UTC of a fixed zone written '+HH:MM', '-HH:MM' or 'UTC'."""
    if zone.upper() in ("UTC", "Z", "+00:00"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone)
    if not m:
        raise ValueError(f"zone must be a fixed offset like +05:30, got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in the zone."""
    us = F.unix_micros(ts) + F.lit(offset_seconds(zone) * 1_000_000)
    return F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))


def local_month(ts: Column, zone: str) -> Column:
    """First day of the calendar month of an instant in the zone."""
    return F.trunc(local_date(ts, zone), "month")


def wall_to_instant(ntz: Column, zone: str) -> Column:
    """A timestamp_ntz read as wall-clock time in the zone, as an instant."""
    days = F.unix_date(F.to_date(ntz)).cast("long")
    tod = (F.hour(ntz) * 3600 + F.minute(ntz) * 60).cast("long") * 1_000_000 + (
        F.date_part(F.lit("SECOND"), ntz) * 1_000_000).cast("long")
    us = days * _DAY_US + tod - F.lit(offset_seconds(zone) * 1_000_000)
    return F.timestamp_micros(us)


def instant_to_wall(ts: Column, zone: str) -> Column:
    """An instant as wall-clock timestamp_ntz in the zone."""
    us = F.unix_micros(ts) + F.lit(offset_seconds(zone) * 1_000_000)
    days = F.floor(us / F.lit(_DAY_US))
    rem = us - days * F.lit(_DAY_US)
    date = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.floor(rem / 3_600_000_000).cast("int"),
        F.floor((rem % 3_600_000_000) / 60_000_000).cast("int"),
        ((rem % 60_000_000) / F.lit(1_000_000)).cast("decimal(16,6)"),
    )


def to_micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        raise ValueError("window bounds must be aware datetimes")
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def lit_instant(value: dt.datetime) -> Column:
    return F.timestamp_micros(F.lit(to_micros(value)))


def window_start(ts: Column, anchor: dt.datetime | Column, days: int) -> Column:
    """Start of the half-open window of `days` days, counted from the anchor,
    that holds the instant; null before the anchor or for a null instant."""
    a = F.unix_micros(anchor if isinstance(anchor, Column) else lit_instant(anchor))
    length = days * _DAY_US
    t = F.unix_micros(ts)
    k = F.floor((t - a) / F.lit(length))
    return F.when(t >= a, F.timestamp_micros(a + k * F.lit(length)))


def plus_days(ts: Column, days: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * _DAY_US))


def plus_us(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))
