"""Calendar expressions that do not depend on the session time zone.

Buckets are computed from the instant's microseconds since the epoch, so a day
or hour is the UTC one whatever `spark.sql.session.timeZone` says, and all of it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# English weekday names, Monday first, matching F.weekday's 0..6 numbering.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
THURSDAY = 3
FRIDAY = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day 0..23 in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as timestamp_ntz (hour precision).

    Built from the UTC date and hour, so it is exact for hour starts, which is
    what the heatmaps convert.
    """
    d = utc_day(ts)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), utc_hour_of_day(ts).cast("int"), F.lit(0), F.lit(0)
    )


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """Wall-clock time of a UTC hour start in a named zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def weekday_name(d: Column | str) -> Column:
    """Capitalised English weekday name of a date, such as 'Friday'."""
    return F.date_format(_col(d), "EEEE")


def day_label(d: Column | str) -> Column:
    """Short day label such as '11-Aug' (two-digit day, English month abbreviation)."""
    return F.date_format(_col(d), "dd-MMM")


def utc_instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from an ISO text or a naive/aware datetime.

    Passing an aware datetime to F.lit keeps the literal independent of the
    session time zone.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def as_date(value: str | date) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value.strip())
