"""Time bucketing, parsing and formatting that do not depend on the session
time zone.

Spark's ``date_format``, ``to_date`` and ``date_trunc`` follow the session
zone; the monitoring tables are all in UTC, so buckets and labels are
computed from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` holding ``ts``."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def hour_start(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def minute_start(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def epoch_seconds_utc_date(seconds: Column) -> Column:
    """UTC date of epoch seconds, NULL outside years 1 to 9999."""
    from thermoflow.operators.readings import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

    ok = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def _clock(ts: Column) -> tuple[Column, Column, Column, Column]:
    """UTC hours, minutes, seconds and milliseconds of a timestamp."""
    of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    h = F.floor(of_day / MICROS_PER_HOUR)
    m = F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE)
    s = F.floor(F.pmod(of_day, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND)
    ms = F.floor(F.pmod(of_day, F.lit(MICROS_PER_SECOND)) / 1000)
    return h, m, s, ms


def in_zone(ts: Column, tz: str) -> Column:
    """Shift an instant so that its UTC wall clock reads the time in ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC"):
        return ts
    return F.from_utc_timestamp(ts, tz)


def clock_label(ts: Column, tz: str = "UTC") -> Column:
    """Time of day as 'HH:mm:ss' (24-hour) in zone ``tz``."""
    h, m, s, _ = _clock(in_zone(ts, tz))
    return F.concat(_two(h), F.lit(":"), _two(m), F.lit(":"), _two(s))


def utc_iso_millis(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC, as the alert topic writes times."""
    h, m, s, ms = _clock(ts)
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))
    return F.concat(
        day.cast("string"),
        F.lit("T"),
        _two(h),
        F.lit(":"),
        _two(m),
        F.lit(":"),
        _two(s),
        F.lit("."),
        F.lpad(ms.cast("string"), 3, "0"),
        F.lit("Z"),
    )


# A UTC time with a 1 to 6 digit fraction and a literal Z.
ISO_UTC_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"


def parse_iso_utc_millis(text: Column) -> Column:
    """Epoch milliseconds of 'yyyy-MM-ddTHH:mm:ss.f{1,6}Z'; sub-millisecond
    digits are truncated.  Any other form, or an impossible date or time,
    gives NULL."""
    ok = text.rlike(ISO_UTC_FRACTION)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    h = F.substring(text, 12, 2).try_cast("int")
    m = F.substring(text, 15, 2).try_cast("int")
    s = F.substring(text, 18, 2).try_cast("int")
    frac = F.regexp_extract(text, r"\.(\d{1,6})Z$", 1)
    ms = F.substring(F.rpad(frac, 3, "0"), 1, 3).try_cast("bigint")
    valid = ok & day.isNotNull() & ms.isNotNull() & (h < 24) & (m < 60) & (s < 60)
    millis = (
        F.unix_date(day).cast("bigint") * 86_400_000
        + h * 3_600_000
        + m * 60_000
        + s * 1000
        + ms
    )
    return F.when(valid, millis)
