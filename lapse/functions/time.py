"""Time expressions that do not depend on the session time zone.

Day arithmetic is done on integer epoch microseconds, so a UTC date or a
fractional day count is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Integer epochs above this are milliseconds, at or below it seconds.
EPOCH_MILLIS_FLOOR = 10**12
# Largest epoch accepted when parsing text (9999-12-31T23:59:59.999Z in ms).
MAX_EPOCH_MILLIS = 253_402_300_799_999


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``; null if either is null."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus a whole number of 24-hour days."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * MICROS_PER_DAY))


def epoch_to_timestamp(value: Column) -> Column:
    """An integer epoch of mixed unit, decided per value: ms above 10^12, else s."""
    v = value.cast("long")
    return F.when(v > EPOCH_MILLIS_FLOOR, F.timestamp_millis(v)).otherwise(F.timestamp_seconds(v))


_NAIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ZULU = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
_DIGITS = r"^[0-9]{1,18}$"


def parse_event_time_text(text: Column) -> Column:
    """Parse exported event-time text to a UTC timestamp; null when it fails.

    Accepted, after trimming spaces: ``YYYY-MM-DD HH:MM:SS`` or the same with
    ``T`` (UTC), a trailing ``Z`` (UTC), a ``+HH:MM``/``-HH:MM`` offset, and
    digits only (epoch milliseconds above 10^12, else epoch seconds).
    Anything else, impossible calendar dates included, gives null.
    """
    s = F.trim(text)
    body = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8))
    zoned = (
        F.when(s.rlike(_NAIVE) | s.rlike(_ZULU), F.concat(body, F.lit("+00:00")))
        .when(s.rlike(_OFFSET), F.concat(body, F.substring(s, 20, 6)))
    )
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    digits = F.when(s.rlike(_DIGITS), s.cast("long"))
    millis = F.when(digits > EPOCH_MILLIS_FLOOR, digits).otherwise(digits * 1000)
    from_epoch = F.when(millis <= MAX_EPOCH_MILLIS, F.timestamp_millis(millis))
    return F.coalesce(parsed, from_epoch)
