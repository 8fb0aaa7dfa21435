"""Parsing of the text date and clock-time columns, free of any time zone.

Dates are ``yyyy-MM-dd`` and clock times exactly ``HH:mm:ss`` (24-hour). Nothing
is trimmed: a space, a fraction, a suffix or a missing part makes a text invalid,
and invalid rows get a null instant instead of an error.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two digits, colon, two digits, colon, two digits; hour 00-23, minute and second 00-59.
CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Four-digit year, two-digit month and day; the calendar check is done by the cast.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock(text: Column | str) -> Column:
    """True when the text is a valid ``HH:mm:ss`` clock time; false for null."""
    return F.coalesce(_col(text).rlike(CLOCK_PATTERN), F.lit(False))


def is_date(text: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    t = _col(text)
    return F.coalesce(t.rlike(DATE_PATTERN) & t.try_cast("date").isNotNull(), F.lit(False))


def to_date(text: Column | str) -> Column:
    """The date of a ``yyyy-MM-dd`` text, null when it is not a real date."""
    t = _col(text)
    return F.when(is_date(t), t.try_cast("date"))


def clock_seconds(text: Column | str) -> Column:
    """Seconds since midnight of a valid clock time, else null."""
    t = _col(text)
    return F.when(
        is_clock(t),
        t.substr(1, 2).cast("int") * 3600 + t.substr(4, 2).cast("int") * 60 + t.substr(7, 2).cast("int"),
    )


def date_days(text: Column | str) -> Column:
    """Days since 1970-01-01 of a real ``yyyy-MM-dd`` date, else null."""
    t = _col(text)
    return F.when(F.coalesce(t.rlike(DATE_PATTERN), F.lit(False)), F.unix_date(t.try_cast("date")))


def instant_seconds(date_text: Column | str, time_text: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the wall-clock instant, as a long.

    Null unless both texts are valid. Each text is matched and parsed once, and
    the value increases strictly with the instant, which makes it a safe sort and
    split key.
    """
    return date_days(date_text).cast("long") * SECONDS_PER_DAY + clock_seconds(time_text)


EPOCH = datetime.datetime(1970, 1, 1)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """The ``timestamp_ntz`` of seconds since 1970-01-01 00:00:00 (no time zone involved)."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=_col(seconds))


def instant(date_text: Column | str, time_text: Column | str) -> Column:
    """The wall-clock instant of a date and a clock time, as ``timestamp_ntz``.

    Null unless both texts are valid. No session time zone is involved.
    """
    return seconds_to_timestamp(instant_seconds(date_text, time_text))
