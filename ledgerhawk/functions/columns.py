"""Scalar column expressions: time parsing, calendar parts, amount transforms and flags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-MM-dd HH:mm:ss, a T allowed for the space, an
# optional fraction of 1-6 digits; year 0000 does not exist and is rejected.
EVENT_TIME_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(col) -> Column:
    """Parse event-time text row by row into ``timestamp_ntz``; anything else gives NULL.

    Each value is checked on its own against the one accepted layout, then cast;
    impossible dates (2024-02-30, month 13) fail the cast and become NULL too.
    """
    c = _c(col)
    return F.when(c.rlike(EVENT_TIME_REGEX), c.try_cast("timestamp_ntz"))


def clean_double(col) -> Column:
    """Turn NaN into NULL so that it neither sorts above every number nor poisons sums."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c), c)


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def hour_of_day(ts) -> Column:
    return F.hour(_c(ts))


def day_of_week(ts) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    return flag(day_of_week(ts) >= 5)


def hours_between(start, end) -> Column:
    """Hours with fractions from one ``timestamp_ntz`` to another, whatever the session's time zone."""
    gap = _c(end) - _c(start)
    part = {unit: F.extract(F.lit(unit), gap).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    return part["DAY"] * 24 + part["HOUR"] + part["MINUTE"] / 60 + part["SECOND"] / 3600


# Night hours: 23:00 and from midnight up to 05:59.
NIGHT_START = 23
DAY_NIGHT_END = 5


def is_night(ts) -> Column:
    h = hour_of_day(ts)
    return flag((h >= NIGHT_START) | (h <= DAY_NIGHT_END))


def hour_sin(ts) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * hour_of_day(ts).cast("double") / F.lit(24.0))


def hour_cos(ts) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * hour_of_day(ts).cast("double") / F.lit(24.0))


def amount_log(amount) -> Column:
    """ln(1 + max(amount, 0)); NULL stays NULL (``greatest`` would otherwise skip it)."""
    a = _c(amount)
    return F.when(a.isNotNull(), F.log1p(F.greatest(a, F.lit(0.0))))


def amount_is_round(amount) -> Column:
    """1 when the amount is an exact multiple of 100, zero and negative multiples included."""
    a = _c(amount)
    return flag(a.isNotNull() & (a % F.lit(100.0) == F.lit(0.0)))
