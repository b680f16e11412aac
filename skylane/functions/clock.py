"""Clock-time arithmetic for HHMM values, as native column expressions.

On-time files carry local clock times as HHMM numbers without a date: 0 to 2359, with midnight
also written as 2400. These helpers validate them, turn them into minutes of the day and derive
the signed scheduled-to-actual delay with the partial midnight correction the published delay
averages are built on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def _as_number(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double")


def is_valid_clock(c: Column | str) -> Column:
    """True when ``c`` is 2400 or a whole HHMM value in 0..2359 with minutes below 60.

    Null in, null out. Whole-number doubles are accepted, as CSV inference may produce them.
    """
    v = _as_number(c)
    whole = v == F.floor(v)
    in_day = (v >= 0) & (v <= 2359) & (F.pmod(v, F.lit(100.0)) < 60)
    return whole & ((v == 2400) | in_day)


def clock_minutes(c: Column | str, midnight_as: int = 0) -> Column:
    """Minute of the day of an HHMM value; null when the value is null or invalid.

    ``midnight_as`` is what 2400 becomes: 0 (same clock as 0000) or 1440 (end of the day).
    """
    v = _as_number(c)
    raw = F.floor(v / 100) * 60 + F.pmod(v, F.lit(100.0))
    minutes = F.when(v == 2400, F.lit(midnight_as)).otherwise(F.pmod(raw, F.lit(float(MINUTES_PER_DAY))))
    return F.when(is_valid_clock(c), minutes.cast("int"))


def clock_delay(actual: Column | str, scheduled: Column | str) -> Column:
    """Signed minutes from the scheduled to the actual clock time, as a double.

    Midnight is corrected only between the first hour of the day and hours 20-23:
    an actual time from 20:00 against a schedule before 01:00 counts a day earlier, an actual time
    before 01:00 against a schedule from 20:00 a day later. Every other pair is a plain
    difference, so scheduled 23:30 and actual 01:00 gives -1350. Null when either side is null or
    not a valid clock.
    """
    a = clock_minutes(actual)
    s = clock_minutes(scheduled)
    diff = a - s
    return (
        F.when((a >= 1200) & (s < 60), diff - MINUTES_PER_DAY)
        .when((a < 60) & (s >= 1200), diff + MINUTES_PER_DAY)
        .otherwise(diff)
        .cast("double")
    )


def minutes_between_clocks(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` on a 24-hour dial: (m(end) - m(start)) mod 1440."""
    return F.pmod(clock_minutes(end) - clock_minutes(start), F.lit(MINUTES_PER_DAY))
