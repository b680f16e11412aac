"""Date helpers that never raise on bad input, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000


def strict_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` string as a date; null when null, malformed or impossible (2021-02-29)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_ISO_DAY), t.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Floating division that gives null for a zero or null divisor."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
