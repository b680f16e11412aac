"""Column-level functions: clocks, names, dates and places."""

from skylane.functions.clock import (
    clock_delay,
    clock_minutes,
    is_valid_clock,
    minutes_between_clocks,
)
from skylane.functions.dates import safe_divide, strict_date, utc_date
from skylane.functions.names import (
    DATA_SOURCE_LABELS,
    DOMESTIC_SOURCES,
    INTERNATIONAL_SOURCES,
    city_part,
    clean_carrier_name,
    data_source_label,
)
from skylane.functions.places import EARTH_RADIUS_MILES, great_circle_miles

__all__ = [
    "DATA_SOURCE_LABELS",
    "DOMESTIC_SOURCES",
    "EARTH_RADIUS_MILES",
    "INTERNATIONAL_SOURCES",
    "city_part",
    "clean_carrier_name",
    "clock_delay",
    "clock_minutes",
    "data_source_label",
    "great_circle_miles",
    "is_valid_clock",
    "minutes_between_clocks",
    "safe_divide",
    "strict_date",
    "utc_date",
]
