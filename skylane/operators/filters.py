"""Row filters of the delivered records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.names import DOMESTIC_SOURCES

CLOCK_COLUMNS = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")


def not_cancelled(legs: DataFrame, flag: str = "cancelled") -> DataFrame:
    """Legs whose cancellation flag is known and not 1; a null flag is dropped too."""
    return legs.where(F.col(flag).try_cast("double") != 1)


def complete_times(legs: DataFrame, columns: Iterable[str] = CLOCK_COLUMNS) -> DataFrame:
    """Legs carrying all scheduled and actual clock times."""
    return legs.dropna(subset=list(columns))


def domestic(segments: DataFrame, column: str = "data_source", sources: Iterable[str] = DOMESTIC_SOURCES) -> DataFrame:
    """Segments whose data source is exactly one of the domestic codes (case matters)."""
    return segments.where(F.col(column).isin(*sources))


def operated(legs: DataFrame, flag: str = "cancelled") -> DataFrame:
    """Legs that flew: cancellation flag exactly 0."""
    return legs.where(F.col(flag) == 0)
