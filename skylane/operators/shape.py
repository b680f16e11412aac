"""Schema shaping: typed null padding and positional unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_pad(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Append typed null columns, given as (name, Spark SQL type) pairs."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns})


def union_in_order(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bag union of two tables by column name, keeping duplicates, in a fixed column order."""
    cols = list(columns)
    return first.select(*cols).unionByName(second.select(*cols))
