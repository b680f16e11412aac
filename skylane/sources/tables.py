"""Readers of the stored Parquet tables and of the nested public-health feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.schemas import FEED_FIELDS

TABLES = ("flight_legs", "leg_status", "segment_traffic", "state_daily", "carrier_lookup", "state_points", "airports")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table ``{folder}/{name}.parquet``; scans prune columns and push filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flatten_feed(state_daily: DataFrame) -> DataFrame:
    """The nested feed table laid out as the 41 position-ordered fields of the delivered feed.

    Struct members become flat columns named by their dotted path, values as they are (the fixed
    schema applied on reading decides what is readable); placeholder fields are null.
    """
    cols = []
    for name, _ in FEED_FIELDS:
        if name.startswith("unused"):
            cols.append(F.lit(None).cast("string").alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return state_daily.select(*cols)
