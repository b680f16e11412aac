"""Route tables and per-record helpers over the stored tables of a data folder.

Each function takes a session and the folder holding the Parquet tables and returns a lazy
DataFrame; the delivered-file forms of the same jobs live in ``jobs``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.functions import city_part, clean_carrier_name, clock_delay
from skylane.operators.versions import distinct_versions
from skylane.schemas import TRAFFIC_MONTHLY_COLUMNS
from skylane.sources.tables import flatten_feed, read_table


def flight_clock_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-derived departure and arrival delay of every distinct leg record, cancelled included."""
    legs = distinct_versions(
        read_table(spark, data_dir, "flight_legs").select(
            "leg_id", "loaded_at", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time"
        )
    )
    return legs.select(
        "leg_id",
        "loaded_at",
        clock_delay("dep_time", "crs_dep_time").alias("dep_clock_delay"),
        clock_delay("arr_time", "crs_arr_time").alias("arr_clock_delay"),
    )


def carrier_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reported carrier name (traffic reports and carrier list) with its trading name."""
    names = (
        read_table(spark, data_dir, "segment_traffic")
        .select(F.col("unique_carrier_name").alias("raw_name"))
        .union(read_table(spark, data_dir, "carrier_lookup").select(F.col("description").alias("raw_name")))
        .where(F.col("raw_name").isNotNull())
        .distinct()
    )
    return names.select("raw_name", clean_carrier_name("raw_name").alias("clean_name"))


def city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin or destination ``City, ST`` value with its city part and how often it is flown."""
    legs = read_table(spark, data_dir, "flight_legs")
    both = F.explode(F.array(F.col("origin_city_name"), F.col("dest_city_name"))).alias("city_name")
    counted = legs.select(both).where(F.col("city_name").isNotNull()).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("flights")
    )
    return counted.select("city_name", city_part("city_name").alias("city"), "flights")
