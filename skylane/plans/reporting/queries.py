"""Dashboard summaries over the route impact rows and their located form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from skylane.schemas import ROUTE_IMPACT_COLUMNS
from skylane.sources.tables import read_table


def state_dashboard(impact: DataFrame) -> DataFrame:
    """Per origin state and month: routes, passengers, seats, mean delays and epidemic sums."""
    return impact.groupBy("ORIGIN_STATE_ABR", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("Passengers").alias("passengers"),
        F.sum("Seats").alias("seats"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        F.max("OriginStateNewCases").alias("new_cases"),
        F.max("OriginStateNewDeaths").alias("new_deaths"),
    )


def carrier_year(impact: DataFrame) -> DataFrame:
    """Per carrier and year: routes, passengers, seats, load factor and mean delays."""
    agg = impact.groupBy("OP_UNIQUE_CARRIER", "YEAR").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("Passengers").alias("passengers"),
        F.sum("Seats").alias("seats"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
    )
    return agg.select(
        "OP_UNIQUE_CARRIER", "YEAR", "routes", "passengers", "seats",
        F.try_divide("passengers", "seats").alias("load_factor"), "mean_arr_delay", "mean_dep_delay",
    )


def map_lines(located: DataFrame) -> DataFrame:
    """One line per located state-to-state route: both ends' coordinates and total passengers."""
    keys = [
        "ORIGIN_STATE_ABR", "DEST_STATE_ABR", "origin_state_latitude", "origin_state_longitude",
        "dest_state_latitude", "dest_state_longitude",
    ]
    return located.groupBy(*keys).agg(
        F.sum("Passengers").alias("passengers"), F.countDistinct("YEAR", "MONTH").cast("int").alias("months")
    )
