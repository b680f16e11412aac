"""What the collapse did to places and passengers: airports left behind, fewer seats, hours lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators.nearest import nearest_site
from skylane.plans.legs.queries import operated_legs
from skylane.plans.traffic.queries import domestic_segments, segments_once
from skylane.sources.tables import read_table

BASE_YEAR = 2019


def _years_after(spark: SparkSession, data_dir: str) -> Column:
    """The years from 2020 on in which the row's calendar month is on record, as an array."""
    segments = read_table(spark, data_dir, "segment_traffic")
    latest = segments.agg(F.max(F.col("year") * 12 + F.col("month"))).scalar()
    last_year = F.floor((latest - F.col("month")) / 12).cast("int")
    return F.when(last_year > BASE_YEAR, F.sequence(F.lit(BASE_YEAR + 1), last_year))


def stranded_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports without scheduled passenger flights in a month, though they had some in that month of 2019.

    The nearest airport that was served is one of the same country. It is null if there is none or the
    airport's place isn't known.
    """
    monthly = segments_once(spark, data_dir).where(F.col("class") == "F").groupBy(
        F.col("origin_airport_id").alias("airport_id"), "year", "month"
    ).agg(F.sum("departures_performed").alias("departures"), F.sum("passengers").alias("passengers"))
    served = monthly.where("departures > 0")
    before = served.where(F.col("year") == BASE_YEAR).select(
        "airport_id", F.explode(_years_after(spark, data_dir)).alias("year"), "month", F.col("passengers").alias("passengers_2019")
    )
    stranded = before.join(served, ["airport_id", "year", "month"], "left_anti")
    places = read_table(spark, data_dir, "airports").select("airport_id", "country", "latitude", "longitude")
    sites = served.select("airport_id", "year", "month").join(places, "airport_id").withColumnRenamed("airport_id", "nearest_airport_id")
    nearest = nearest_site(
        stranded.join(places, "airport_id"), sites, ["country", "year", "month"], "airport_id", "nearest_airport_id"
    ).drop("country")
    return stranded.join(nearest, ["airport_id", "year", "month"], "left").select(
        "airport_id", "year", "month", "passengers_2019", "nearest_airport_id", "miles"
    )


def passenger_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's change in passengers since 2019, split into flights, seats per flight and filling.

    Passengers are flights times seats per flight times passengers per seat. The logarithms of the three
    ratios to 2019 add up, and their shares of the sum divide the change. Where a carrier didn't fly in
    one of the two months, all of it is due to flights.
    """
    names = ["departures_performed", "seats", "passengers"]
    monthly = domestic_segments(spark, data_dir).where(F.col("class") == "F").groupBy("unique_carrier", "year", "month").agg(
        *[F.sum(c).alias(c) for c in names]
    )
    now = monthly.where(F.col("year") > BASE_YEAR)
    before = monthly.where(F.col("year") == BASE_YEAR).withColumn("year", F.explode(_years_after(spark, data_dir)))
    both = now.withColumn("now", F.lit(True)).unionByName(before.withColumn("now", F.lit(False)))
    sums = both.groupBy("unique_carrier", "year", "month").agg(*[
        F.coalesce(F.sum(F.when(F.col("now") == is_now, F.col(c))), F.lit(0.0)).alias(c + end)
        for is_now, end in ((True, ""), (False, "_2019")) for c in names
    ]).where("passengers > 0 or passengers_2019 > 0")
    d, s, p, d0, s0, p0 = (F.col(c + end) for end in ("", "_2019") for c in names)
    change = p - p0
    weight = F.when(p == p0, p).otherwise(change / F.log(p / p0))
    known = F.least(d, s, p, d0, s0, p0) > 0

    def part(ratio: Column) -> Column:
        return F.round(weight * F.log(ratio), 2)

    return sums.select(
        "unique_carrier", "year", "month", "passengers", "passengers_2019",
        F.when(known, part(d / d0)).otherwise(change).alias("by_flights"),
        F.when(known, part((s / d) / (s0 / d0))).otherwise(0.0).alias("by_aircraft_size"),
        F.when(known, part((p / s) / (p0 / s0))).otherwise(0.0).alias("by_filling"),
    )


def passenger_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that each carrier's passengers lost to late arrivals, by month.

    A route's mean lateness, early arrivals counting as none, is weighted by the passengers on it.
    Both are summed up per route and month before they meet.
    """
    route = ["unique_carrier", "origin_airport_id", "dest_airport_id", "year", "month"]
    lateness = operated_legs(spark, data_dir).where("arr_delay is not null").withColumnRenamed("op_unique_carrier", "unique_carrier").groupBy(
        *route
    ).agg(F.avg(F.greatest("arr_delay", F.lit(0.0))).alias("late"))
    flown = domestic_segments(spark, data_dir).where(F.col("class") == "F").groupBy(*route).agg(F.sum("passengers").alias("p"))
    covered = F.when(F.col("late").isNotNull(), F.col("p"))
    sums = flown.join(lateness, route, "left").groupBy("unique_carrier", "year", "month").agg(
        F.sum("p").alias("passengers"), F.coalesce(F.sum(covered), F.lit(0.0)).alias("covered_passengers"),
        (F.sum(F.col("p") * F.col("late")) / 60).alias("hours"),
    ).where("passengers > 0")
    hours = F.when(F.col("covered_passengers") > 0, F.col("hours"))
    return sums.select(
        "unique_carrier", "year", "month", "passengers", "covered_passengers", hours.alias("delay_hours"),
        F.try_divide(60 * hours, F.col("covered_passengers")).alias("minutes_per_passenger"),
    )
