"""Graph analyses of the operated flight network and the passenger network."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.functions import clock_minutes, is_valid_clock
from skylane.operators.graph import connected_components, hop_distances, pagerank
from skylane.plans.legs.queries import operated_legs
from skylane.plans.traffic.queries import domestic_segments
from skylane.session import cut_lineage

MIN_CONNECTION_MINUTES = 30


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of each month's operated flight network, by airport."""
    edges = operated_legs(spark, data_dir).select(
        "year", "month", F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst")
    ).distinct()
    labels = connected_components(edges, ["year", "month"])
    sizes = labels.groupBy("year", "month", "component").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, ["year", "month", "component"]).select(
        "year", "month", F.col("node").alias("airport_id"), F.col("component").alias("component_id"), "component_size"
    )


def airport_hop_distance(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Fewest flights from the year's busiest departure airport to every reachable airport."""
    legs = operated_legs(spark, data_dir, F.col("year") == year)
    busiest = (
        legs.groupBy("origin_airport_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("origin_airport_id").asc())
        .first()
    )
    if busiest is None:
        return spark.createDataFrame([], "airport_id bigint, hops int")
    edges = legs.select(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
    return hop_distances(edges, busiest["origin_airport_id"]).select(F.col("node").alias("airport_id"), "hops")


def airport_pagerank(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """PageRank of airports over the year's passenger-weighted domestic routes."""
    seg = domestic_segments(spark, data_dir).where(F.col("year") == year)
    edges = seg.groupBy(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst")).agg(
        F.sum("passengers").alias("weight")
    ).where(F.col("weight") > 0)
    ranks = pagerank(edges)
    codes = seg.select(F.col("origin_airport_id").alias("node"), F.col("origin").alias("code")).union(
        seg.select(F.col("dest_airport_id").alias("node"), F.col("dest").alias("code"))
    ).groupBy("node").agg(F.min("code").alias("code"))
    return ranks.join(codes, "node", "left").select(F.col("node").alias("airport_id"), "code", "rank")


def earliest_arrivals(legs: DataFrame, start: str, start_minute: int = 300) -> DataFrame:
    """Earliest arrival minute and fewest legs to every airport reachable from ``start`` in one day.

    ``legs`` holds one day's flown legs with origin, dest, dep_min and arr_min. A leg can be taken
    from the start airport when the traveller is there by its departure, and from any other
    airport when they arrived at least the minimum connection time before. Round k relaxes every
    leg against the arrivals found with at most k-1 legs, so an airport's leg count is the round
    that last improved its arrival: the fewest legs achieving the earliest time.
    """
    spark = legs.sparkSession
    legs = cut_lineage(legs.select("origin", "dest", "dep_min", "arr_min"))
    best = spark.createDataFrame([(start, start_minute, 0)], "airport string, earliest_arrival int, legs_used int")
    for k in count(1):
        ready = F.when(F.col("airport") == start, F.col("earliest_arrival")).otherwise(
            F.col("earliest_arrival") + MIN_CONNECTION_MINUTES
        )
        reach = best.select("airport", ready.alias("_ready"))
        offers = legs.join(reach, legs["origin"] == reach["airport"]).where(F.col("_ready") <= F.col("dep_min"))
        offers = offers.groupBy(F.col("dest").alias("airport")).agg(F.min("arr_min").alias("_offer"))
        merged = best.join(offers, "airport", "full_outer")
        improved = F.col("_offer").isNotNull() & (
            F.col("earliest_arrival").isNull() | (F.col("_offer") < F.col("earliest_arrival"))
        ) & (F.col("airport") != start)
        nxt = merged.select(
            "airport",
            F.when(improved, F.col("_offer")).otherwise(F.col("earliest_arrival")).cast("int").alias("earliest_arrival"),
            F.when(improved, F.lit(k)).otherwise(F.col("legs_used")).cast("int").alias("legs_used"),
            improved.alias("_improved"),
        ).where(F.col("earliest_arrival").isNotNull())
        nxt = cut_lineage(nxt)
        changed = nxt.where("_improved").count()
        best = nxt.drop("_improved")
        if changed == 0:
            break
    return best.where(F.col("airport") != start)


def earliest_arrival_paths(
    spark: SparkSession, data_dir: str, start: str | None = None, day: dt.date | str = "2019-06-14",
    start_minute: int = 300,
) -> DataFrame:
    """Earliest reach of every airport on ``day`` from ``start`` (default: that day's busiest origin)."""
    d = F.lit(str(day)).cast("date")
    legs = operated_legs(spark, data_dir, F.col("fl_date") == d).where(
        is_valid_clock("dep_time") & is_valid_clock("arr_time")
    ).select(
        "origin", "dest",
        clock_minutes("dep_time", midnight_as=1440).alias("dep_min"),
        clock_minutes("arr_time", midnight_as=1440).alias("arr_min"),
    ).where(F.col("arr_min") >= F.col("dep_min"))
    if start is None:
        top = legs.groupBy("origin").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "origin").first()
        if top is None:
            return spark.createDataFrame([], "airport string, earliest_arrival int, legs_used int")
        start = top["origin"]
    return earliest_arrivals(legs, start, start_minute)
