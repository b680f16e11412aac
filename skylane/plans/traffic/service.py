"""How carriers and their routes changed over the months: trading names and spells of service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions import clean_carrier_name
from skylane.operators.runs import number_runs
from skylane.plans.traffic.queries import segments_once
from skylane.sources.tables import read_table


def _month_start() -> Column:
    return F.make_date("year", "month", F.lit(1))


def carrier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each carrier traded under one name, without gaps or overlaps.

    A carrier's name in a month is the one on most of its segments. Months without any segments
    neither end a period nor begin one, and the last period is open.
    """
    named = segments_once(spark, data_dir).groupBy(
        "unique_carrier", _month_start().alias("start"), clean_carrier_name("unique_carrier_name").alias("name")
    ).count()
    monthly = named.groupBy("unique_carrier", "start").agg(F.min_by("name", F.struct(-F.col("count"), "name")).alias("name"))
    runs = number_runs(monthly, ["unique_carrier"], ["start"], lambda before: before("name") == F.col("name"))
    periods = runs.groupBy("unique_carrier", "run").agg(F.first("name").alias("name"), F.min("start").alias("valid_from"))
    after = F.lead("valid_from").over(Window.partitionBy("unique_carrier").orderBy("valid_from"))
    dated = periods.withColumn("valid_to", F.date_sub(after, 1))
    return dated.select("unique_carrier", "name", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spells of months in which each carrier served an airport pair with passenger flights.

    A spell ends with a month without departures. ``months_idle`` is the time since the spell before
    it, and ``ended`` tells whether it was over before the latest month on record.
    """
    route = ["unique_carrier", "origin_airport_id", "dest_airport_id"]
    served = segments_once(spark, data_dir).where(F.col("class") == "F").groupBy(*route, _month_start().alias("start")).agg(
        F.sum("departures_performed").alias("departures"), F.sum("passengers").alias("passengers")
    ).where("departures > 0")
    runs = number_runs(served, route, ["start"], lambda before: F.add_months(before("start"), 1) == F.col("start"))
    spells = runs.groupBy(*route, "run").agg(
        F.min("start").alias("first_month"), F.max("start").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("departures").alias("departures"), F.sum("passengers").alias("passengers"),
    )
    before = F.lag("last_month").over(Window.partitionBy(*route).orderBy("first_month"))
    idle = (F.months_between("first_month", before) - 1).cast("int")
    latest = read_table(spark, data_dir, "segment_traffic").agg(F.max(_month_start())).scalar()
    return spells.withColumn("months_idle", idle).select(
        *route, "first_month", "last_month", "months", "departures", "passengers", "months_idle",
        (F.col("last_month") < latest).alias("ended"),
    )
