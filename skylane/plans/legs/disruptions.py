"""Delays and cancellations: broken connections, delays handed on, rush hours, revised figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions import clock_minutes, utc_date
from skylane.operators.runs import number_runs, pairs_in_range
from skylane.plans.legs.queries import CAUSES, current_legs, operated_legs
from skylane.sources.tables import read_table


def missed_connections_monthly(
    spark: SparkSession, data_dir: str, shortest: int = 30, longest: int = 180,
) -> DataFrame:
    """Connections between flights of one carrier at each airport, and how many of them broke.

    A connection leaves ``shortest`` to ``longest`` scheduled minutes after the arrival, by another
    aircraft and not back to where the passenger came from. It breaks when either flight is
    cancelled, or when less than ``shortest`` minutes were left in fact. The two flights are matched
    in buckets of time, so the flights of a hub's day are not all paired with each other.
    """
    legs = current_legs(spark, data_dir).select(
        "op_unique_carrier", "fl_date", "origin_airport_id", "dest_airport_id", "tail_num", "cancelled", "arr_delay", "dep_delay",
        clock_minutes("crs_dep_time", 1440).alias("departs"), clock_minutes("crs_arr_time", 1440).alias("arrives"),
    ).where("departs is not null and arrives is not null")
    arriving = legs.where("arrives >= departs").select(
        "op_unique_carrier", "fl_date", F.col("dest_airport_id").alias("airport_id"), F.col("origin_airport_id").alias("came_from"),
        F.col("tail_num").alias("in_tail"), F.col("cancelled").alias("in_cancelled"), "arr_delay", "arrives",
        (F.col("arrives") + shortest).alias("earliest"), (F.col("arrives") + longest).alias("latest"),
    )
    leaving = legs.select(
        "op_unique_carrier", "fl_date", F.col("origin_airport_id").alias("airport_id"), F.col("dest_airport_id").alias("goes_to"),
        F.col("tail_num").alias("out_tail"), F.col("cancelled").alias("out_cancelled"), "dep_delay", "departs",
    )
    keys = ["op_unique_carrier", "fl_date", "airport_id"]
    pairs = pairs_in_range(arriving, leaving, keys, "earliest", "latest", "departs", longest - shortest + 1)
    changes = pairs.where("came_from <> goes_to and coalesce(in_tail <> out_tail, true)")
    cancelled = F.coalesce((F.col("in_cancelled") == 1) | (F.col("out_cancelled") == 1), F.lit(False))
    left = F.col("departs") + F.col("dep_delay") - F.col("arrives") - F.col("arr_delay")
    judged = changes.select(
        "op_unique_carrier", "airport_id", F.year("fl_date").alias("year"), F.month("fl_date").alias("month"),
        cancelled.alias("cancelled"), (~cancelled & (left < shortest)).alias("missed"),
    ).where("cancelled or missed is not null")
    counted = judged.groupBy("op_unique_carrier", "airport_id", "year", "month").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if("cancelled").alias("cancelled"), F.count_if("missed").alias("missed")
    )
    return counted.withColumn("broken_share", (F.col("cancelled") + F.col("missed")) / F.col("connections"))


def delay_chain_roots(spark: SparkSession, data_dir: str, late: int = 15) -> DataFrame:
    """Delay handed on through aircraft's days, charged to the airport and cause where it began.

    A leg inherits delay when it reports minutes of a late aircraft and the aircraft's leg before it
    came in ``late`` or more minutes late at the same airport. The legs that inherit one after the
    other form a chain with the leg before them, its root.
    """
    legs = operated_legs(spark, data_dir).where("tail_num is not null").select(
        "tail_num", "fl_date", "leg_id", "crs_dep_time", "origin_airport_id", "dest_airport_id", "arr_delay", *CAUSES
    )
    day = ["tail_num", "fl_date"]
    runs = number_runs(legs, day, ["crs_dep_time", "leg_id"], lambda before: (
        (F.col("late_aircraft_delay") > 0) & (before("arr_delay") >= late)
        & (before("dest_airport_id") == F.col("origin_airport_id"))
    ))
    largest = F.greatest(*CAUSES)
    cause = F.coalesce(*[
        F.when((largest > 0) & (F.col(c) == largest), F.lit(c.removesuffix("_delay"))) for c in CAUSES
    ], F.lit("unknown"))
    root = F.struct("origin_airport_id", cause.alias("cause"), "arr_delay")
    chains = runs.groupBy(*day, "run").agg(
        F.max(F.when(F.col("begins"), root)).alias("root"), F.count_if(~F.col("begins")).alias("onward_legs"),
        F.sum(F.when(~F.col("begins"), F.col("late_aircraft_delay"))).alias("onward_minutes"),
    ).where("onward_legs > 0")
    return chains.groupBy(
        "root.origin_airport_id", F.year("fl_date").alias("year"), F.month("fl_date").alias("month"), "root.cause"
    ).agg(
        F.count(F.lit(1)).alias("chains"), F.sum("onward_legs").alias("onward_legs"),
        F.sum("root.arr_delay").alias("root_minutes"), F.sum("onward_minutes").alias("onward_minutes"),
    )


def delay_by_departure_rush(spark: SparkSession, data_dir: str, within: int = 60, late: int = 15) -> DataFrame:
    """Departure delays by the rush a leg leaves in, per airport and year.

    The rush is the number of other legs due out of the airport in the ``within`` minutes (at most a
    day) up to the leg's own. Legs are first summed up per minute. Each airport's day is then looked at
    on its own, with a copy of the last minutes of the day before, so no task holds all of an airport.
    """
    day_length = 1440
    due = F.unix_date("fl_date") * day_length + clock_minutes("crs_dep_time", day_length)
    minutes = operated_legs(spark, data_dir).select(
        "origin_airport_id", F.year("fl_date").alias("year"), due.alias("due"), "dep_delay"
    ).where("due is not null").groupBy("origin_airport_id", "year", "due").agg(
        F.count(F.lit(1)).alias("all"), F.count("dep_delay").alias("legs"), F.sum("dep_delay").alias("minutes"),
        F.count_if(F.col("dep_delay") >= late).alias("late"),
    )
    own_day, last_day = F.floor(F.col("due") / day_length), F.floor((F.col("due") + within - 1) / day_length)
    days = minutes.withColumn("own_day", own_day).withColumn("day", F.explode(F.sequence(own_day, last_day)))
    hour = Window.partitionBy("origin_airport_id", "day").orderBy("due").rangeBetween(1 - within, 0)
    rushes = days.withColumn("rush", (F.sum("all").over(hour) - 1).cast("int")).where("day = own_day and legs > 0")
    sums = rushes.groupBy("origin_airport_id", "year", "rush").agg(*[F.sum(c).alias(c) for c in ("legs", "minutes", "late")])
    return sums.select(
        "origin_airport_id", "year", "rush", "legs", (F.col("minutes") / F.col("legs")).alias("mean_dep_delay"),
        (F.col("late") / F.col("legs")).alias("late_share"),
    )


def published_figures_revision(spark: SparkSession, data_dir: str, published_after_days: int = 45) -> DataFrame:
    """Each carrier's monthly flight figures as first published, and as they stand now.

    A month is published from the records that arrived until ``published_after_days`` after its end.
    Both times every leg counts once, as its latest record among those there. One pass over each
    leg's records, latest first, finds both.
    """
    legs = read_table(spark, data_dir, "flight_legs").select(
        "leg_id", "loaded_at", "op_unique_carrier", "year", "month", "cancelled", "arr_delay"
    )
    closed = F.date_add(F.last_day(F.make_date("year", "month", F.lit(1))), published_after_days)
    latest_first = Window.partitionBy("leg_id").orderBy(F.col("loaded_at").desc())
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = legs.withColumn("in_time", utc_date("loaded_at") <= closed).withColumn(
        "current", F.row_number().over(latest_first) == 1
    ).withColumn("first", F.col("in_time") & (F.count_if("in_time").over(so_far) == 1))
    flown, figures = F.col("cancelled") == 0, {}
    for which in ("first", "current"):
        figures |= {
            f"{which}_flights": F.count_if(F.col(which) & flown),
            f"{which}_cancelled": F.count_if(F.col(which) & (F.col("cancelled") == 1)),
            f"{which}_mean_arr_delay": F.avg(F.when(F.col(which) & flown, F.col("arr_delay"))),
        }
    found = versions.groupBy("op_unique_carrier", "year", "month").agg(*[c.alias(name) for name, c in figures.items()])
    return found.select("op_unique_carrier", "year", "month", *[
        f"{which}_{name}" for name in ("flights", "cancelled", "mean_arr_delay") for which in ("first", "current")
    ])
