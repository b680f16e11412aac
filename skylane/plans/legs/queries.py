"""Operational analyses of flight legs.

Most analyses work on current legs: one row per leg_id, the most recently loaded version; an
operated leg has cancelled = 0. Aggregations group by carrier, airport or month and rely on
map-side partial aggregation, so a carrier holding a large share of all legs does not pile up in
one task. Per-aircraft analyses window over (tail_num, fl_date), a handful of legs each. Ranked
reports filter on rank() so Spark can cut each group to its top rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions import clock_delay, is_valid_clock, minutes_between_clocks, utc_date
from skylane.operators.filters import CLOCK_COLUMNS
from skylane.operators.sampling import stratified_sample
from skylane.operators.versions import current_versions, distinct_versions
from skylane.sources.tables import read_table

CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]


def current_legs(spark: SparkSession, data_dir: str, period: Column | None = None) -> DataFrame:
    """The current version of every leg: the row with the latest loaded_at per leg_id.

    ``period``, a condition on the flight's date, keeps the current legs that meet it. A restated
    leg may have moved, so the condition can't pass below the choice of versions; instead, only
    legs with any version in the period are looked at. This suits short periods.
    """
    legs = read_table(spark, data_dir, "flight_legs")
    if period is None:
        return current_versions(legs, "leg_id", "loaded_at")
    inside = legs.where(period).select("leg_id").distinct()
    return current_versions(legs.join(inside, "leg_id", "left_semi"), "leg_id", "loaded_at").where(period)


def operated_legs(spark: SparkSession, data_dir: str, period: Column | None = None) -> DataFrame:
    """Current legs that flew (cancelled = 0), of a ``period`` if given."""
    return current_legs(spark, data_dir, period).where(F.col("cancelled") == 0)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def leg_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg at its most recently loaded version, all columns unchanged."""
    return current_legs(spark, data_dir)


def leg_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated deliveries removed; restated versions stay as separate rows."""
    return distinct_versions(read_table(spark, data_dir, "flight_legs"), ["leg_id", "loaded_at"])


def segment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of traffic segments removed: one row per segment_id."""
    return distinct_versions(read_table(spark, data_dir, "segment_traffic"), ["segment_id"])


def carrier_on_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, cancelled and operated legs and the on-time share per carrier and month."""
    legs = current_legs(spark, data_dir)
    operated = F.col("cancelled") == 0
    agg = legs.groupBy("op_unique_carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("scheduled"),
        _count_if(F.col("cancelled") == 1).alias("cancelled"),
        _count_if(operated).alias("operated"),
        _count_if(operated & (F.col("arr_delay") < 15)).alias("on_time"),
        _count_if(operated & F.col("arr_delay").isNotNull()).alias("_rated"),
    )
    return agg.select(
        "op_unique_carrier", "year", "month", "scheduled", "cancelled", "operated", "on_time",
        F.try_divide(F.col("on_time").cast("double"), F.col("_rated")).alias("on_time_rate"),
        F.try_divide(F.col("cancelled").cast("double"), F.col("scheduled")).alias("cancel_rate"),
    )


def airport_cancellations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per origin airport and month, with the weather-caused part."""
    legs = current_legs(spark, data_dir)
    cancelled = F.col("cancelled") == 1
    agg = legs.groupBy("origin_airport_id", "origin", "year", "month").agg(
        F.count(F.lit(1)).alias("legs"),
        _count_if(cancelled).alias("cancelled"),
        _count_if(cancelled & (F.col("cancellation_code") == "B")).alias("weather_cancelled"),
    )
    return agg.withColumn("cancel_rate", F.col("cancelled") / F.col("legs"))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays of operated legs per carrier and year in fixed minute bands, with shares."""
    d = F.col("arr_delay")
    band = (
        F.when(d < 0, "early").when(d < 15, "0-14").when(d < 60, "15-59").when(d < 180, "60-179").otherwise("180+")
    )
    legs = operated_legs(spark, data_dir).where(d.isNotNull()).select("op_unique_carrier", "year", band.alias("band"))
    counts = legs.groupBy("op_unique_carrier", "year", "band").agg(F.count(F.lit(1)).alias("legs"))
    total = F.sum("legs").over(Window.partitionBy("op_unique_carrier", "year"))
    return counts.withColumn("share", F.col("legs") / total)


def clock_vs_reported_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much the clock-derived departure delay differs from the reported one."""
    legs = operated_legs(spark, data_dir).select(
        "op_unique_carrier", "year", "dep_delay", clock_delay("dep_time", "crs_dep_time").alias("clock")
    ).where(F.col("clock").isNotNull() & F.col("dep_delay").isNotNull())
    return legs.groupBy("op_unique_carrier", "year").agg(
        F.count(F.lit(1)).alias("legs"),
        _count_if(F.col("clock") != F.col("dep_delay")).alias("differing"),
        F.avg(F.abs(F.col("clock") - F.col("dep_delay"))).alias("mean_abs_difference"),
    )


def daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """National daily series of scheduled, cancelled, operated and delayed legs."""
    legs = current_legs(spark, data_dir)
    operated = F.col("cancelled") == 0
    return legs.groupBy("fl_date").agg(
        F.count(F.lit(1)).alias("scheduled"),
        _count_if(F.col("cancelled") == 1).alias("cancelled"),
        _count_if(operated).alias("operated"),
        _count_if(operated & (F.col("arr_delay") >= 15)).alias("delayed"),
    )


def _aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return operated_legs(spark, data_dir).where(F.col("tail_num").isNotNull())


def _aircraft_day() -> Window:
    """An aircraft's legs of one day in scheduled order, ties broken by leg_id."""
    return Window.partitionBy("tail_num", "fl_date").orderBy("crs_dep_time", "leg_id")


def tail_daily_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's day: legs flown, first origin, last destination and whether it came home."""
    legs = _aircraft_days(spark, data_dir).select(
        "tail_num", "fl_date", "leg_id", "origin", "dest", "crs_dep_time"
    )
    order = F.struct("crs_dep_time", "leg_id")
    day = legs.groupBy("tail_num", "fl_date").agg(
        F.count(F.lit(1)).cast("int").alias("legs"),
        F.min_by("origin", order).alias("first_origin"),
        F.max_by("dest", order).alias("last_dest"),
        F.min_by("crs_dep_time", order).alias("first_crs_dep_time"),
    )
    return day.withColumn("returns_home", F.col("last_dest") == F.col("first_origin"))


def _consecutive_pairs(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Consecutive (previous, next) legs of an aircraft's day; previous values as ``prev_<col>``."""
    legs = _aircraft_days(spark, data_dir).select(
        "tail_num", "fl_date", "leg_id", "crs_dep_time", *[c for c in cols if c not in ("leg_id", "crs_dep_time")]
    )
    prev = {f"prev_{c}": F.lag(c).over(_aircraft_day()) for c in cols}
    return legs.withColumns(prev).where(F.col("prev_leg_id").isNotNull())


def tail_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that depart from somewhere other than where the aircraft's previous leg that day arrived."""
    pairs = _consecutive_pairs(spark, data_dir, ["leg_id", "dest", "origin"])
    return pairs.where(F.col("origin") != F.col("prev_dest")).select(
        "tail_num",
        "fl_date",
        F.col("prev_leg_id"),
        F.col("leg_id").alias("next_leg_id"),
        F.col("prev_dest").alias("arrived_at"),
        F.col("origin").alias("departs_from"),
    )


def delay_propagation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a late arrival is followed by a late departure of the same aircraft the same day."""
    pairs = _consecutive_pairs(spark, data_dir, ["leg_id", "arr_delay", "op_unique_carrier", "dep_delay", "year", "month"])
    late_in = F.col("prev_arr_delay") >= 15
    agg = pairs.groupBy("op_unique_carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("pairs"),
        _count_if(late_in).alias("late_in"),
        _count_if(late_in & (F.col("dep_delay") >= 15)).alias("propagated"),
    )
    return agg.withColumn("propagation_rate", F.try_divide(F.col("propagated").cast("double"), F.col("late_in")))


def turn_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled ground time between an aircraft's consecutive legs at the same airport."""
    legs = _aircraft_days(spark, data_dir).where(
        is_valid_clock("crs_dep_time") & is_valid_clock("crs_arr_time")
    ).select("tail_num", "fl_date", "leg_id", "crs_dep_time", "crs_arr_time", "origin", "dest",
             "op_unique_carrier", "year", "month")
    paired = legs.withColumns(
        {"prev_dest": F.lag("dest").over(_aircraft_day()), "prev_arr": F.lag("crs_arr_time").over(_aircraft_day()),
         "prev_leg": F.lag("leg_id").over(_aircraft_day())}
    ).where(F.col("prev_leg").isNotNull() & (F.col("origin") == F.col("prev_dest")))
    turns = paired.select(
        "op_unique_carrier", "year", "month", minutes_between_clocks("prev_arr", "crs_dep_time").alias("turn")
    )
    return turns.groupBy("op_unique_carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("turn").alias("mean_turn"),
        F.min("turn").cast("int").alias("min_turn"),
        F.max("turn").cast("int").alias("max_turn"),
    )


def aircraft_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, days flown and scheduled block minutes per aircraft and month, with its main carrier."""
    legs = _aircraft_days(spark, data_dir).where(
        is_valid_clock("crs_dep_time") & is_valid_clock("crs_arr_time")
    ).select(
        "tail_num", "year", "month", "fl_date", "op_unique_carrier",
        minutes_between_clocks("crs_dep_time", "crs_arr_time").alias("block"),
    )
    per_carrier = legs.groupBy("tail_num", "year", "month", "op_unique_carrier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("block").alias("block"),
        F.collect_set("fl_date").alias("days"),
    )
    return per_carrier.groupBy("tail_num", "year", "month").agg(
        F.min_by("op_unique_carrier", F.struct(-F.col("n"), F.col("op_unique_carrier"))).alias("carrier"),
        F.sum("n").alias("legs"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days_flown"),
        F.sum("block").cast("bigint").alias("block_minutes"),
    )


def hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of each carrier's departures over its airports per year, and its top station."""
    counts = operated_legs(spark, data_dir).groupBy("op_unique_carrier", "year", "origin").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = counts.groupBy("op_unique_carrier", "year").agg(
        F.sum("n").alias("departures"),
        F.sum(F.pow("n", F.lit(2))).alias("_sq"),
        F.min_by("origin", F.struct(-F.col("n"), F.col("origin"))).alias("top_airport"),
        F.max("n").alias("_top"),
    )
    return agg.select(
        "op_unique_carrier", "year", "departures",
        (F.col("_sq") / F.pow("departures", F.lit(2))).alias("hhi"),
        "top_airport",
        (F.col("_top") / F.col("departures")).alias("top_share"),
    )


def airport_april_2020_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated departures per airport in April 2020 against April 2019."""
    legs = operated_legs(spark, data_dir, (F.col("month") == 4) & F.col("year").isin(2019, 2020))
    counts = legs.groupBy("origin_airport_id").agg(
        _count_if(F.col("year") == 2019).alias("departures_2019"),
        _count_if(F.col("year") == 2020).alias("departures_2020"),
    )
    airports = read_table(spark, data_dir, "airports").select(
        F.col("airport_id").alias("origin_airport_id"), F.col("state_abr")
    )
    joined = counts.join(airports, "origin_airport_id", "left")
    return joined.select(
        "origin_airport_id", "state_abr", "departures_2019", "departures_2020",
        F.try_divide(F.col("departures_2020").cast("double"), F.col("departures_2019")).alias("ratio"),
    )


def route_delay_ranking(spark: SparkSession, data_dir: str, top: int = 10, min_legs: int = 30) -> DataFrame:
    """The worst airport pairs by mean arrival delay each year, among routes with enough legs."""
    legs = operated_legs(spark, data_dir).where(F.col("arr_delay").isNotNull())
    routes = legs.groupBy("year", "origin", "dest").agg(
        F.count(F.lit(1)).alias("legs"), F.avg("arr_delay").alias("mean_arr_delay")
    ).where(F.col("legs") >= min_legs)
    ranked = routes.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("mean_arr_delay").desc())))
    return ranked.where(F.col("rank") <= top)


def busiest_airports_monthly(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The airports with the most operated departures each month, ties kept."""
    counts = operated_legs(spark, data_dir).groupBy("year", "month", "origin_airport_id", "origin").agg(
        F.count(F.lit(1)).alias("departures")
    )
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("year", "month").orderBy(F.col("departures").desc()))
    )
    return ranked.where(F.col("rank") <= top)


def carrier_recovery_vs_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated legs per carrier and month of 2020-2022 as a share of the same month of 2019."""
    legs = current_legs(spark, data_dir).where(F.col("year").isin(2019, 2020, 2021, 2022))
    monthly = legs.groupBy("op_unique_carrier", "year", "month").agg(
        _count_if(F.col("cancelled") == 0).alias("flights")
    )
    base = monthly.where(F.col("year") == 2019).select(
        "op_unique_carrier", "month", F.col("flights").alias("flights_2019")
    )
    later = monthly.where(F.col("year").isin(2020, 2021, 2022))
    joined = later.join(base, ["op_unique_carrier", "month"], "left").fillna(0, ["flights_2019"])
    return joined.select(
        "op_unique_carrier", "year", "month", "flights", "flights_2019",
        F.try_divide(F.col("flights").cast("double"), F.col("flights_2019")).alias("recovery"),
    )


def delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reported delay minutes by cause per carrier and year."""
    legs = operated_legs(spark, data_dir)
    short = {c: c.replace("_delay", "") for c in CAUSES}
    agg = legs.groupBy("op_unique_carrier", "year").agg(
        F.count("carrier_delay").alias("delayed_legs"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{short[c]}_minutes") for c in CAUSES],
    )
    total = sum((F.col(f"{short[c]}_minutes") for c in CAUSES[1:]), F.col(f"{short[CAUSES[0]]}_minutes"))
    agg = agg.withColumn("total_minutes", total)
    shares = {f"{short[c]}_share": F.try_divide(F.col(f"{short[c]}_minutes"), F.col("total_minutes")) for c in CAUSES}
    return agg.withColumns(shares)


def delay_regression_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of arrival delay on departure delay per carrier and year."""
    legs = operated_legs(spark, data_dir).where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    y, x = F.col("arr_delay"), F.col("dep_delay")
    agg = legs.groupBy("op_unique_carrier", "year").agg(
        F.count(F.lit(1)).alias("legs"),
        F.var_samp(x).alias("_var"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.pow(F.corr(x, y), 2).alias("r2"),
    )
    return agg.where((F.col("legs") >= 3) & (F.col("_var") > 0)).drop("_var")


def approx_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier and month.

    One mergeable quantile summary per group (relative rank error about 1/accuracy), built with
    map-side partial aggregation; reported values are delays that occur in the group.
    """
    legs = operated_legs(spark, data_dir).where(F.col("arr_delay").isNotNull())
    agg = legs.groupBy("op_unique_carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("legs"),
        F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "op_unique_carrier", "year", "month", "legs",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_tails(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft per carrier and month (HyperLogLog++, every record counts)."""
    legs = read_table(spark, data_dir, "flight_legs").where(F.col("tail_num").isNotNull())
    return legs.groupBy("op_unique_carrier", "year", "month").agg(
        F.approx_count_distinct("tail_num", rsd).cast("double").alias("tails")
    )


def heavy_hitter_routes(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Airport pairs carrying at least ``share`` of a year's operated legs.

    Route counts come from one partially aggregated pass (exact, so no route is missed or
    misreported); the yearly totals are the sums of those counts.
    """
    counts = operated_legs(spark, data_dir).groupBy("year", "origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("year"))
    return counts.withColumn("_total", total).where(F.col("n") >= F.lit(share) * F.col("_total")).select(
        "year", "origin", "dest", F.col("n").cast("double").alias("flights")
    )


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_days: int = 45) -> DataFrame:
    """Per flight month: rows delivered late, legs restated, and the longest delivery lag."""
    legs = read_table(spark, data_dir, "flight_legs").select(
        "leg_id", "year", "month", "fl_date", "loaded_at", utc_date("loaded_at").alias("_load_day")
    )
    month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
    per_month = legs.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.datediff("_load_day", month_end) > late_after_days).alias("late_rows"),
        F.max(F.datediff("_load_day", "fl_date")).cast("int").alias("max_lag_days"),
    )
    versions = legs.groupBy("year", "month", "leg_id").agg(F.countDistinct("loaded_at").alias("v"))
    restated = versions.where(F.col("v") >= 2).groupBy("year", "month").agg(F.count(F.lit(1)).alias("restated_legs"))
    out = per_month.join(restated, ["year", "month"], "left").fillna(0, ["restated_legs"])
    return out.select("year", "month", "total_rows", "late_rows", "restated_legs", "max_lag_days")


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly data-quality counts of the delivered on-time records, repeats included."""
    legs = read_table(spark, data_dir, "flight_legs")
    invalid = F.lit(False)
    missing = F.lit(False)
    for c in CLOCK_COLUMNS:
        invalid = invalid | (F.col(c).isNotNull() & ~is_valid_clock(c))
        missing = missing | F.col(c).isNull()
    ok0 = (F.col("cancelled") == 0) & F.col("arr_delay").isNotNull()
    any_null = F.lit(False)
    any_set = F.lit(False)
    all_set = F.lit(True)
    for c in CAUSES:
        any_null = any_null | F.col(c).isNull()
        any_set = any_set | F.col(c).isNotNull()
        all_set = all_set & F.col(c).isNotNull()
    cause_sum = sum((F.col(c) for c in CAUSES[1:]), F.col(CAUSES[0]))
    mismatch = ok0 & (
        ((F.col("arr_delay") >= 15) & any_null)
        | ((F.col("arr_delay") < 15) & any_set)
        | (all_set & (cause_sum != F.col("arr_delay")))
    )
    agg = legs.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(invalid).alias("invalid_clock_rows"),
        _count_if((F.col("cancelled") == 0) & missing).alias("missing_time_rows"),
        _count_if(F.col("cancelled").isNull()).alias("null_cancelled_rows"),
        F.countDistinct("leg_id", "loaded_at").alias("_distinct"),
        _count_if(mismatch).alias("cause_mismatch_rows"),
    )
    return agg.select(
        "year", "month", "rows", "invalid_clock_rows", "missing_time_rows", "null_cancelled_rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "cause_mismatch_rows",
    )


def segment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly data-quality counts of the traffic segments, repeats included."""
    seg = read_table(spark, data_dir, "segment_traffic")
    seats, pax = F.col("seats"), F.col("passengers")
    agg = seg.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(seats == 0).alias("zero_seat_rows"),
        _count_if((seats == 0) & (pax > 0)).alias("zero_seat_passenger_rows"),
        _count_if((seats > 0) & (pax > seats)).alias("over_capacity_rows"),
        _count_if(~F.coalesce(F.col("data_source").isin("DU", "DF", "IU", "IF"), F.lit(False))).alias("bad_source_rows"),
        F.countDistinct("segment_id").alias("_distinct"),
    )
    return agg.select(
        "year", "month", "rows", "zero_seat_rows", "zero_seat_passenger_rows", "over_capacity_rows",
        "bad_source_rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
    )


SAMPLE_COLUMNS = ["leg_id", "op_unique_carrier", "year", "month", "fl_date", "origin", "dest", "arr_delay", "cancelled"]


def stratified_leg_sample(spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible one-percent sample of current legs, exact per carrier and month stratum."""
    legs = current_legs(spark, data_dir).select(*SAMPLE_COLUMNS)
    return stratified_sample(legs, ["op_unique_carrier", "year", "month"], "leg_id", fraction, seed)
