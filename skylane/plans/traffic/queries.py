"""Traffic analyses over segment reports taken once per segment_id.

Segment tables are modest next to the on-time records, but every job is still a partially
aggregated group-by; comparisons with 2019 or the previous year are joins of already aggregated
monthly rows, never of raw segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions import great_circle_miles
from skylane.functions.names import DOMESTIC_SOURCES, INTERNATIONAL_SOURCES
from skylane.operators.versions import distinct_versions
from skylane.plans.legs.queries import operated_legs
from skylane.sources.tables import read_table


def segments_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment reports with redeliveries removed: one row per segment_id."""
    return distinct_versions(read_table(spark, data_dir, "segment_traffic"), ["segment_id"])


def domestic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct segments whose data source is exactly DU or DF."""
    return segments_once(spark, data_dir).where(F.col("data_source").isin(*DOMESTIC_SOURCES))


def load_factor_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat-weighted load factor per carrier and month of domestic scheduled passenger service."""
    seg = domestic_segments(spark, data_dir).where(F.col("class") == "F")
    agg = seg.groupBy("unique_carrier", "year", "month").agg(
        F.sum("passengers").alias("passengers"),
        F.sum("seats").alias("seats"),
        F.avg(F.when(F.col("seats") > 0, F.col("passengers") / F.col("seats"))).alias("mean_of_ratios"),
    )
    return agg.select(
        "unique_carrier", "year", "month", "passengers", "seats",
        F.try_divide("passengers", "seats").alias("load_factor"), "mean_of_ratios",
    )


def _route_months(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = domestic_segments(spark, data_dir).where(
        F.col("origin_state_abr").isNotNull() & F.col("dest_state_abr").isNotNull()
    )
    return seg.groupBy("origin_state_abr", "dest_state_abr", "year", "month").agg(
        F.sum("passengers").alias("passengers")
    )


def route_recovery_vs_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic passengers per state-to-state route and month of 2020-2022 against the same 2019 month."""
    monthly = _route_months(spark, data_dir)
    base = monthly.where(F.col("year") == 2019).select(
        "origin_state_abr", "dest_state_abr", "month", F.col("passengers").alias("passengers_2019")
    )
    later = monthly.where(F.col("year").isin(2020, 2021, 2022))
    out = later.join(base, ["origin_state_abr", "dest_state_abr", "month"], "left")
    return out.select(
        "origin_state_abr", "dest_state_abr", "year", "month", "passengers", "passengers_2019",
        F.try_divide("passengers", "passengers_2019").alias("recovery"),
    )


def top_routes_monthly(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The busiest airport-to-airport routes by passengers each month, ties kept."""
    monthly = segments_once(spark, data_dir).groupBy("year", "month", "origin", "dest").agg(
        F.sum("passengers").alias("passengers")
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("passengers").desc_nulls_last())
    return monthly.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def carrier_market_share_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of domestic passengers departing each state per month."""
    seg = domestic_segments(spark, data_dir).where(F.col("origin_state_abr").isNotNull())
    per_carrier = seg.groupBy("origin_state_abr", "year", "month", "unique_carrier").agg(
        F.sum("passengers").alias("passengers")
    )
    state_total = F.sum("passengers").over(Window.partitionBy("origin_state_abr", "year", "month"))
    out = per_carrier.withColumn("state_passengers", state_total)
    return out.withColumn("share", F.try_divide("passengers", "state_passengers"))


def passenger_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each carrier's monthly domestic passengers."""
    monthly = domestic_segments(spark, data_dir).groupBy("unique_carrier", "year", "month").agg(
        F.sum("passengers").alias("passengers")
    )
    prev = monthly.select(
        "unique_carrier", (F.col("year") + 1).alias("year"), "month", F.col("passengers").alias("prev_year_passengers")
    )
    out = monthly.join(prev, ["unique_carrier", "year", "month"], "left")
    return out.select(
        "unique_carrier", "year", "month", "passengers", "prev_year_passengers",
        (F.try_divide("passengers", "prev_year_passengers") - 1).alias("change"),
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic passenger and seat totals per year and carrier, with yearly subtotals and a grand total."""
    seg = domestic_segments(spark, data_dir)
    rolled = seg.rollup("year", "unique_carrier").agg(
        F.sum("passengers").alias("passengers"), F.sum("seats").alias("seats"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "carrier").when(F.col("_g") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "unique_carrier", "passengers", "seats")


def state_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic departing passengers per origin state and year, one column per calendar month."""
    seg = domestic_segments(spark, data_dir).where(F.col("origin_state_abr").isNotNull())
    pivoted = seg.groupBy("origin_state_abr", "year").pivot("month", list(range(1, 13))).agg(F.sum("passengers"))
    return pivoted.select("origin_state_abr", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def international_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly domestic and international passengers and the international share."""
    seg = segments_once(spark, data_dir).where(F.col("data_source").isin(*DOMESTIC_SOURCES, *INTERNATIONAL_SOURCES))
    dom = F.col("data_source").isin(*DOMESTIC_SOURCES)
    agg = seg.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(dom, F.col("passengers"))), F.lit(0.0)).alias("domestic_passengers"),
        F.coalesce(F.sum(F.when(~dom, F.col("passengers"))), F.lit(0.0)).alias("international_passengers"),
    )
    both = F.col("domestic_passengers") + F.col("international_passengers")
    return agg.withColumn("international_share", F.try_divide("international_passengers", both))


def freight_mail_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly freight and mail per carrier, split into freighter and belly cargo."""
    agg = segments_once(spark, data_dir).groupBy("unique_carrier", "year", "month").agg(
        F.sum("freight").alias("freight"),
        F.sum("mail").alias("mail"),
        F.coalesce(F.sum(F.when(F.col("class") == "G", F.col("freight"))), F.lit(0.0)).alias("freighter_freight"),
    )
    return agg.withColumn("belly_freight", F.col("freight") - F.col("freighter_freight"))


def route_traffic_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Route-months of 2020 to mid-2022 far outside the route's own 2018-2019 monthly range.

    Each route's months are laid out on a calendar (a per-route generated sequence, so months
    without segments count as 0) and compared with the mean and sample deviation of its 24
    baseline months.
    """
    monthly = _route_months(spark, data_dir)
    routes = monthly.select("origin_state_abr", "dest_state_abr").distinct()
    calendar = routes.select(
        "origin_state_abr", "dest_state_abr",
        F.explode(F.sequence(F.lit("2018-01-01").cast("date"), F.lit("2022-06-01").cast("date"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    ).select("origin_state_abr", "dest_state_abr", F.year("_m").alias("year"), F.month("_m").alias("month"))
    grid = calendar.join(monthly, ["origin_state_abr", "dest_state_abr", "year", "month"], "left").withColumn(
        "passengers", F.coalesce("passengers", F.lit(0.0))
    )
    route = Window.partitionBy("origin_state_abr", "dest_state_abr")
    base = F.when(F.col("year") <= 2019, F.col("passengers"))
    scored = grid.withColumns(
        {"baseline_mean": F.avg(base).over(route), "baseline_sd": F.stddev_samp(base).over(route)}
    ).where((F.col("year") >= 2020) & (F.col("baseline_sd") > 0))
    scored = scored.withColumn("z", (F.col("passengers") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return scored.where(F.abs("z") >= threshold).select(
        "origin_state_abr", "dest_state_abr", "year", "month", "passengers", "baseline_mean", "baseline_sd", "z"
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments whose reported distance disagrees with the great-circle distance of their airports."""
    seg = segments_once(spark, data_dir).select("segment_id", "origin", "dest", "distance",
                                                 "origin_airport_id", "dest_airport_id")
    airports = read_table(spark, data_dir, "airports").select("airport_id", "latitude", "longitude")
    o = airports.select(F.col("airport_id").alias("origin_airport_id"), F.col("latitude").alias("_lat1"),
                     F.col("longitude").alias("_lon1"))
    d = airports.select(F.col("airport_id").alias("dest_airport_id"), F.col("latitude").alias("_lat2"),
                     F.col("longitude").alias("_lon2"))
    located = seg.join(o, "origin_airport_id").join(d, "dest_airport_id")
    gc = great_circle_miles(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    out = located.withColumn("great_circle_miles", gc)
    return out.where(F.abs(F.col("distance") - F.col("great_circle_miles")) > 0.25 * F.col("great_circle_miles") + 50).select(
        "segment_id", "origin", "dest", "distance", "great_circle_miles"
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct directed airport pairs per carrier and year (HyperLogLog++)."""
    seg = read_table(spark, data_dir, "segment_traffic")
    return seg.groupBy("unique_carrier", "year").agg(
        F.approx_count_distinct(F.struct("origin_airport_id", "dest_airport_id"), rsd).cast("double").alias("routes")
    )


def legs_vs_segments_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated legs against reported departures per carrier, airport pair and month, where they differ."""
    keys = ["carrier", "origin_airport_id", "dest_airport_id", "year", "month"]
    flights = operated_legs(spark, data_dir).groupBy(
        F.col("op_unique_carrier").alias("carrier"), "origin_airport_id", "dest_airport_id", "year", "month"
    ).agg(F.count(F.lit(1)).alias("flights"))
    departures = domestic_segments(spark, data_dir).where(F.col("class") == "F").groupBy(
        F.col("unique_carrier").alias("carrier"), "origin_airport_id", "dest_airport_id", "year", "month"
    ).agg(F.sum("departures_performed").alias("departures"))
    both = flights.join(departures, keys, "full_outer").select(
        *keys,
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("departures", F.lit(0.0)).alias("departures"),
    )
    return both.withColumn("difference", F.col("flights") - F.col("departures")).where(F.col("difference") != 0)

