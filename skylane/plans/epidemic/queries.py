"""Feed coverage, smoothing and month-end totals, and the feed joined to flights and traffic.

Feed rows count only with a valid yyyy-MM-dd date, exact repeated rows once. Time-series windows
partition by state and range over calendar days, so a task holds at most one state's days. The
as-of match of flights to feed readings never windows over flights: each state's feed is laid out
on a calendar of days (small: states x days), forward-filled, and equi-joined to the legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions import strict_date
from skylane.plans.legs.queries import current_legs
from skylane.plans.traffic.queries import domestic_segments
from skylane.sources.tables import read_table


def feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows with a valid date, as (state, day) plus the measures the analyses read."""
    feed = read_table(spark, data_dir, "state_daily").distinct()
    return feed.select(
        "state",
        strict_date("date").alias("day"),
        F.col("actuals.cases").alias("cases"),
        F.col("actuals.deaths").alias("deaths"),
        F.col("actuals.newCases").alias("new_cases"),
        F.col("metrics.caseDensity").alias("case_density"),
        F.col("metrics.vaccinationsCompletedRatio").alias("completed_ratio"),
    ).where(F.col("day").isNotNull())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: first and last feed day, days present and missing, and the longest gap."""
    days = feed_days(spark, data_dir).select("state", "day").distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("state").orderBy("day"))) - 1
    with_gap = days.withColumn("_gap", gap)
    agg = with_gap.groupBy("state").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("int")
    return agg.select("state", "first_day", "last_day", "days_present", missing.alias("days_missing"), "longest_gap_days")


def feed_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed days whose reported new cases disagree with the day-over-day change in cumulative cases."""
    rows = feed_days(spark, data_dir).select("state", "day", "cases", "new_cases")
    prev = rows.select(
        "state", F.date_add("day", 1).alias("day"), F.col("cases").alias("_prev_cases")
    )
    pairs = rows.join(prev, ["state", "day"])
    change = (F.col("cases").cast("bigint") - F.col("_prev_cases").cast("bigint"))
    out = pairs.withColumn("case_change", change)
    bad = F.col("case_change").isNull() | F.col("new_cases").isNull() | (F.col("case_change") != F.col("new_cases"))
    return out.where(bad).select("state", "day", "new_cases", "case_change")


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A state's day value: the sum of new cases over its distinct rows of that day."""
    return feed_days(spark, data_dir).groupBy("state", "day").agg(F.sum("new_cases").alias("new_cases"))


def epidemic_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean of reported new cases per state and day (missing days not filled)."""
    daily = daily_new_cases(spark, data_dir)
    w = Window.partitionBy("state").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "state", "day", "new_cases",
        F.count("new_cases").over(w).cast("int").alias("window_days"),
        F.avg("new_cases").over(w).alias("avg_7d"),
    )


def epidemic_peak_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day each state's seven-day mean of new cases peaked, ties to the earliest day."""
    rolled = epidemic_rolling_7day(spark, data_dir).where(F.col("avg_7d").isNotNull())
    best = rolled.groupBy("state").agg(
        F.min(F.struct((-F.col("avg_7d")).alias("neg_avg"), F.col("day").alias("day"))).alias("_best")
    )
    return best.select("state", F.col("_best.day").alias("peak_day"), (-F.col("_best.neg_avg")).alias("peak_avg_7d"))


def epidemic_month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cases and deaths per state from month-end running totals."""
    per_day = feed_days(spark, data_dir).groupBy("state", "day").agg(
        F.max("cases").cast("bigint").alias("cases"), F.max("deaths").cast("bigint").alias("deaths")
    )
    month_end = per_day.groupBy("state", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.max_by(F.struct("day", "cases", "deaths"), "day").alias("_end")
    ).select("state", "year", "month", F.col("_end.day").alias("last_day"),
             F.col("_end.cases").alias("cases_end"), F.col("_end.deaths").alias("deaths_end"))
    nxt = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    prev = month_end.select(
        "state", F.year(nxt).alias("year"), F.month(nxt).alias("month"),
        F.col("cases_end").alias("_pc"), F.col("deaths_end").alias("_pd"),
    )
    out = month_end.join(prev, ["state", "year", "month"], "left")
    return out.select(
        "state", "year", "month", "last_day", "cases_end", "deaths_end",
        (F.col("cases_end") - F.col("_pc")).alias("month_cases"),
        (F.col("deaths_end") - F.col("_pd")).alias("month_deaths"),
    )


def epidemic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state flown in 2020-2021: months with flights but no feed data."""
    legs = read_table(spark, data_dir, "flight_legs").where(F.col("year").isin(2020, 2021))
    flown = (
        legs.select(F.explode(F.array("origin_state_abr", "dest_state_abr")).alias("state"), "year", "month")
        .where(F.col("state").isNotNull())
        .distinct()
    )
    fed = feed_days(spark, data_dir).select(
        "state", F.year("day").alias("year"), F.month("day").alias("month"), F.lit(True).alias("_fed")
    ).distinct()
    both = flown.join(fed, ["state", "year", "month"], "left")
    uncovered = F.col("_fed").isNull()
    agg = both.groupBy("state").agg(
        F.count(F.lit(1)).cast("int").alias("flight_months"),
        F.count("_fed").cast("int").alias("covered_months"),
        F.min(F.when(uncovered, F.make_date("year", "month", F.lit(1)))).alias("first_missing"),
    )
    return agg.select(
        "state", "flight_months", "covered_months",
        (F.col("flight_months") - F.col("covered_months")).alias("missing_months"), "first_missing",
    )


def flight_epidemic_asof(
    spark: SparkSession, data_dir: str, operated_only: bool = True, years: tuple[int, ...] = (2020, 2021)
) -> DataFrame:
    """Each operated flight of ``years`` with its origin state's latest feed reading on or before the day.

    ``operated_only=False`` matches every scheduled current leg of those years instead.
    """
    legs = current_legs(spark, data_dir).where(F.col("year").isin(*years))
    if operated_only:
        legs = legs.where(F.col("cancelled") == 0)
    legs = legs.select("leg_id", "fl_date", "origin_state_abr")
    readings = feed_days(spark, data_dir).groupBy("state", "day").agg(
        F.max(F.struct("cases", "case_density")).alias("_r")
    )
    # Flights after a state's last feed day match that day, so the calendar can end there.
    span = readings.groupBy("state").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("state", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(readings, ["state", "day"], "left").withColumn(
        "_feed_day", F.when(F.col("_r").isNotNull(), F.col("day"))
    )
    w = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.select(
        F.col("state").alias("origin_state_abr"),
        F.col("day").alias("_day"),
        F.last("_feed_day", ignorenulls=True).over(w).alias("feed_day"),
        F.last("_r", ignorenulls=True).over(w).alias("_match"),
    )
    ends = span.select(F.col("state").alias("origin_state_abr"), "_last")
    dated = legs.join(ends, "origin_state_abr", "left").withColumn("_day", F.least("fl_date", "_last"))
    out = dated.join(filled, ["origin_state_abr", "_day"], "left")
    return out.select(
        "leg_id", "fl_date", "origin_state_abr", "feed_day",
        F.col("_match.case_density").alias("case_density"), F.col("_match.cases").alias("cases"),
    )


def _state_month_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = domestic_segments(spark, data_dir).where(F.col("origin_state_abr").isNotNull())
    return seg.groupBy(F.col("origin_state_abr").alias("state"), "year", "month").agg(
        F.sum("passengers").alias("passengers")
    )


def state_traffic_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and month of 2020-2021: domestic departing passengers against 2019 and new cases."""
    monthly = _state_month_passengers(spark, data_dir)
    base = monthly.where(F.col("year") == 2019).select("state", "month", F.col("passengers").alias("passengers_2019"))
    cases = feed_days(spark, data_dir).groupBy("state", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("new_cases").alias("new_cases")
    )
    later = monthly.where(F.col("year").isin(2020, 2021))
    out = later.join(base, ["state", "month"], "left").join(cases, ["state", "year", "month"], "left")
    return out.select(
        "state", "year", "month", "passengers", "passengers_2019",
        F.try_divide("passengers", "passengers_2019").alias("recovery"), "new_cases",
    )


def traffic_cases_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the Pearson correlation over 2020-2021 months of traffic recovery and new cases."""
    rows = state_traffic_vs_cases(spark, data_dir).where(
        F.col("recovery").isNotNull() & F.col("new_cases").isNotNull()
    ).select("state", "recovery", F.col("new_cases").cast("double").alias("cases"))
    agg = rows.groupBy("state").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.corr("recovery", "cases").alias("_r"),
        F.var_pop("recovery").alias("_vx"),
        F.var_pop("cases").alias("_vy"),
    )
    defined = (F.col("months") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("state", "months", F.when(defined, F.col("_r")).alias("correlation"))


def delay_vs_case_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin state and month of 2020-2021: mean departure delay beside mean case density."""
    legs = current_legs(spark, data_dir, F.col("year").isin(2020, 2021)).where(F.col("cancelled") == 0)
    delays = legs.groupBy(F.col("origin_state_abr").alias("state"), "year", "month").agg(
        F.count(F.lit(1)).alias("legs"), F.avg("dep_delay").alias("mean_dep_delay")
    )
    density = feed_days(spark, data_dir).groupBy("state", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.avg("case_density").alias("mean_case_density")
    )
    return delays.join(density, ["state", "year", "month"], "left")


def vaccination_vs_recovery(spark: SparkSession, data_dir: str, as_of: str = "2021-06-30") -> DataFrame:
    """Per state: vaccination-completed ratio at mid-2021 beside June 2021 passengers against June 2019."""
    feed = feed_days(spark, data_dir)
    ratio = feed.where((F.col("day") <= F.lit(as_of).cast("date")) & F.col("completed_ratio").isNotNull()).groupBy(
        "state"
    ).agg(F.max(F.struct("day", "completed_ratio")).alias("_r")).select(
        "state", F.col("_r.completed_ratio").alias("completed_ratio")
    )
    monthly = _state_month_passengers(spark, data_dir)
    june = monthly.where(F.col("month") == 6).groupBy("state").agg(
        F.sum(F.when(F.col("year") == 2019, F.col("passengers"))).alias("june_2019"),
        F.sum(F.when(F.col("year") == 2021, F.col("passengers"))).alias("june_2021"),
    )
    states = feed.select("state").union(monthly.select("state")).distinct()
    out = states.join(ratio, "state", "left").join(june, "state", "left")
    return out.select(
        "state", "completed_ratio", "june_2019", "june_2021",
        F.try_divide("june_2021", "june_2019").alias("recovery"),
    )
