"""Spark ML models: delay and cancellation classifiers, a passenger forecast and route clustering.

Features come only from what is known before departure (schedule, airports, calendar, distance)
plus, for cancellations, the origin state's latest feed reading. Fitting is distributed by Spark
ML; fitted models are saved so that scoring can reuse them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions import clock_minutes
from skylane.plans.epidemic.queries import flight_epidemic_asof
from skylane.plans.legs.queries import current_legs, operated_legs
from skylane.plans.traffic.queries import domestic_segments
from skylane.session import cut_lineage, scratch_path

EPIDEMIC_YEARS = (2020, 2021, 2022)
#: Of the passenger forecast: how far a new month moves the level and the trend, and what stays of the trend a month later.
LEVEL_GAIN, TREND_GAIN, FADING = 0.5, 0.1, 0.8
CATEGORICAL = ["op_unique_carrier", "origin", "dest", "origin_state_abr", "dest_state_abr"]


def schedule_features(legs: DataFrame) -> DataFrame:
    """Columns known before departure: carrier, airports, calendar, scheduled hours and distance."""
    return legs.withColumns(
        {
            "dep_hour": F.coalesce(F.floor(clock_minutes("crs_dep_time") / 60), F.lit(-1)).cast("double"),
            "arr_hour": F.coalesce(F.floor(clock_minutes("crs_arr_time") / 60), F.lit(-1)).cast("double"),
            "weekday": F.dayofweek("fl_date").cast("double"),
            "month_d": F.col("month").cast("double"),
            "log_distance": F.log1p(F.coalesce("distance", F.lit(0.0))),
        }
    )


def _classifier(numeric: list[str]) -> Pipeline:
    """Logistic regression on indexed categories; one pass over the examples indexes all of them."""
    named = [*CATEGORICAL, "dep_hour", "arr_hour", "weekday", "month_d"]
    indexed, encoded = [f"{c}_ix" for c in named], [f"{c}_oh" for c in named]
    indexer = StringIndexer(inputCols=named, outputCols=indexed, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def _examples(features: DataFrame, numeric: list[str], *others: str) -> DataFrame:
    """The columns that fitting and scoring read, written once so that each pass rereads only them."""
    named = [*CATEGORICAL, "dep_hour", "arr_hour", "weekday", "month_d"]
    return cut_lineage(features.select("leg_id", "label", *named, *numeric, *others))


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability").getItem(1)


def arrival_delay_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Chance that each 2022 flight arrives 15 or more minutes late, from a model fitted on 2018-2021."""
    legs = operated_legs(spark, data_dir).where(F.col("arr_delay").isNotNull())
    examples = schedule_features(legs).withColumn("label", (F.col("arr_delay") >= 15).cast("double"))
    examples = _examples(examples, ["log_distance"], "year")
    train = examples.where(F.col("year").between(2018, 2021))
    model = _classifier(["log_distance"]).fit(train)
    path = model_path or scratch_path(spark, "arrival-delay-model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(examples.where(F.col("year") == 2022))
    return scored.select("leg_id", _probability(scored).alias("probability"))


def cancellation_classifier(
    spark: SparkSession, data_dir: str, split_day: str = "2021-07-01", model_path: str | None = None
) -> DataFrame:
    """Chance that a scheduled flight from 2020 on is cancelled, from schedule fields and local case density.

    Fitted on flights before ``split_day`` and scored on the later ones; the label is cancelled = 1
    and the epidemic feature is the origin state's latest feed reading on or before the flight day.
    """
    legs = current_legs(spark, data_dir).where(F.col("cancelled").isin(0, 1) & F.col("year").isin(*EPIDEMIC_YEARS))
    feed = flight_epidemic_asof_all(spark, data_dir)
    examples = schedule_features(legs.join(feed, "leg_id", "left")).withColumns(
        {"label": F.col("cancelled").cast("double"), "density": F.coalesce("case_density", F.lit(0.0))}
    )
    examples = _examples(examples, ["log_distance", "density"], "fl_date")
    day = F.lit(split_day).cast("date")
    model = _classifier(["log_distance", "density"]).fit(examples.where(F.col("fl_date") < day))
    path = model_path or scratch_path(spark, "cancellation-model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(examples.where(F.col("fl_date") >= day))
    return scored.select("leg_id", "fl_date", "op_unique_carrier", _probability(scored).alias("probability"))


def flight_epidemic_asof_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-state case density as of each flight day since 2020, for every scheduled flight."""
    return flight_epidemic_asof(spark, data_dir, operated_only=False, years=EPIDEMIC_YEARS).select("leg_id", "case_density")


def passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly domestic passengers for January-June 2022 of every carrier with segments in 2021."""
    segments = domestic_segments(spark, data_dir).where(F.col("year").between(2018, 2021))
    return forecast_passengers(segments.groupBy("unique_carrier", "year", "month").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("double").alias("passengers")
    ))


def forecast_passengers(monthly: DataFrame) -> DataFrame:
    """Six months of 2022 for each carrier, from its (year, month, passengers) of 2018-2021.

    A month's season is the median, over the years, of its share in the year's monthly mean, so one
    year of collapse does not bend it. The level and its fading trend follow from smoothing all
    months, freed from their season, in order of time. A month without history has the plain level
    of the latest months.
    """
    carrier = "unique_carrier"
    yearly = F.avg("passengers").over(Window.partitionBy(carrier, "year"))
    shares = monthly.withColumn("share", F.try_divide("passengers", yearly))
    season = F.coalesce(F.median("share").over(Window.partitionBy(carrier, "month")), F.lit(1.0))
    # Months in which a carrier hardly flies say little about its level.
    level = F.struct("year", "month", (F.col("passengers") / F.greatest("season", F.lit(0.1))).alias("level"))
    history = shares.withColumn("season", season).groupBy(carrier).agg(
        F.max("year").alias("last_year"),
        F.transform(F.sort_array(F.collect_list(level)), lambda m: m["level"]).alias("levels"),
        F.map_from_entries(F.collect_set(F.struct("month", "season"))).alias("seasons"),
    )

    def smoothed(now: F.Column, new: F.Column) -> F.Column:
        ahead = now["level"] + FADING * now["trend"]
        level = ahead + LEVEL_GAIN * (new - ahead)
        trend = FADING * now["trend"] + TREND_GAIN * (level - ahead)
        return F.struct(level.alias("level"), trend.alias("trend"))

    start = F.struct(F.col("levels")[0].alias("level"), F.lit(0.0).alias("trend"))
    months = history.where(F.col("last_year") == 2021).select(
        carrier, "seasons", F.aggregate("levels", start, smoothed).alias("now"),
        F.explode(F.sequence(F.lit(1), F.lit(6))).alias("month"),
    )
    steps = FADING * (1 - F.pow(F.lit(FADING), F.col("month"))) / (1 - FADING)
    level = F.greatest(F.lit(0.0), F.col("now.level") + F.col("now.trend") * steps)
    forecast = level * F.coalesce(F.try_element_at("seasons", F.col("month")), F.lit(1.0))
    return months.select(carrier, F.lit(2022).alias("year"), "month", forecast.alias("forecast_passengers"))


def route_traffic_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Group state-to-state routes by the shape of their monthly passenger curve, 2019 to June 2022.

    Each route's 42 monthly totals are divided by their mean (missing months count 0), so the
    clustering compares shapes of collapse and recovery rather than route size, and routes that
    only began later take part. The last two columns compare a month with the 2019 mean and are
    null for routes without passengers in 2019.
    """
    slot = (F.col("year") - 2019) * 12 + F.col("month") - 1
    seg = domestic_segments(spark, data_dir).where(
        slot.between(0, 41) & F.col("origin_state_abr").isNotNull() & F.col("dest_state_abr").isNotNull()
    )
    route = ["origin_state_abr", "dest_state_abr"]
    curves = seg.groupBy(*route).agg(
        *[F.coalesce(F.sum(F.when(slot == i, F.col("passengers"))), F.lit(0.0)).alias(f"p{i}") for i in range(42)]
    )
    months = [F.col(f"p{i}") for i in range(42)]
    mean, base = sum(months, F.lit(0.0)) / 42, sum(months[:12], F.lit(0.0)) / 12
    shaped = curves.where(mean > 0).select(
        *route, F.array(*[m / mean for m in months]).alias("_curve"),
        F.try_divide("p15", base).alias("april_2020_vs_2019"), F.try_divide("p35", base).alias("december_2021_vs_2019"),
    )
    shaped = cut_lineage(shaped.withColumn("features", array_to_vector("_curve")).drop("_curve"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(shaped)
    return model.transform(shaped).select(*route, "cluster", "april_2020_vs_2019", "december_2021_vs_2019")
