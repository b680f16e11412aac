"""Episodes of disruption: cancellations at an airport that follow each other closely, kept current.

Every batch of status messages changes two stored tables, both in buckets by the day of the message, so
that it rewrites the days it brings messages of and no others:

- episodes: per airport, the stretches of cancellations with the legs they struck. A late message
  lengthens a stretch or joins two, which become one row. A stretch that passes midnight has a row for
  each day, and reading joins them.
- messages: each leg's latest message of the day, which tells whether a leg was reinstated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.functions import utc_date
from skylane.operators.runs import number_runs
from skylane.streaming.sinks import BucketedTable, newest, run_to_completion

#: Cancellations at most this many seconds apart belong together.
APART = 2 * 60 * 60
#: Buckets of new tables. Choose more where they hold many years.
BUCKETS = 64


def _follows(started: str, ended: Column, apart: int) -> Column:
    return F.unix_micros(started) - F.unix_micros(ended) <= apart * 1_000_000


def _joined(parts: DataFrame, apart: int) -> DataFrame:
    """``parts`` of one airport and day that overlap or follow closely, put together."""
    day = ["origin_airport_id", "day"]
    earlier = Window.partitionBy(*day).orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
    runs = number_runs(parts, day, ["started_at", "ended_at"], lambda before: _follows("started_at", F.max("ended_at").over(earlier), apart))
    return runs.groupBy(*day, "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.array_distinct(F.flatten(F.collect_list("legs"))).alias("legs"),
    ).select(parts.columns)


def _latest_of_day(messages: DataFrame) -> DataFrame:
    latest = messages.groupBy("day", "leg_id").agg(F.max_by(F.struct("loaded_at", "cancelled"), "loaded_at").alias("m"))
    return latest.select("day", "leg_id", "m.*")


def _tables(path: str, buckets: int = BUCKETS) -> tuple[BucketedTable, BucketedTable]:
    return BucketedTable(f"{path}/episodes", ("day",), buckets), BucketedTable(f"{path}/messages", ("day",), buckets)


def episode_merger(table: str, apart: int = APART, buckets: int = BUCKETS):
    """A function (rows, epoch) that merges status messages into the stored episodes and messages.

    The tables depend only on the set of messages merged, not on their order, on repeats or on replayed
    batches. ``apart`` must stay the same as long as the tables live.
    """
    episodes, messages = _tables(table, buckets)

    def merge(batch: DataFrame, epoch: int) -> None:
        dated = batch.withColumn("day", utc_date("loaded_at"))
        cancelled = dated.where(F.col("cancelled") == 1).groupBy("origin_airport_id", "day", "loaded_at").agg(
            F.collect_set("leg_id").alias("legs")
        )
        points = cancelled.select(
            "origin_airport_id", "day", F.col("loaded_at").alias("started_at"), F.col("loaded_at").alias("ended_at"), "legs"
        )
        episodes.merge(points, epoch, lambda rows: _joined(rows, apart))
        messages.merge(_latest_of_day(dated), epoch, _latest_of_day)

    return merge


def run_disruption_episodes(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int = 1,
    apart: int = APART, buckets: int = BUCKETS,
):
    """Keep the episodes of disruption current as status messages arrive."""
    status = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    rows = status.select("origin_airport_id", "leg_id", "loaded_at", "cancelled")
    return run_to_completion(rows.writeStream.foreachBatch(episode_merger(table, apart, buckets)), checkpoint)


def read_disruption_episodes(spark: SparkSession, table: str, apart: int = APART) -> DataFrame:
    """One row per episode: its airport, first and last cancellation, and the legs cancelled and reinstated.

    A leg is reinstated if its latest message of all says that it isn't cancelled. Days' stretches are
    joined across midnight here: a few rows per airport and day.
    """
    episodes, messages = _tables(table)
    runs = number_runs(
        episodes.read(spark), ["origin_airport_id"], ["started_at"], lambda before: _follows("started_at", before("ended_at"), apart)
    )
    struck = runs.select("origin_airport_id", "run", "started_at", "ended_at", F.explode("legs").alias("leg_id"))
    latest = newest(messages.read(spark).drop("day"), "leg_id", "loaded_at").select("leg_id", (F.col("cancelled") == 0).alias("flies"))
    return struck.join(latest, "leg_id").groupBy("origin_airport_id", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.count_distinct("leg_id").alias("cancelled_legs"), F.count_distinct(F.when(F.col("flies"), F.col("leg_id"))).alias("reinstated_legs"),
    ).drop("run")
