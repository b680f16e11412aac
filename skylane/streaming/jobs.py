"""Streaming jobs over delivered on-time and segment records and the public-health feed.

No stream keeps state of its own. Each batch is reduced to the newest versions, sums or different
rows in it, which are merged into a stored table (see ``sinks``): a small batch rewrites few buckets,
and one replayed after a stop changes nothing. A restarted stream resumes from its checkpoint, so no
record is lost or counted twice, and records that arrive months late still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.functions import clean_carrier_name, clock_delay, data_source_label, strict_date
from skylane.operators.filters import complete_times, domestic, not_cancelled
from skylane.operators.joins import lookup_join
from skylane.schemas import DELAY_CAUSES, DELAY_MONTHLY_COLUMNS, TRAFFIC_GROUP_COLUMNS, TRAFFIC_MONTHLY_COLUMNS
from skylane.streaming.sinks import BucketedTable, newest, run_to_completion, summed

DELAY_KEYS = ["OP_UNIQUE_CARRIER", "YEAR", "MONTH", "DEST_STATE_NM", "ORIGIN_STATE_NM"]
#: Buckets of new tables of legs or segments. Choose more where these hold terabytes.
BUCKETS = 32
DELAYS = [*DELAY_CAUSES, "ARR_DELAY", "DEP_DELAY"]
ALERT_KEYS = ["origin_airport_id", "fl_date"]


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_leg_current(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int = 1,
    buckets: int = BUCKETS,
):
    """Merge every arriving leg record into the current-legs table: newest loaded_at wins."""
    legs = _source(spark, source, schema, files_per_batch)
    return run_to_completion(legs.writeStream.foreachBatch(leg_merger(table, buckets)), checkpoint)


def _leg_table(path: str, buckets: int = BUCKETS) -> BucketedTable:
    return BucketedTable(path, ("leg_id",), buckets, keyed=True)


def _newest_legs(rows: DataFrame) -> DataFrame:
    return newest(rows, "leg_id", "loaded_at")


def leg_merger(table: str, buckets: int = BUCKETS):
    """A function (rows, epoch) that merges leg records into the stored current-legs table.

    An older or equal version changes nothing, so the table depends only on the set of records
    merged, not on their order, on repeats or on replayed batches.
    """
    return lambda rows, epoch: _leg_table(table, buckets).merge(rows, epoch, _newest_legs)


def read_leg_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-legs table: the newest stored version of each leg."""
    return _leg_table(table).read(spark)


def run_delay_monthly(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int = 1,
):
    """Keep the sums and counts behind the monthly delay averages current."""
    legs = complete_times(not_cancelled(_source(spark, source, schema, files_per_batch)))
    per_leg = legs.select(
        F.col("op_unique_carrier").alias("OP_UNIQUE_CARRIER"), F.col("year").alias("YEAR"),
        F.col("month").alias("MONTH"), F.col("dest_state_nm").alias("DEST_STATE_NM"),
        F.col("origin_state_nm").alias("ORIGIN_STATE_NM"),
        *[F.col(c.lower()).alias(c) for c in DELAY_CAUSES],
        clock_delay("arr_time", "crs_arr_time").alias("ARR_DELAY"),
        clock_delay("dep_time", "crs_dep_time").alias("DEP_DELAY"),
    )

    def merge(batch: DataFrame, epoch: int) -> None:
        sums = [f(c).alias(c + end) for c in DELAYS for f, end in ((F.sum, ""), (F.count, "_N"))]
        _delay_table(table).merge(batch.groupBy(*DELAY_KEYS).agg(*sums), epoch, summed(DELAY_KEYS))

    return run_to_completion(per_leg.writeStream.foreachBatch(merge), checkpoint)


def _delay_table(path: str) -> BucketedTable:
    return BucketedTable(path, ("YEAR", "MONTH"))


def read_delay_monthly(spark: SparkSession, table: str, carriers: DataFrame) -> DataFrame:
    """The current monthly delay averages, with the names that ``carriers`` lists."""
    means = [F.try_divide(c, f"{c}_N").alias(c) for c in DELAYS]
    lookup = carriers.select(F.col("code").alias("_code"), F.col("description").alias("_description"))
    joined = lookup_join(_delay_table(table).read(spark).select(*DELAY_KEYS, *means), lookup, "OP_UNIQUE_CARRIER", "_code", "left")
    return joined.withColumn("UNIQUE_CARRIER_NAME", clean_carrier_name("_description")).select(*DELAY_MONTHLY_COLUMNS)


def run_traffic_upsert(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int = 1,
    buckets: int = BUCKETS,
):
    """Merge arriving segment reports into the monthly domestic traffic table.

    The ids of merged segments are stored beside it, so a redelivered one is passed over. Each batch
    adds the sums and counts of its new segments per group to the table.
    """
    def partials(batch: DataFrame) -> DataFrame:
        rows = batch.select(
            F.col("unique_carrier").alias("UNIQUE_CARRIER"),
            clean_carrier_name("unique_carrier_name").alias("UNIQUE_CARRIER_NAME"),
            F.col("origin_state_abr").alias("ORIGIN_STATE_ABR"), F.col("origin_state_nm").alias("ORIGIN_STATE_NM"),
            F.col("dest_state_abr").alias("DEST_STATE_ABR"), F.col("dest_state_nm").alias("DEST_STATE_NM"),
            F.col("year").alias("YEAR"), F.col("month").alias("MONTH"), F.col("data_source").alias("DATA_SOURCE"),
            "passengers", "seats", "freight", "mail", "distance",
            F.try_divide("passengers", "seats").alias("ratio"),
        )
        return rows.groupBy(*TRAFFIC_GROUP_COLUMNS).agg(
            F.sum("passengers").alias("p"), F.sum("seats").alias("s"), F.sum("freight").alias("f"), F.sum("mail").alias("m"),
            F.sum("ratio").alias("r"), F.count("ratio").alias("r_n"), F.sum("distance").alias("d"), F.count("distance").alias("d_n"),
        )

    merged = BucketedTable(f"{table}/merged", ("segment_id",), buckets)

    def merge(batch: DataFrame, epoch: int) -> None:
        new = batch.dropDuplicates(["segment_id"])
        known = merged.read_touched(new.select("segment_id"), epoch)
        if known is not None:
            new = new.join(known, "segment_id", "left_anti")
        _traffic_table(table).merge(partials(new), epoch, summed(TRAFFIC_GROUP_COLUMNS))
        merged.merge(new.select("segment_id"), epoch, DataFrame.distinct)

    segments = domestic(_source(spark, source, schema, files_per_batch))
    return run_to_completion(segments.writeStream.foreachBatch(merge), checkpoint)


def _traffic_table(path: str) -> BucketedTable:
    return BucketedTable(f"{path}/months", ("YEAR", "MONTH"))


def read_traffic_upsert(spark: SparkSession, table: str) -> DataFrame:
    """The monthly domestic traffic table from its stored sums and counts."""
    rows = _traffic_table(table).read(spark)
    return rows.select(
        *TRAFFIC_GROUP_COLUMNS, F.col("p").alias("Passengers"), F.col("s").alias("Seats"),
        F.try_divide("r", "r_n").alias("Occupancy_Ratio"), F.col("f").alias("Freight"), F.col("m").alias("Mail"),
        F.try_divide("d", "d_n").alias("Distance"), data_source_label("DATA_SOURCE").alias("CARRIER_ORIGIN"),
    ).select(*TRAFFIC_MONTHLY_COLUMNS)


def run_load_monitor(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int = 1
):
    """Record, per delivered file, arriving rows, load times, flight dates and the legs they cover."""
    legs = _source(spark, source, schema, files_per_batch).select("source_file", "leg_id", "loaded_at", "fl_date")
    return run_to_completion(legs.writeStream.foreachBatch(load_recorder(table)), checkpoint)


def load_recorder(table: str):
    """A function (rows, epoch) that adds arriving leg records to what is known of their files.

    Nearly every row is a group of its own, so rows are dealt out before they are grouped: a task that
    reads a large file then holds none of its groups.
    """
    keys = ("source_file", "leg_id")

    def merge(batch: DataFrame, epoch: int) -> None:
        arrived = batch.repartition(*keys).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
            F.min("fl_date").alias("min_fl_date"), F.max("fl_date").alias("max_fl_date"),
        )
        _monitor_table(table).merge(arrived, epoch, lambda rows: _totals(rows.repartition(*keys), *keys))

    return merge


def _monitor_table(path: str) -> BucketedTable:
    return BucketedTable(path, ("source_file",))


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Stored numbers of rows and times put together per ``keys``."""
    return rows.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"), F.min("min_fl_date").alias("min_fl_date"),
        F.max("max_fl_date").alias("max_fl_date"),
    )


def read_load_monitor(spark: SparkSession, table: str) -> DataFrame:
    """Per delivered file: rows, distinct legs, first and last load time, first and last flight day."""
    return _monitor_table(table).read(spark).groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("legs"),
        F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"),
        F.min("min_fl_date").alias("min_fl_date"), F.max("max_fl_date").alias("max_fl_date"),
    )


def run_cancellation_alerts(
    spark: SparkSession, source: str, schema: T.StructType, legs: str, alerts: str, checkpoint: str,
    files_per_batch: int = 1, buckets: int = BUCKETS,
):
    """Keep the cancellations of every airport and day current as leg records arrive."""
    rows = _source(spark, source, schema, files_per_batch).select("leg_id", "loaded_at", *ALERT_KEYS, "cancelled")
    return run_to_completion(rows.writeStream.foreachBatch(alert_writer(legs, alerts, buckets)), checkpoint)


def alert_writer(legs: str, alerts: str, buckets: int = BUCKETS):
    """A function (rows, epoch) that merges leg records and corrects the counts of their airport-days.

    A leg counts where its newest version says. One that a restatement cancels, revives or moves to
    another day is taken off the old count and added to the new one, so a batch reads only the legs
    and days it touches.
    """
    stored = _leg_table(legs, buckets)

    def counted(versions: DataFrame, sign: int) -> DataFrame:
        cancelled = F.when(F.col("cancelled") == 1, sign).otherwise(0)
        return versions.select(*ALERT_KEYS, F.lit(sign).cast("bigint").alias("legs"), cancelled.cast("bigint").alias("cancelled_legs"))

    def write(batch: DataFrame, epoch: int) -> None:
        # Dealt out before they are sorted, so that a task that reads a large file sorts none of it.
        arrived = _newest_legs(batch.repartition("leg_id")).persist()
        known = stored.read_touched(arrived, epoch)
        if known is None:
            changes = counted(arrived, 1)
        else:
            before = known.join(arrived, "leg_id", "left_semi")
            changes = counted(_newest_legs(before.unionByName(arrived)), 1).unionByName(counted(before, -1))
        _alert_table(alerts).merge(summed(ALERT_KEYS)(changes), epoch, summed(ALERT_KEYS))
        stored.merge(arrived, epoch, _newest_legs)

    return write


def _alert_table(path: str) -> BucketedTable:
    return BucketedTable(path, ("fl_date",))


def read_cancellation_alerts(
    spark: SparkSession, alerts: str, least_cancelled: int = 10, least_share: float = 0.2
) -> DataFrame:
    """Airport-days on which many legs, and a large share of all legs, are cancelled at present."""
    days = _alert_table(alerts).read(spark)
    share = F.try_divide("cancelled_legs", "legs")
    return days.where((F.col("cancelled_legs") >= least_cancelled) & (share >= least_share)).select(
        *ALERT_KEYS, "legs", "cancelled_legs", share.alias("cancel_share")
    )


def run_epidemic_feed(
    spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int = 1
):
    """Add arriving public-health feed rows to the stored feed."""
    feed = _source(spark, source, schema, files_per_batch)
    return run_to_completion(feed.writeStream.foreachBatch(feed_merger(table)), checkpoint)


def _feed_table(path: str) -> BucketedTable:
    return BucketedTable(path, ("date",))


def feed_merger(table: str):
    """A function (rows, epoch) that stores feed rows, exact repeats once."""
    return lambda rows, epoch: _feed_table(table).merge(rows.distinct(), epoch, DataFrame.distinct)


def read_epidemic_spikes(
    spark: SparkSession, table: str, least_cases: int = 100, times: float = 2, prior_days: int = 7, least_prior: int = 4
) -> DataFrame:
    """State-days whose new cases exceed ``times`` the mean of the ``prior_days`` calendar days before.

    The mean needs ``least_prior`` days with a value. Rows without a valid date do not count.
    """
    daily = _feed_table(table).read(spark).withColumn("day", strict_date("date")).where(F.col("day").isNotNull()).groupBy("state", "day").agg(
        F.sum("actuals.newCases").alias("new_cases")
    )
    before = Window.partitionBy("state").orderBy(F.unix_date("day")).rangeBetween(-prior_days, -1)
    mean = F.when(F.count("new_cases").over(before) >= least_prior, F.avg("new_cases").over(before))
    return daily.withColumn("prior_mean", mean).where(
        (F.col("new_cases") >= least_cases) & (F.col("new_cases") > times * F.col("prior_mean"))
    )
