"""Stored tables kept current by batches: exactly-once results from at-least-once delivery.

A table's rows lie in buckets by some of their columns. A batch reads the buckets it touches, merges
its rows into them and writes them anew, so its cost follows the batch and not the table.

Every bucket has two sides. A batch writes to the side that was not current before it, and then
records which sides are current. Until then readers see the table as it was; a batch that is replayed
after a stop starts from the same sides and overwrites what it had written. The next batch to touch a
bucket replaces its older side, so a table never holds more than two copies of a row.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.sources.files import path_exists

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketedTable:
    """A table under ``path``, in buckets by the columns ``by``.

    ``by`` must stay the same as long as the table lives. Choose columns that a batch has few values
    of, such as a month. ``buckets`` is the number of buckets of a new table; a stored one keeps its
    own. A bucket should hold some hundred megabytes once the table has grown.

    ``keyed`` says that rows are combined per value of ``by``, of which each has few rows. They are then
    dealt out by it once, and combined and written where they arrive.
    """

    path: str
    by: tuple[str, ...]
    buckets: int = 32
    keyed: bool = False

    def _bucket(self, record: dict) -> Column:
        return F.pmod(F.hash(*self.by), F.lit(record["buckets"]))

    def _current(self, spark: SparkSession, before: int | None) -> dict | None:
        """The latest record of current sides, of an epoch below ``before`` if given."""
        found = []
        for place in (f"{self.path}/current/{i}" for i in range(2)):
            if path_exists(spark, f"{place}/_SUCCESS"):
                record = json.loads(spark.read.text(place).first().value)
                if before is None or record["epoch"] < before:
                    found.append(record)
        return max(found, key=lambda r: r["epoch"], default=None)

    def _rows(self, spark: SparkSession, record: dict, buckets: Sequence[str]) -> DataFrame:
        schema = T.StructType.fromJson(record["schema"])
        paths = [f"{self.path}/rows/bucket={b}/side={record['sides'][b]}" for b in buckets if b in record["sides"]]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _touched(self, rows: DataFrame, record: dict) -> list[str]:
        """The buckets that ``rows`` belong to: as many numbers as there are buckets at most."""
        return [str(r.bucket) for r in rows.select(self._bucket(record).alias("bucket")).distinct().collect()]

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows. At least one batch must have been merged."""
        record = self._current(spark, None)
        if record is None:
            raise FileNotFoundError(f"no batch has been merged into {self.path}")
        return self._rows(spark, record, [*record["sides"]])

    def read_touched(self, rows: DataFrame, epoch: int) -> DataFrame | None:
        """The rows, as they were before ``epoch``, of the buckets that ``rows`` belong to; None before the first batch."""
        record = self._current(rows.sparkSession, epoch)
        return record and self._rows(rows.sparkSession, record, self._touched(rows, record))

    def merge(self, rows: DataFrame, epoch: int, combine: Combine) -> None:
        """Store what ``combine`` makes of the stored rows and ``rows`` together.

        Both have the columns of ``rows``, and ``combine`` must return the same. ``epoch`` numbers the
        batches in order; the same one may come again after a stop, with the same rows.
        """
        spark, rows = rows.sparkSession, rows.persist()
        record = self._current(spark, epoch) or {"sides": {}, "buckets": self.buckets}
        touched = self._touched(rows, record)
        sides = {b: 1 - record["sides"].get(b, 1) for b in touched}
        if touched:
            both = self._rows(spark, record, touched).unionByName(rows) if record["sides"] else rows
            side = F.element_at(F.create_map(*[F.lit(v) for b, s in sides.items() for v in (int(b), s)]), F.col("bucket"))
            merged = combine(both.repartition(*self.by) if self.keyed else both)
            dealt = merged.withColumn("bucket", self._bucket(record)).withColumn("side", side)
            (dealt if self.keyed else dealt.hint("rebalance", "bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "bucket", "side"
            ).parquet(f"{self.path}/rows")
        now = json.dumps(record | {"epoch": epoch, "schema": rows.schema.jsonValue(), "sides": record["sides"] | sides})
        spark.createDataFrame([(now,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.path}/current/{epoch % 2}")
        rows.unpersist()


def newest(rows: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` of each ``key``; equal versions are copies."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), version).alias("_v")).select(
        key, "_v.*"
    )


def summed(keys: Sequence[str]) -> Combine:
    """A function that adds up all other columns of the rows with equal ``keys``; nulls are passed over."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def run_to_completion(stream_writer, checkpoint: str):
    """Start a stream that processes everything available now, wait for it, and return it."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
