"""Key and name audits across the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from skylane.sources.tables import read_table


def carrier_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes that fly or report traffic but are missing from, or ambiguous in, the carrier list."""
    legs = read_table(spark, data_dir, "flight_legs").groupBy(F.col("op_unique_carrier").alias("code")).agg(
        F.count(F.lit(1)).alias("leg_rows")
    )
    segs = read_table(spark, data_dir, "segment_traffic").groupBy(F.col("unique_carrier").alias("code")).agg(
        F.count(F.lit(1)).alias("segment_rows")
    )
    listed = read_table(spark, data_dir, "carrier_lookup").groupBy("code").agg(F.count(F.lit(1)).alias("descriptions"))
    codes = legs.join(segs, "code", "full_outer").where(F.col("code").isNotNull())
    out = codes.join(listed, "code", "left").select(
        "code",
        F.coalesce("leg_rows", F.lit(0)).alias("leg_rows"),
        F.coalesce("segment_rows", F.lit(0)).alias("segment_rows"),
        F.coalesce("descriptions", F.lit(0)).alias("descriptions"),
    )
    issue = F.when(F.col("descriptions") == 0, "missing").when(F.col("descriptions") > 1, "ambiguous")
    return out.withColumn("issue", issue)


def state_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each state name used with a state abbreviation, with use counts."""
    pairs = None
    for table in ("flight_legs", "segment_traffic"):
        t = read_table(spark, data_dir, table)
        ends = t.select(
            F.explode(
                F.array(
                    F.struct(F.col("origin_state_abr").alias("abr"), F.col("origin_state_nm").alias("nm")),
                    F.struct(F.col("dest_state_abr").alias("abr"), F.col("dest_state_nm").alias("nm")),
                )
            ).alias("p")
        ).select(F.col("p.abr").alias("state_abr"), F.col("p.nm").alias("state_nm"))
        counted = ends.where(F.col("state_abr").isNotNull()).groupBy("state_abr", "state_nm").agg(
            F.count(F.lit(1)).alias("uses")
        )
        pairs = counted if pairs is None else pairs.unionByName(counted)
    uses = pairs.groupBy("state_abr", "state_nm").agg(F.sum("uses").alias("uses"))
    spellings = uses.groupBy("state_abr").agg(
        (F.countDistinct("state_nm") + F.max(F.col("state_nm").isNull().cast("int"))).alias("spellings")
    )
    return uses.join(spellings, "state_abr")
