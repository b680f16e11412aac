"""Exact, reproducible stratified sampling without ranking a whole stratum in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Exactly max(1, round(fraction * n)) rows of each stratum of n rows, uniformly over subsets.

    Each row gets a pseudo-random 64-bit priority from a hash of (seed, key); a stratum keeps its
    k lowest priorities, which makes every k-subset equally likely and the sample reproducible for
    a seed. The k-th priority is found without sorting a stratum in one place: priorities fall in
    2**bucket_bits ordered buckets (their top bits), bucket counts are aggregated and accumulated
    per stratum, every row below the boundary bucket is kept, and only the rows of the
    one boundary bucket per stratum are cut by rank. Rows beyond it are dropped before they are
    shuffled, and no task ranks more than one bucket.
    """
    strata = list(strata)
    prio = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    rows = df.withColumns({"_prio": prio, "_bucket": F.shiftright(prio, 64 - bucket_bits)})
    per_bucket = rows.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    cum = F.sum("_c").over(Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    size = F.sum("_c").over(Window.partitionBy(*strata))
    bounds = (
        per_bucket.withColumn("_cum", cum)
        .withColumn("_k", F.greatest(F.lit(1), F.round(size * F.lit(fraction))).cast("bigint"))
        .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
        .select(*strata, F.col("_bucket").alias("_edge"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    )
    chosen = rows.join(bounds, strata).where(F.col("_bucket") <= F.col("_edge"))
    order = Window.partitionBy(*strata, "_bucket").orderBy("_prio", key)
    chosen = chosen.withColumn("_r", F.row_number().over(order))
    return chosen.where((F.col("_bucket") < F.col("_edge")) | (F.col("_r") <= F.col("_need"))).select(*df.columns)
