"""Record versions: exact repeats and restatements of delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str | Sequence[str] = "leg_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows sharing key and version are copies, so which copy survives does not matter. The plan is a
    hash shuffle on the key plus a per-key sort; columns the caller never reads are pruned from the
    scan. The shuffle comes first, so that no task sorts a whole block of an input file.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.repartition(*keys).withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def distinct_versions(df: DataFrame, keys: Sequence[str] = ("leg_id", "loaded_at")) -> DataFrame:
    """Exact repeated deliveries removed: one row per distinct ``keys`` (rows equal there are copies).

    Rows are shuffled first, so that no task sorts a whole block of an input file.
    """
    return df.repartition(*keys).dropDuplicates([*keys])
