"""Where delivered CSV files read with inferred column types depart from their fixed schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.sources.files import read_delivered_csv


def _inferred_type(found: T.DataType) -> T.DataType:
    """Whole numbers beyond 64 bits count as doubles, and times of day are left as text."""
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(found, (T.TimestampType, T.TimestampNTZType)) else found


def inferred_columns(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """One row per column of the delivered files under ``path``, which may be a pattern.

    ``inferred_type`` is the narrowest type that all cells of the column fit, text if it has none.
    ``rows`` counts all rows, ``filled`` those with a value under the inferred type and ``changed``
    those where the two types give different values: numbers compare by value, all else as text,
    so a text code such as 007 that is taken for a number is found here. Empty cells are null.

    The types are inferred in one pass over the files. The second pass reads each cell once and
    converts it both ways, so rows need no matching.
    """
    inferred = read_delivered_csv(spark, path).schema
    text = read_delivered_csv(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    facts = []
    for declared, found in zip(schema, inferred, strict=True):
        kind, cell = _inferred_type(found.dataType), F.nullif(F.col(f"`{declared.name}`"), F.lit(""))
        ours, theirs = cell.try_cast(declared.dataType), cell.try_cast(kind)
        numbers = isinstance(declared.dataType, T.NumericType) and isinstance(kind, T.NumericType)
        both = [c if numbers else c.cast("string") for c in (ours, theirs)]
        facts.append(F.struct(
            F.lit(declared.name).alias("column_name"), F.lit(declared.dataType.simpleString()).alias("declared_type"),
            F.lit(kind.simpleString()).alias("inferred_type"), F.count(F.lit(1)).alias("rows"),
            F.count(theirs).alias("filled"), F.count_if(~both[0].eqNullSafe(both[1])).alias("changed"),
        ))
    return text.agg(F.array(*facts).alias("facts")).select(F.lit(table).alias("table_name"), F.inline("facts"))


def inferred_tables(spark: SparkSession, deliveries: dict[str, tuple[str, T.StructType]]) -> DataFrame:
    """``inferred_columns`` of several tables, given as name: (path, schema)."""
    parts = [inferred_columns(spark, path, schema, name) for name, (path, schema) in deliveries.items()]
    return reduce(DataFrame.unionByName, parts)
