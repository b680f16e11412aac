"""Delivered and published text files: CSV scans, the CSV sink, catalog tables and raw scans.

Delivered files are read either under a known schema (no inference pass; the header line is
skipped and fields are bound by position) or with inferred types. The published result is written
as CSV with a header row and refuses to overwrite an existing folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.schemas import FEED_SCHEMA

# Timestamps in text files keep microseconds and an explicit UTC offset, so they round-trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can read."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_delivered_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Delivered CSV files (a file, folder, glob or list) with a header row.

    With ``schema`` fields are bound by position and unreadable cells become null (permissive
    mode). ``check_header=True`` makes Spark compare each file's header with the schema's names and
    fail on a mismatch instead of silently misreading reordered columns. Without ``schema`` the
    types are inferred, which costs an extra pass over the files.
    """
    reader = spark.read.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", not check_header).schema(schema).csv(path)


def read_landed_feed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The landed daily state feed under its fixed 41-field schema (header skipped, by position)."""
    return read_delivered_csv(spark, path, FEED_SCHEMA)


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV part files with a header row; fail, writing nothing, if ``path`` exists.

    Values are written as they are: surrounding spaces are kept, not trimmed.

    Output is written in parallel; ``single_file`` funnels it through one task, which only suits
    small results.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def register_csv_table(
    spark: SparkSession, name: str, ddl: str, location: str, header: bool = True, quote: str | None = None
) -> None:
    """Declare a typed external table over CSV files at ``location`` unless ``name`` already exists."""
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    # Only an impossible token reads as null text, so that a quoted empty text stays one.
    options = [f"header '{str(header).lower()}'", "nullValue '\\u0000'"]
    if quote is not None:
        options.append("quote '" + quote.replace("'", "\\'") + "'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
        f"OPTIONS ({', '.join(options)}) LOCATION '{location}'"
    )


def files_named(df: DataFrame, pattern: str) -> DataFrame:
    """Rows of a file-based table whose source file name matches a SQL ``LIKE`` pattern.

    Matching the file name rather than the whole path keeps a parent folder's name from matching;
    Spark prunes the non-matching files before reading them.
    """
    return df.where(F.col("_metadata.file_name").like(pattern))
