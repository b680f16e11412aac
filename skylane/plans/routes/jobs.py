"""File-level jobs around the route impact table: build from delivered files, publish, report.

``run_route_impact`` is the batch entry point: four delivered inputs in, one CSV folder out.
``route_geo_report`` and ``raw_report_scan`` are the reporting layer's reads of that folder, and
``refresh_route_impact_months`` republishes selected months of a partitioned copy after late or
restated files arrive.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.operators.joins import attach_coordinates
from skylane.session import scratch_path
from skylane.plans.routes.pipeline import (
    EARLY_YEARS,
    LATE_YEARS,
    delay_monthly,
    epidemic_monthly,
    route_impact,
    traffic_monthly,
)
from skylane.schemas import (
    CARRIER_LIST_SCHEMA,
    FLIGHT_FILE_SCHEMA,
    ROUTE_IMPACT_COLUMNS,
    ROUTE_IMPACT_DDL,
    ROUTE_IMPACT_SCHEMA,
    SEGMENT_FILE_SCHEMA,
    STATE_POINTS_SCHEMA,
)
from skylane.sources.files import (
    files_named,
    read_delivered_csv,
    read_landed_feed,
    register_csv_table,
    write_csv_table,
)

POINTS_DDL = ", ".join(f"{f.name} string" for f in STATE_POINTS_SCHEMA.fields)


def delivered_delays(spark: SparkSession, flights: str | list[str], carriers: str) -> DataFrame:
    """delay_monthly over delivered on-time files and the carrier list, both read with a header row."""
    legs = read_delivered_csv(spark, flights, FLIGHT_FILE_SCHEMA)
    lookup = read_delivered_csv(spark, carriers, CARRIER_LIST_SCHEMA)
    return delay_monthly(legs, lookup)


def delivered_traffic(spark: SparkSession, segments: str | list[str]) -> DataFrame:
    """traffic_monthly over delivered segment files read with a header row."""
    return traffic_monthly(read_delivered_csv(spark, segments, SEGMENT_FILE_SCHEMA))


def delivered_epidemic(spark: SparkSession, feed: str | list[str]) -> DataFrame:
    """epidemic_monthly over the landed feed read under its fixed schema."""
    return epidemic_monthly(read_landed_feed(spark, feed))


def build_route_impact(
    spark: SparkSession, flights: str | list[str], carriers: str, segments: str | list[str], feed: str | list[str],
    months: Iterable[tuple[int, int]] | None = None,
) -> DataFrame:
    """The route impact table from the four delivered inputs (lazy; nothing is written).

    With ``months`` only these (year, month) pairs are built. Every roll-up groups by month, so the
    condition moves down to the scans and other months are never aggregated.
    """
    delays = delivered_delays(spark, flights, carriers)
    traffic = delivered_traffic(spark, segments)
    epidemic = delivered_epidemic(spark, feed)
    if months is not None:
        def wanted(year: str, month: str) -> Column:
            return reduce(or_, ((F.col(year) == y) & (F.col(month) == m) for y, m in months), F.lit(False))

        months = [*months]
        delays, traffic = delays.where(wanted("YEAR", "MONTH")), traffic.where(wanted("YEAR", "MONTH"))
        epidemic = epidemic.where(wanted("CovidYear", "CovidMonth"))
    return route_impact(delays, traffic, epidemic)


def run_route_impact(
    spark: SparkSession,
    flights: str | list[str],
    carriers: str,
    segments: str | list[str],
    feed: str | list[str],
    output: str,
) -> str:
    """Build the route impact table and write it as CSV with a header row into ``output``.

    Fails before writing anything if ``output`` already exists. Returns ``output``.
    """
    write_csv_table(build_route_impact(spark, flights, carriers, segments, feed), output)
    return output


def read_route_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Published route impact CSV files read back with their header, quoting and declared types.

    Empty names stay empty; only fields without any text are null.
    """
    return spark.read.option("header", True).option("nullValue", "\0").schema(ROUTE_IMPACT_SCHEMA).csv(folder)


def route_geo_report(
    spark: SparkSession,
    shared_folder: str,
    impact_table: str = "route_impact_report",
    points_table: str = "state_points_report",
    impact_files: str = "part-%",
    points_files: str = "state_points%",
) -> DataFrame:
    """Route impact rows with the latitude and longitude of both end states, for mapping.

    The route impact part files and the state coordinate file share one folder; each is declared
    as a table (only if absent) and picked out by file name. Routes with an unlocated end drop out;
    a state listed k times multiplies its rows by k.
    """
    register_csv_table(spark, impact_table, ROUTE_IMPACT_DDL, shared_folder)
    register_csv_table(spark, points_table, POINTS_DDL, shared_folder)
    impact = files_named(spark.table(impact_table), impact_files).select(*ROUTE_IMPACT_COLUMNS)
    points = files_named(spark.table(points_table), points_files).select("state", "latitude", "longitude")
    located = attach_coordinates(impact, points)
    return located.select(
        *ROUTE_IMPACT_COLUMNS,
        "origin_state_latitude",
        "origin_state_longitude",
        "dest_state_latitude",
        "dest_state_longitude",
    )


_INTEGRAL = {"int", "bigint"}


def raw_report_scan(spark: SparkSession, folder: str, table: str = "route_impact_raw", files: str = "part-%") -> DataFrame:
    """Published route impact files read the way a plain delimited-text table declares them.

    Every line of every part file is a row, the header line included. Lines are split at every
    comma with no quote handling; field i binds to the i-th declared column, extra fields are
    dropped and missing ones are null. Text columns keep the field exactly (quotes included, empty
    stays empty); numeric columns are null unless the field reads as a number.
    """
    if not table.replace("_", "").isalnum():
        raise ValueError(f"not a table name: {table!r}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (value string) USING text LOCATION '{folder}'")
    lines = files_named(spark.table(table), files)
    fields = F.split(F.col("value"), ",", -1)
    cols = []
    for i, f in enumerate(ROUTE_IMPACT_SCHEMA.fields):
        raw = F.when(F.size(fields) > i, fields.getItem(i))
        dtype = f.dataType.simpleString()
        if dtype == "string":
            value = raw
        elif dtype in _INTEGRAL:
            value = F.when(raw.rlike(r"^\s*[+-]?[0-9]+\s*$"), raw.try_cast(dtype))
        else:
            value = raw.try_cast(dtype)
        cols.append(value.alias(f.name.lower()))
    return lines.select(*cols)


def refresh_route_impact_months(
    spark: SparkSession,
    flights: str | list[str],
    carriers: str,
    segments: str | list[str],
    feed: str | list[str],
    published: str,
    months: Iterable[tuple[int, int]],
) -> DataFrame:
    """Recompute the route impact rows of ``months`` from the full current inputs and republish them.

    ``published`` is a Parquet table partitioned by YEAR and MONTH. Only the partitions of the
    given months are replaced (dynamic partition overwrite); every other month is untouched, and a
    given month that now has no rows is replaced by an empty partition. Months outside the table's
    years give no rows and change nothing. The job is idempotent: a rerun, or a rerun after a stop
    at any point, leaves the same table as one clean run. Returns the republished rows.
    """
    wanted = sorted({(int(y), int(m)) for y, m in months if int(y) in (*EARLY_YEARS, *LATE_YEARS)})
    result_schema = T.StructType([f for f in ROUTE_IMPACT_SCHEMA.fields])
    if not wanted:
        return spark.createDataFrame([], result_schema)
    keys = spark.createDataFrame(wanted, "YEAR int, MONTH int")
    fresh = build_route_impact(spark, flights, carriers, segments, feed, wanted)
    # Materialise the recomputed months once in the shared scratch area: the publish step and the
    # empty-month check both read this copy instead of recomputing the inputs.
    staged_path = scratch_path(spark, "route-impact-refresh")
    fresh.select(*ROUTE_IMPACT_COLUMNS).write.parquet(staged_path)
    staged = spark.read.schema(result_schema).parquet(staged_path).select(*ROUTE_IMPACT_COLUMNS)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("YEAR", "MONTH")
        .parquet(published)
    )
    # The month list is a small parameter, so these checks touch at most len(wanted) keys.
    refreshed = {(r["YEAR"], r["MONTH"]) for r in staged.select("YEAR", "MONTH").distinct().collect()}
    data_cols = [f for f in result_schema.fields if f.name not in ("YEAR", "MONTH")]
    for y, m in wanted:
        if (y, m) in refreshed:
            continue
        # A month that no longer has rows: replace its old partition, if any, with an empty one.
        (
            spark.createDataFrame([], T.StructType(data_cols))
            .write.mode("overwrite")
            .parquet(f"{published.rstrip('/')}/YEAR={y}/MONTH={m}")
        )
    return spark.read.parquet(published).join(F.broadcast(keys), ["YEAR", "MONTH"], "left_semi").select(
        *ROUTE_IMPACT_COLUMNS
    )
