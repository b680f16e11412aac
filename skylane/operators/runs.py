"""Runs of neighbouring rows, and pairs of rows whose times lie in a range."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], joins: Callable[[Callable[[str], Column]], Column],
) -> DataFrame:
    """``df`` with the number of each row's run in ``run``, from 1 within its ``keys``.

    Column ``begins`` is true on a run's first row. ``joins(before)`` says whether a row goes on with
    the run of the row before it, where ``before(name)`` is that row's value. A null counts as no, so
    a group's first row begins a run.
    One shuffle and sort on ``keys`` and ``order`` serve both steps.
    """
    rows = Window.partitionBy(*keys).orderBy(*order)
    goes_on = joins(lambda name: F.lag(name).over(rows))
    marked = df.withColumn("begins", ~F.coalesce(goes_on, F.lit(False)))
    return marked.withColumn("run", F.count_if("begins").over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def pairs_in_range(left: DataFrame, right: DataFrame, keys: Sequence[str], low: str, high: str, point: str, width: int) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows with equal ``keys`` and ``point`` between ``low`` and ``high``.

    ``point``, a whole number, is a column of ``right``; both bounds are included, belong to ``left``
    and lie less than ``width`` apart. Both sides are dealt into buckets of that width, a left row
    into the two that its range can touch, so rows of one key far apart in time never meet. Besides
    ``keys``, the sides must not share column names.
    """
    first = F.floor(F.col(low) / width)
    buckets = F.array_distinct(F.array(first, F.floor(F.col(high) / width)))
    spread = left.withColumn("_bucket", F.explode(buckets))
    dealt = right.withColumn("_bucket", F.floor(F.col(point) / width))
    return spread.join(dealt, [*keys, "_bucket"]).where(F.col(point).between(F.col(low), F.col(high))).drop("_bucket")
