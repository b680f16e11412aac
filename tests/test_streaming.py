"""Stored tables kept current by batches that may be late, repeated or replayed."""

import datetime as dt
import itertools
from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrameWriter

from skylane.streaming.jobs import (
    alert_writer, feed_merger, leg_merger, load_recorder, read_cancellation_alerts, read_epidemic_spikes, read_leg_current,
)
from skylane.streaming.sinks import BucketedTable, summed


def test_merged_legs_depend_only_on_the_records(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(
            [(i, dt.datetime(2021, 1, day), f"{i}-{day}") for i, day in rows], "leg_id long, loaded_at timestamp, value string"
        )

    batches = [batch((1, 3), (2, 1)), batch((1, 2), (2, 5), (2, 4)), batch((3, 1), (3, 1), (1, 3))]
    for n, order in enumerate(itertools.islice(itertools.permutations(batches), 0, 6, 2)):
        table = str(tmp_path / f"legs{n}")
        merge = leg_merger(table)
        for epoch, rows in enumerate(order):
            merge(rows, epoch)
            merge(rows, epoch)  # replayed after a stop
        assert sorted(r.value for r in read_leg_current(spark, table).collect()) == ["1-3", "2-5", "3-1"]


def test_legs_are_shuffled_once_a_batch(spark, tmp_path, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    merge = leg_merger(str(tmp_path / "legs"))
    for epoch in range(2):
        merge(spark.createDataFrame([(i, dt.datetime(2021, 1, 1)) for i in range(9)], "leg_id long, loaded_at timestamp"), epoch)
    assert [p.count("Exchange ") for p in plans] == [1, 1]


def assert_reads_only(spark, monkeypatch, write):
    """The tasks that read a batch must pass its rows on without sorting or grouping them."""
    plans = []
    monkeypatch.setattr(
        BucketedTable, "merge", lambda table, rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString())
    )
    legs = "leg_id long, loaded_at timestamp, origin_airport_id long, fl_date date, cancelled double, source_file string"
    write(spark.createDataFrame([(1, dt.datetime(2021, 1, 2), 7, dt.date(2021, 1, 1), 0.0, "a")], legs), 0)
    assert plans
    for plan in plans:
        reading = plan.rpartition("Exchange")[2]
        assert "Scan" in reading and "Sort" not in reading and "Aggregate" not in reading


def test_alerts_sort_no_rows_where_they_are_read(spark, tmp_path, monkeypatch):
    assert_reads_only(spark, monkeypatch, alert_writer(str(tmp_path / "legs"), str(tmp_path / "alerts")))


def test_the_load_monitor_groups_no_rows_where_they_are_read(spark, tmp_path, monkeypatch):
    assert_reads_only(spark, monkeypatch, load_recorder(str(tmp_path / "files")))


def test_small_batches_rewrite_few_buckets(spark, tmp_path):
    table = BucketedTable(str(tmp_path / "sums"), ("k",), 64)

    def merge(epoch, *keys):
        table.merge(spark.createDataFrame([(k, 1) for k in keys], "k long, n long"), epoch, summed(["k"]))

    def files():
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "sums" / "rows").rglob("part-*")}

    merge(0, *range(500))
    merge(1, *range(500))
    before = files()
    merge(2, 7)
    replaced = before.items() - files().items()
    assert 1 <= len({f.parent.parent for f, _ in replaced}) <= 1
    for epoch in range(3, 9):
        merge(epoch, 7)
    assert len(files()) == len(before)  # replaced files are gone
    assert {(r.k, r.n) for r in table.read(spark).collect()} == {(k, 9 if k == 7 else 2) for k in range(500)}


@pytest.mark.parametrize("stop", ["before rows", "after rows", "after all"])
def test_a_batch_replayed_after_a_stop_counts_once(spark, tmp_path, stop):
    table = BucketedTable(str(tmp_path / "sums"), ("k",), 4)
    rows = spark.createDataFrame([(k % 10, 1) for k in range(30)], "k long, n long")
    for epoch in range(4):
        seen = []

        def halting(both):
            seen.append(both)
            if stop == "before rows":
                raise InterruptedError
            return summed(["k"])(both)

        with pytest.raises(InterruptedError) if stop == "before rows" else nullcontext():
            table.merge(rows, epoch, halting)
        if stop == "after rows":  # the record of current sides is incomplete
            (tmp_path / "sums" / "current" / str(epoch % 2) / "_SUCCESS").unlink()
        if epoch:
            visible = epoch if stop != "after all" else epoch + 1
            assert {r.n for r in table.read(spark).collect()} == {3 * visible}
        table.merge(rows, epoch, summed(["k"]))
    assert {(r.k, r.n) for r in table.read(spark).collect()} == {(k, 12) for k in range(10)}


def test_alerts_follow_restated_legs(spark, tmp_path):
    legs, alerts = str(tmp_path / "legs"), str(tmp_path / "alerts")
    write = alert_writer(legs, alerts)

    def arrive(epoch, *rows):
        batch = spark.createDataFrame(
            [(i, dt.datetime(2021, 2, loaded), airport, dt.date(2021, 1, day), c) for i, loaded, airport, day, c in rows],
            "leg_id long, loaded_at timestamp, origin_airport_id long, fl_date date, cancelled double",
        )
        write(batch, epoch)
        write(batch, epoch)  # replayed after a stop
        found = read_cancellation_alerts(spark, alerts, least_cancelled=2, least_share=0.5).collect()
        return sorted((r.origin_airport_id or 0, r.fl_date.day, r.legs, r.cancelled_legs) for r in found)

    first = [(1, 1, 7, 1, 1.0), (2, 1, 7, 1, 1.0), (3, 1, 7, 1, 0.0), (4, 1, None, 1, 1.0), (5, 1, None, 1, 1.0)]
    assert arrive(0, *first) == [(0, 1, 2, 2), (7, 1, 3, 2)]
    # Leg 2 moves to the next day, where leg 6 is cancelled too.
    assert arrive(1, (2, 3, 7, 2, 1.0), (6, 1, 7, 2, 1.0)) == [(0, 1, 2, 2), (7, 2, 2, 2)]
    assert arrive(2, (1, 1, 7, 1, 1.0), (3, 2, 7, 1, 1.0)) == [(0, 1, 2, 2), (7, 1, 2, 2), (7, 2, 2, 2)]
    # Every leg leaves the first day without an airport.
    assert arrive(3, (4, 4, 8, 1, 0.0), (5, 4, 8, 1, 0.0)) == [(7, 1, 2, 2), (7, 2, 2, 2)]


def test_spikes_do_not_depend_on_arrival_order(spark, tmp_path):
    def feed(*rows):
        return spark.createDataFrame([(s, d, (n,)) for s, d, n in rows], "state string, date string, actuals struct<newCases: int>")

    week = feed(*[("NY", f"2021-01-0{d}", 60) for d in range(1, 5)], ("NY", None, 999), ("NY", "2021-02-30", 999))
    spike = feed(("NY", "2021-01-08", 121), ("NY", "2021-01-08", 121), ("NY", "2021-01-09", 120), ("NJ", "2021-01-08", 500))
    for name, batches in {"early": [week, spike, week], "late": [spike, week, spike]}.items():
        table = str(tmp_path / name)
        merge = feed_merger(table)
        for epoch, rows in enumerate(batches):
            merge(rows, epoch)
        found = read_epidemic_spikes(spark, table).collect()
        assert [(r.state, str(r.day), r.new_cases, r.prior_mean) for r in found] == [("NY", "2021-01-08", 121, 60.0)]
