import datetime as dt

import pytest
from pyspark.sql import functions as F

from skylane.operators.runs import number_runs, pairs_in_range
from skylane.plans import sql_text
from skylane.plans.legs import disruptions
from skylane.plans.traffic import service
from tests.helpers import assert_matches_sql, table

CASES = [
    (disruptions, "legs", "missed_connections_monthly"), (disruptions, "legs", "delay_chain_roots"),
    (disruptions, "legs", "published_figures_revision"),
    (service, "traffic", "carrier_name_history"), (service, "traffic", "route_service_spells"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,package,name", CASES, ids=[c[2] for c in CASES])
def test_result_matches_sql(spark, data_root, folder, module, package, name):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(module, name)(spark, data_dir), sql_text(f"skylane.plans.{package}", name), data_dir)


def leg(leg_id, tail, origin, dest, departs, arrives, **more):
    return {
        "leg_id": leg_id, "tail_num": tail, "op_unique_carrier": "AA", "fl_date": dt.date(2020, 5, 1), "year": 2020, "month": 5,
        "origin_airport_id": origin, "dest_airport_id": dest, "crs_dep_time": departs, "crs_arr_time": arrives, "cancelled": 0.0,
        "dep_delay": 0.0, "arr_delay": 0.0, "loaded_at": dt.datetime(2020, 6, 1), **more,
    }


def test_connections_worked_by_hand(spark, sf01, tmp_path):
    data = table(spark, tmp_path, "flight_legs", f"{sf01}/flight_legs.parquet", [
        leg(1, "A", 10, 20, 800, 1000, arr_delay=20.0),
        leg(2, "B", 20, 30, 1030, 1100),                  # 30 minutes, 20 of them lost: missed
        leg(3, "C", 20, 30, 1300, 1400),                  # 180 minutes: made
        leg(4, "D", 20, 30, 1301, 1400),                  # one minute too long
        leg(5, "E", 20, 30, 1029, 1100),                  # one minute too short
        leg(6, "A", 20, 30, 1100, 1200),                  # same aircraft
        leg(7, "F", 20, 10, 1100, 1200),                  # back to where it came from
        leg(8, "G", 20, 30, 1100, 1200, cancelled=1.0, dep_delay=None, arr_delay=None),
        leg(9, "H", 20, 30, 1100, 1200, dep_delay=None),  # not known: left out
        leg(10, None, 20, 30, 1100, 1200),                # unknown aircraft: another one; 60 minutes less 20
    ])
    assert [tuple(r) for r in disruptions.missed_connections_monthly(spark, data).collect()] == [("AA", 20, 2020, 5, 4, 1, 1, 0.5)]


def test_delay_chains_worked_by_hand(spark, sf01, tmp_path):
    data = table(spark, tmp_path, "flight_legs", f"{sf01}/flight_legs.parquet", [
        leg(1, "A", 10, 20, 600, 700, arr_delay=40.0, weather_delay=25.0, carrier_delay=0.0, nas_delay=15.0),
        leg(2, "A", 20, 30, 800, 900, arr_delay=30.0, late_aircraft_delay=30.0),
        leg(3, "A", 30, 40, 1000, 1100, arr_delay=10.0, late_aircraft_delay=10.0),
        leg(4, "A", 40, 50, 1200, 1300, arr_delay=20.0, late_aircraft_delay=20.0),  # the leg before was on time
        leg(5, "A", 50, 60, 1400, 1500, arr_delay=18.0, late_aircraft_delay=18.0),  # inherits from leg 4
        leg(6, "A", 70, 80, 1600, 1700, arr_delay=18.0, late_aircraft_delay=18.0),  # leaves from elsewhere
    ])
    rows = sorted(tuple(r) for r in disruptions.delay_chain_roots(spark, data).collect())
    assert rows == [(10, 2020, 5, "weather", 1, 2, 40.0, 40.0), (40, 2020, 5, "late_aircraft", 1, 1, 20.0, 18.0)]


def test_revised_figures_worked_by_hand(spark, sf01, tmp_path):
    in_time, late = dt.datetime(2020, 7, 15, 23), dt.datetime(2020, 7, 16)
    data = table(spark, tmp_path, "flight_legs", f"{sf01}/flight_legs.parquet", [
        leg(1, "A", 1, 2, 600, 700, arr_delay=10.0, loaded_at=in_time), leg(1, "A", 1, 2, 600, 700, arr_delay=30.0, loaded_at=late),
        leg(2, "A", 1, 2, 600, 700, loaded_at=late, cancelled=1.0), leg(2, "A", 1, 2, 600, 700, loaded_at=late, cancelled=1.0),
        leg(3, "A", 1, 2, 600, 700, loaded_at=in_time), leg(3, "A", 1, 2, 600, 700, loaded_at=late, op_unique_carrier="BB"),
    ])
    rows = sorted(tuple(r) for r in disruptions.published_figures_revision(spark, data).collect())
    assert rows == [("AA", 2020, 5, 2, 1, 0, 1, 5.0, 30.0), ("BB", 2020, 5, 0, 1, 0, 0, None, 0.0)]


def segment(segment_id, month, name="One", **more):
    return {
        "segment_id": segment_id, "unique_carrier": "AA", "unique_carrier_name": name, "year": 2019 + (month - 1) // 12,
        "month": (month - 1) % 12 + 1, "origin_airport_id": 1, "dest_airport_id": 2, "class": "F", "departures_performed": 2.0,
        "passengers": 5.0, **more,
    }


def test_names_and_spells_worked_by_hand(spark, sf01, tmp_path):
    data = table(spark, tmp_path, "segment_traffic", f"{sf01}/segment_traffic.parquet", [
        segment(1, 11), segment(2, 12), segment(2, 12), segment(3, 13, "Two fka One"), segment(4, 13, "Ten"), segment(5, 13, "Two"),
        segment(6, 16, "Two"), segment(7, 17, "One"), segment(8, 17, "Two", **{"class": "G"}), segment(9, 18, departures_performed=0.0),
    ])
    day = dt.date
    names = sorted(tuple(r) for r in service.carrier_name_history(spark, data).collect())
    assert names == sorted([
        ("AA", "One", day(2019, 11, 1), day(2019, 12, 31), False), ("AA", "Two", day(2020, 1, 1), day(2020, 4, 30), False),
        ("AA", "One", day(2020, 5, 1), None, True),
    ], key=lambda r: r[:3])
    spells = sorted(tuple(r) for r in service.route_service_spells(spark, data).collect())
    assert spells == [
        ("AA", 1, 2, day(2019, 11, 1), day(2020, 1, 1), 3, 10.0, 25.0, None, True),
        ("AA", 1, 2, day(2020, 4, 1), day(2020, 5, 1), 2, 4.0, 10.0, 2, True),
    ]


def test_runs_and_ranges(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("b", 5), ("b", None)], "k string, v int")
    runs = number_runs(rows, ["k"], ["v"], lambda before: before("v") + 1 == F.col("v"))
    assert sorted((r.k, r.v or 0, r.run, r.begins) for r in runs.collect()) == [
        ("a", 1, 1, True), ("a", 2, 1, False), ("a", 4, 2, True), ("b", 0, 1, True), ("b", 5, 2, True)
    ]
    left = spark.range(-30, 30).selectExpr("id as low", "id + 6 as high", "0 as k")
    right = spark.range(-40, 40).selectExpr("id as point", "0 as k")
    pairs = pairs_in_range(left, right, ["k"], "low", "high", "point", 7)
    assert pairs.count() == pairs.distinct().count() == 60 * 7
