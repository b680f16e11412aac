import datetime as dt
import math
import random

import pytest

from skylane.operators.nearest import nearest_site
from skylane.plans import sql_text
from skylane.plans.legs import disruptions
from skylane.plans.routes import queries as routes
from skylane.plans.traffic import shifts
from tests.helpers import assert_matches_sql, table

CASES = [
    (disruptions, "legs", "delay_by_departure_rush"), (shifts, "traffic", "stranded_airports"),
    (shifts, "traffic", "passenger_change_causes"), (shifts, "traffic", "passenger_delay_hours"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,package,name", CASES, ids=[c[2] for c in CASES])
def test_result_matches_sql(spark, data_root, folder, module, package, name):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(module, name)(spark, data_dir), sql_text(f"skylane.plans.{package}", name), data_dir)


def test_nearest_site_matches_all_pairs(spark):
    rnd = random.Random(5)
    place = lambda i, k: (i, k, rnd.uniform(-90, 90), rnd.uniform(-180, 180))
    points = [place(i, i % 3) for i in range(60)] + [(60, 0, 89.9, 0.0), (61, 0, 10.0, 179.99), (62, 0, None, 1.0), (63, 9, 1.0, 1.0)]
    sites = [place(i, i % 2) for i in range(40)] + [(40, 2, 5.0, 5.0), (42, 0, 10.0, -179.99), (41, 0, 10.0, -179.99), (43, 0, None, None)]

    def apart(a, b):
        (p, q), d = map(math.radians, (a[2], b[2])), math.radians(b[3] - a[3])
        return 2 * 3958.8 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2))

    expected = {}
    for p in points:
        near = [(apart(p, s), s[0]) for s in sites if s[1] == p[1] and None not in (*p, *s)]
        if near:
            expected[p[0]] = min(near)
    frames = [spark.createDataFrame(rows, f"{i} int, k int, latitude double, longitude double") for i, rows in (("p", points), ("s", sites))]
    found = {r.p: (r.miles, r.s) for r in nearest_site(*frames, ["k"], "p", "s").collect()}
    assert {p: s for p, (_, s) in found.items()} == {p: s for p, (_, s) in expected.items()} and found[61][1] == 41
    assert all(found[p][0] == pytest.approx(miles) for p, (miles, _) in expected.items())


def test_rush_reaches_back_over_midnight(spark, sf01, tmp_path):
    def leg(i, day, due, delay=0.0, **more):
        return {"leg_id": i, "fl_date": day, "crs_dep_time": due, "dep_delay": delay, "cancelled": 0.0, "origin_airport_id": 1,
                "loaded_at": dt.datetime(2021, 2, 1), **more}

    old, new = dt.date(2020, 12, 31), dt.date(2021, 1, 1)
    data = table(spark, tmp_path, "flight_legs", f"{sf01}/flight_legs.parquet", [
        leg(1, old, 2301, 20.0),                                # alone
        leg(2, old, 2400, 4.0), leg(3, new, 0, 30.0),           # the same minute: each other and leg 1
        leg(4, new, 59, None),                                  # counts for others only
        leg(5, new, 100, 15.0),                                 # leg 4; midnight is an hour ago
        leg(6, new, 100, cancelled=1.0), leg(7, new, 75), leg(8, new, 100, origin_airport_id=2),
    ])
    rows = sorted(tuple(r) for r in disruptions.delay_by_departure_rush(spark, data).collect())
    assert rows == [(1, 2020, 0, 1, 20.0, 1.0), (1, 2020, 2, 1, 4.0, 0.0), (1, 2021, 1, 1, 15.0, 1.0), (1, 2021, 2, 1, 30.0, 1.0),
                    (2, 2021, 0, 1, 0.0, 0.0)]


def segment(i, year, month, flights, seats, passengers, **more):
    return {"segment_id": i, "year": year, "month": month, "departures_performed": flights, "seats": seats, "passengers": passengers,
            "unique_carrier": "AA", "class": "F", "data_source": "DU", "origin_airport_id": 1, "dest_airport_id": 2, **more}


def test_passenger_changes_and_hours_worked_by_hand(spark, sf01, tmp_path):
    table(spark, tmp_path, "segment_traffic", f"{sf01}/segment_traffic.parquet", [
        segment(1, 2019, 3, 10.0, 1000.0, 800.0), segment(2, 2020, 3, 5.0, 500.0, 400.0),   # half the flights
        segment(3, 2019, 4, 10.0, 1000.0, 800.0),                                           # gone in 2020, not yet on record in 2021
        segment(4, 2019, 5, 4.0, 400.0, 200.0, unique_carrier="BB"), segment(5, 2020, 5, 4.0, 400.0, 100.0, unique_carrier="BB"),
        segment(5, 2020, 5, 4.0, 400.0, 100.0, unique_carrier="BB"), segment(6, 2021, 3, 1.0, 9.0, 9.0, **{"class": "G"}),
    ])
    leg = {"year": 2020, "month": 3, "op_unique_carrier": "AA", "origin_airport_id": 1, "dest_airport_id": 2, "cancelled": 0.0}
    data = table(spark, tmp_path, "flight_legs", f"{sf01}/flight_legs.parquet", [
        leg | {"leg_id": i, "arr_delay": d, "loaded_at": dt.datetime(2020, 4, 1)} for i, d in enumerate([30.0, -50.0, None])
    ])
    rows = sorted(tuple(r) for r in shifts.passenger_change_causes(spark, data).collect())
    assert rows == [
        ("AA", 2020, 3, 400.0, 800.0, -400.0, 0.0, 0.0), ("AA", 2020, 4, 0.0, 800.0, -800.0, 0.0, 0.0),
        ("AA", 2021, 3, 0.0, 800.0, -800.0, 0.0, 0.0), ("BB", 2020, 5, 100.0, 200.0, 0.0, 0.0, -100.0),
    ]
    hours = {(r.unique_carrier, r.year, r.month): tuple(r)[3:] for r in shifts.passenger_delay_hours(spark, data).collect()}
    assert len(hours) == 5
    assert hours["AA", 2020, 3] == (400.0, 400.0, 100.0, 15.0) and hours["BB", 2020, 5] == (100.0, 0.0, None, None)
