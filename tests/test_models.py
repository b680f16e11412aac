import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skylane.plans.legs.queries import current_legs, operated_legs
from skylane.plans.models import queries as models
from skylane.plans.traffic.queries import domestic_segments
from tests.helpers import table


def _auc(pairs):
    pairs = sorted(pairs)
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n_pos, n_neg = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_arrival_delay_classifier_scores_every_2022_flight(spark, sf01, tmp_path):
    scored = models.arrival_delay_classifier(spark, sf01, model_path=str(tmp_path / "model"))
    labels = operated_legs(spark, sf01).where((F.col("year") == 2022) & F.col("arr_delay").isNotNull()).select(
        "leg_id", (F.col("arr_delay") >= 15).cast("int").alias("y")
    )
    rows = scored.join(labels, "leg_id", "full_outer").collect()
    assert all(r.probability is not None and r.y is not None for r in rows)
    assert len({r.leg_id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 for r in rows)
    if len(rows) >= 1000:
        assert _auc([(r.probability, r.y) for r in rows]) >= 0.57


def test_passenger_forecast_covers_first_half_of_2022(spark, sf01):
    rows = models.passenger_forecast(spark, sf01).collect()
    assert rows and {r.year for r in rows} == {2022} and {r.month for r in rows} <= set(range(1, 7))
    assert all(r.forecast_passengers >= 0 for r in rows)


def test_route_traffic_clusters_assign_each_route_once(spark, sf01):
    rows = models.route_traffic_clusters(spark, sf01).collect()
    keys = [(r.origin_state_abr, r.dest_state_abr) for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert {r.cluster for r in rows} <= set(range(5))


def test_cancellation_classifier_scores_every_later_flight(spark, sf01, tmp_path):
    scored = models.cancellation_classifier(spark, sf01, model_path=str(tmp_path / "model"))
    later = current_legs(spark, sf01).where("fl_date >= '2021-07-01' and cancelled in (0, 1)")
    rows = scored.join(later.select("leg_id", F.col("cancelled").alias("y")), "leg_id", "full_outer").collect()
    assert all(r.probability is not None and r.y is not None for r in rows)
    assert max(r.fl_date for r in rows).year == 2022
    assert _auc([(r.probability, r.y) for r in rows]) >= 0.5


def test_cancellation_classifier_learns_from_case_density(spark, sf01, tmp_path):
    # Made up: two flights a day, cancelled on days of high case density and on no others.
    rnd, loaded = random.Random(5), dt.datetime(2022, 1, 1)
    high = {dt.date(2021, 1, 1) + dt.timedelta(n): rnd.random() < 0.4 for n in range(300)}
    legs = [
        {"leg_id": 2 * day.toordinal() + n, "fl_date": day, "year": day.year, "month": day.month, "op_unique_carrier": "AA",
         "origin": "DFW", "dest": "ATL", "origin_state_abr": "TX", "dest_state_abr": "GA", "cancelled": float(up), "loaded_at": loaded}
        for day, up in high.items() for n in (0, 1)
    ]
    feed = [{"state": "TX", "date": str(day), "metrics": {"caseDensity": 60.0 if up else 5.0}} for day, up in high.items()]
    table(spark, tmp_path, "flight_legs", f"{sf01}/flight_legs.parquet", legs)
    data_dir = table(spark, tmp_path, "state_daily", f"{sf01}/state_daily.parquet", feed)
    scored = models.cancellation_classifier(spark, data_dir, model_path=str(tmp_path / "model")).collect()
    assert {r.leg_id for r in scored} == {r["leg_id"] for r in legs if r["fl_date"] >= dt.date(2021, 7, 1)}
    assert _auc([(r.probability, high[r.fl_date]) for r in scored]) > 0.95


def test_passenger_forecast_is_near_the_passengers_of_2022(spark, sf01):
    actual = domestic_segments(spark, sf01).where("year = 2022 and month <= 6").agg(F.sum("passengers")).first()[0]
    forecast = models.passenger_forecast(spark, sf01).agg(F.sum("forecast_passengers")).first()[0]
    assert abs(forecast / actual - 1) < 0.35


def test_passenger_forecast_has_six_months_of_every_carrier_of_2021(spark, sf01):
    carriers = domestic_segments(spark, sf01).where("year = 2021").select("unique_carrier").distinct().collect()
    rows = models.passenger_forecast(spark, sf01).collect()
    assert sorted((r.unique_carrier, r.month) for r in rows) == sorted((c[0], m) for c in carriers for m in range(1, 7))


def test_passenger_forecast_learns_from_all_years_and_short_histories(spark):
    rows = [("steady", y, m, 100.0 * m) for y in range(2018, 2022) for m in range(1, 13)]
    rows += [("even years", y, m, 100.0 * m) for y in (2018, 2020) for m in range(1, 13)] + [("even years", 2021, 12, 1200.0)]
    rows += [("new", 2021, m, 500.0) for m in range(8, 13)] + [(None, 2021, 12, 70.0), ("gone", 2020, 1, 9.0)]
    monthly = spark.createDataFrame(rows, "unique_carrier string, year int, month int, passengers double")
    found = {}
    for r in models.forecast_passengers(monthly).orderBy("month").collect():
        found.setdefault(r.unique_carrier, []).append(r.forecast_passengers)
    assert set(found) == {"steady", "even years", "new", None}
    assert found["steady"] == pytest.approx([100, 200, 300, 400, 500, 600])
    assert found["even years"][5] == pytest.approx(6 * found["even years"][0], rel=0.01)
    assert found["new"] == pytest.approx([500] * 6) and found[None] == pytest.approx([70] * 6)
