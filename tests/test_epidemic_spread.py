import datetime as dt
import itertools
import math
import random

import pytest

from skylane.operators.graph import path_lengths
from tests.helpers import table


def test_path_lengths_match_every_route_tried(spark):
    rnd = random.Random(3)
    links = [(*rnd.sample(range(9), 2), float(rnd.randint(0, 20))) for _ in range(22)]
    best = {}
    for s, t, length in links:
        best[s, t] = min(length, best.get((s, t), math.inf))
    for via, s, t in itertools.product(range(9), repeat=3):
        length = best.get((s, via), math.inf) + best.get((via, t), math.inf)
        if length < best.get((s, t), math.inf):
            best[s, t] = length
    found = path_lengths(spark.createDataFrame(links, "src int, dst int, length double")).collect()
    assert {(r.src, r.dst): r.length for r in found} == best
    assert path_lengths(spark.createDataFrame([], "src int, dst int, length double")).count() == 0


def feed(state, day, density):
    return {"state": state, "date": day, "metrics": {"caseDensity": density}}


def sensitivity_inputs(spark, sf01, tmp_path, change, density, carriers):
    """Tables in which ``change`` gives the passengers of 2020 against 1000 in 2019, by carrier, state and month."""
    segments, states = [], ["AK", "CA", "NY", "TX"]
    for carrier, state, month in itertools.product(carriers, range(4), range(1, 7)):
        for year, passengers in ((2019, 1000.0), (2020, 1000.0 * math.exp(change(carrier, state, month)))):
            segments.append({
                "segment_id": len(segments), "unique_carrier": carrier, "origin_state_abr": states[state], "data_source": "DU",
                "year": year, "month": month, "passengers": passengers,
            })
    table(spark, tmp_path, "segment_traffic", f"{sf01}/segment_traffic.parquet", segments)
    return table(spark, tmp_path, "state_daily", f"{sf01}/state_daily.parquet", [
        feed(states[s], f"2020-0{m}-11", density(s, m)) for s in range(4) for m in range(1, 7)
    ])
