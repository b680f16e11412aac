import pytest
from skylane.plans.traffic import queries as traffic
from tests.helpers import duck_rows


def test_approx_distinct_routes_within_five_percent(spark, sf01):
    got = {(r.unique_carrier, r.year): r.routes for r in traffic.approx_distinct_routes(spark, sf01).collect()}
    _, rows = duck_rows(
        "SELECT unique_carrier, year, count(DISTINCT (origin_airport_id, dest_airport_id)) FROM segment_traffic GROUP BY ALL",
        sf01,
    )
    assert len(rows) == len(got)
    for carrier, year, exact in rows:
        assert abs(got[(carrier, year)] - exact) <= 0.05 * exact
