import pytest
from pyspark.sql import functions as F

from skylane.plans import sql_text
from skylane.plans.legs import queries as q
from tests.helpers import assert_matches_sql, duck_rows

LEGS = "skylane.plans.legs"

NAMES = [
    "leg_latest_version", "leg_dedup", "segment_dedup", "carrier_on_time_monthly",
    "airport_cancellations_monthly", "delay_histogram", "clock_vs_reported_delay", "daily_flight_counts",
    "tail_daily_rotations", "tail_chain_breaks", "delay_propagation_monthly", "turn_time_monthly",
    "aircraft_utilization_monthly", "hub_concentration", "airport_april_2020_drop", "route_delay_ranking",
    "busiest_airports_monthly", "carrier_recovery_vs_2019", "delay_cause_share", "delay_regression_by_carrier",
    "late_arrival_report", "flight_quality_report", "segment_quality_report", "heavy_hitter_routes",
]


@pytest.mark.parametrize("name", ["leg_dedup", "leg_latest_version"])
def test_no_task_sorts_a_block_of_an_input_file(spark, sf01, name):
    plan = getattr(q, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange ")[1]
    assert "Sort" in plan and "Sort" not in before_shuffle


@pytest.mark.parametrize("name", ["leg_latest_version", "carrier_on_time_monthly", "tail_chain_breaks",
                                  "flight_quality_report", "aircraft_utilization_monthly"])
def test_leg_queries_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches_sql(getattr(q, name)(spark, odd), sql_text(LEGS, name), odd)


def test_approx_percentiles_within_rank_error(spark, sf01):
    got = {(r.op_unique_carrier, r.year, r.month): r for r in q.approx_delay_percentiles(spark, sf01).collect()}
    cur = "SELECT * FROM flight_legs QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1"
    _, rows = duck_rows(
        f"SELECT op_unique_carrier, year, month, list(arr_delay ORDER BY arr_delay) FROM ({cur}) "
        "WHERE cancelled = 0 AND arr_delay IS NOT NULL GROUP BY ALL",
        sf01,
    )
    assert len(rows) == len(got)
    for carrier, year, month, values in rows:
        r = got[(carrier, year, month)]
        n = len(values)
        assert r.legs == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = -(-p * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (carrier, year, month, p, v)
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_tails_within_five_percent(spark, sf01):
    got = {(r.op_unique_carrier, r.year, r.month): r.tails for r in q.approx_distinct_tails(spark, sf01).collect()}
    _, rows = duck_rows(
        "SELECT op_unique_carrier, year, month, count(DISTINCT tail_num) FROM flight_legs "
        "WHERE tail_num IS NOT NULL GROUP BY ALL",
        sf01,
    )
    assert len(rows) == len(got)
    for carrier, year, month, exact in rows:
        assert abs(got[(carrier, year, month)] - exact) <= 0.05 * exact


def test_current_versions_prefers_latest_load(spark):
    from skylane.operators.versions import current_versions

    rows = [(1, "2020-01-01 00:00:00", "a"), (1, "2020-02-01 00:00:00", "b"), (1, "2020-02-01 00:00:00", "b"),
            (2, "2020-01-05 00:00:00", "c")]
    df = spark.createDataFrame(rows, "leg_id long, loaded_at string, v string").withColumn(
        "loaded_at", F.to_timestamp("loaded_at")
    )
    out = sorted((r.leg_id, r.v) for r in current_versions(df).collect())
    assert out == [(1, "b"), (2, "c")]
