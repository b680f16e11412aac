"""Reading published route tables back: names, quoting and single-month refreshes."""

from skylane.plans.routes.jobs import build_route_impact, raw_report_scan, read_route_impact, route_geo_report
from skylane.schemas import CARRIER_LIST_SCHEMA, FEED_SCHEMA, FLIGHT_FILE_SCHEMA, ROUTE_IMPACT_SCHEMA, SEGMENT_FILE_SCHEMA
from skylane.sources.files import write_csv_table


def _rows(spark, schema, *rows):
    """Rows that fill the named fields of a schema; all other fields are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _impact(spark, names):
    return _rows(spark, ROUTE_IMPACT_SCHEMA, *[
        {"YEAR": 2019, "MONTH": i + 1, "UNIQUE_CARRIER_NAME": n, "ORIGIN_STATE_ABR": "NY", "DEST_STATE_ABR": "TX"}
        for i, n in enumerate(names)
    ])


def test_empty_names_and_nulls_stay_apart(spark, tmp_path):
    names = ["", None, "Air, Inc.", ' "quoted" ']
    out = str(tmp_path / "impact")
    write_csv_table(_impact(spark, names).coalesce(1), out)
    assert [r.UNIQUE_CARRIER_NAME for r in read_route_impact(spark, out).orderBy("MONTH").collect()] == names
    (tmp_path / "impact" / "state_points.csv").write_text("state,latitude,longitude,state_name\nNY,1,2,New York\nTX,3.5,4,Texas\n")
    report = route_geo_report(spark, out, "named_impact", "named_points").orderBy("MONTH").collect()
    assert [r.UNIQUE_CARRIER_NAME for r in report] == names
    assert {(r.origin_state_latitude, r.dest_state_latitude) for r in report} == {("1", "3.5")}


def test_raw_scan_splits_at_every_comma(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    columns = [f.name for f in ROUTE_IMPACT_SCHEMA]
    at = columns.index("UNIQUE_CARRIER_NAME")
    fields = [""] * len(columns)
    fields[at] = '"Air, Inc."'
    (folder / "part-0.csv").write_text(",".join(columns) + "\n" + ",".join(fields) + "\n")
    rows = {r[at]: r for r in raw_report_scan(spark, str(folder), "raw_lines").collect()}
    assert {*rows} == {"UNIQUE_CARRIER_NAME", '"Air'}  # the header line is a row, and the name is cut
    assert rows['"Air'][at + 1] in (' Inc."', None)


def test_only_wanted_months_are_read(spark, tmp_path):
    def put(name, schema):
        _rows(spark, schema).write.option("header", True).csv(str(tmp_path / name))
        return str(tmp_path / name)

    inputs = [put("f", FLIGHT_FILE_SCHEMA), put("c", CARRIER_LIST_SCHEMA), put("s", SEGMENT_FILE_SCHEMA), put("e", FEED_SCHEMA)]
    plan = build_route_impact(spark, *inputs, months=[(2019, 7)])._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Aggregate"):]
    assert "2019" in below and "= 7" in below
