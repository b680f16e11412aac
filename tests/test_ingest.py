"""Landing of delivered files: late, corrected, rejected and misnamed deliveries."""

import datetime as dt

import pytest
from skylane.plans.ingest.inference import inferred_columns
from skylane.schemas import FLIGHT_FILE_SCHEMA
from skylane.sources.files import TIMESTAMP_FORMAT


@pytest.fixture
def deliver(spark, tmp_path):
    """Writes one delivered file with a row per (leg_id, month, dep_time)."""
    def write(name, rows):
        blank = {f.name: None for f in FLIGHT_FILE_SCHEMA}
        loaded = dt.datetime(2019, 9, 1)
        full = [
            tuple((blank | {"leg_id": i, "year": 2019, "month": m, "dep_time": t, "source_file": name, "loaded_at": loaded}).values())
            for i, m, t in rows
        ]
        out = spark.createDataFrame(full, FLIGHT_FILE_SCHEMA).coalesce(1).write.mode("overwrite")
        out.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT).csv(str(tmp_path / "in" / name))
        return str(tmp_path / "in" / name)

    return write


def test_inferred_types_and_changed_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,code,share,day,flag,name,none\n1,007,1.0,2020-01-02,true,x,\n2,12,2.5,,false,\"\",\n")
    (tmp_path / "b.csv").write_text("id,code,share,day,flag,name,none\n3,,3.0,2020-01-03,,7,\n")
    (tmp_path / "other.txt").write_text("not delivered\n")
    schema = "id long, code string, share double, day date, flag string, name string, none int"
    rows = inferred_columns(spark, str(tmp_path / "*.csv"), spark.createDataFrame([], schema).schema, "t").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("id", "bigint", "int", 3, 3, 0), ("code", "string", "int", 3, 2, 1), ("share", "double", "double", 3, 3, 0),
        ("day", "date", "date", 3, 2, 0), ("flag", "string", "boolean", 3, 2, 0), ("name", "string", "string", 3, 2, 0),
        ("none", "int", "string", 3, 0, 0),
    ]
