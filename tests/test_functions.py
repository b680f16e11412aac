import pytest
from pyspark.sql import functions as F

from skylane.functions import city_part, clean_carrier_name, clock_delay, clock_minutes, data_source_label, strict_date
from skylane.operators.shape import null_pad, union_in_order

NAMES = [
    ("A fka B", "A"),
    ("A dba B dba C", "C"),
    ("A dba B fka C", "A dba B"),
    ("Wolfkat Air dba Zephyr Jet", "Wolfkat Air dba Zephyr Jet"),
    ("A DBA B", "A DBA B"),
    ("A dba ", ""),
    ("A f/k/a B d/b/a C", "A"),
    ("Plain Air", "Plain Air"),
    (None, None),
]


def test_clean_carrier_name(spark):
    df = spark.createDataFrame(NAMES, "raw string, expected string")
    for r in df.select("expected", clean_carrier_name("raw").alias("got")).collect():
        assert r.got == r.expected


CLOCKS = [
    (100, 2330, -1350.0), (5, 2355, 10.0), (2400, 2359, 1.0), (2359, 2400, -1.0), (2005, 10, -245.0),
    (30, 2010, 260.0), (1260, 1200, None), (2401, 1200, None), (None, 1200, None), (900, 845, 15.0), (0, 2400, 0.0),
]


def test_clock_delay(spark):
    df = spark.createDataFrame(CLOCKS, "a int, s int, expected double")
    for r in df.select("expected", clock_delay("a", "s").alias("got")).collect():
        assert r.got == r.expected


def test_clock_delay_accepts_whole_doubles(spark):
    df = spark.createDataFrame([(100.0, 2330.0), (100.5, 2330.0)], "a double, s double")
    assert [r.d for r in df.select(clock_delay("a", "s").alias("d")).collect()] == [-1350.0, None]


def test_clock_minutes_midnight(spark):
    df = spark.createDataFrame([(2400,), (0,), (1234,), (2360,)], "v int")
    got = df.select(clock_minutes("v").alias("a"), clock_minutes("v", midnight_as=1440).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(0, 1440), (0, 0), (754, 754), (None, None)]


def test_city_source_and_dates(spark):
    df = spark.createDataFrame(
        [("Ash Falls/Elk Junction, AL", "DU", "2021-02-28"), (", X", "IF", "2021-02-29"), ("Solo", "du", None)],
        "c string, s string, d string",
    )
    got = df.select(city_part("c").alias("c"), data_source_label("s").alias("s"), strict_date("d").alias("d")).collect()
    assert [r.c for r in got] == ["Ash Falls/Elk Junction", "", "Solo"]
    assert [r.s for r in got] == ["Domestic US Carriers Only", "International Foreign Carriers", None]
    assert [str(r.d) if r.d else None for r in got] == ["2021-02-28", None, None]


def test_null_pad_and_union(spark):
    early = spark.createDataFrame([(2018, "a")], "YEAR int, v string")
    late = spark.createDataFrame([(2020, "b", 3)], "YEAR int, v string, n bigint")
    out = union_in_order(null_pad(early, [("n", "bigint")]), late, ["YEAR", "v", "n"])
    assert out.schema["n"].dataType.simpleString() == "bigint"
    assert sorted((r.YEAR, r.n) for r in out.collect()) == [(2018, None), (2020, 3)]


@pytest.mark.parametrize("header", [True])
def test_csv_sink_round_trip_and_refuses_existing(spark, tmp_path, header):
    from skylane.sources.files import write_csv_table

    df = spark.createDataFrame([("Texas ", "a, b", None, 1.25)], "s string, t string, u string, x double")
    path = str(tmp_path / "out")
    write_csv_table(df, path)
    back = spark.read.option("header", header).schema(df.schema).csv(path).collect()
    assert [tuple(r) for r in back] == [("Texas ", "a, b", None, 1.25)]
    with pytest.raises(Exception):
        write_csv_table(df, path)
