"""Shapes, type inference and coercion on small hand-made columns."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators.types import infer_type_rows


def test_shapes(spark):
    cases = {
        "Jo.Doe@x.org": "Aa.Aaa@a.aaa",
        "2024-01-31 10:00": "9999-99-99_99:99",
        "Pé!": "A_P",
        "a_b c/d": "a_a_a/a",
        "Brand#12": "Aaaaa_99",
        "": "",
        "٣x": "9a",
        "a\tB\n\x00;\x7f": "a_A__P_",
        "\t٣é": "_9_",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.s for r in df.select("v", C.shape(F.col("v")).alias("s")).collect()}
    assert got == cases
    assert all(len(k) == len(v) for k, v in got.items())


def _types(spark, rows, ddl):
    return {r["column_name"]: (r["semantic_dtype"], r["datetime_format"]) for r in infer_type_rows(spark.createDataFrame(rows, ddl))}


def test_type_inference_cases(spark):
    rows = [
        (" T ", 0, 0.0, None, 1, "007", "1d", "20240131", "2024-01-31", "2024-01-31", "2024-01-31T10:00:00Z"),
        ("false", 1, 1.0, None, 2, "1e3", "2", "20240131", "2024-13-45", "31.01.2024", "2024-01-31T10:00:00Z"),
        ("1", 1, 0.0, None, 2, "", "2", "20240131", "2024-01-31", "2024-01-31", "2024-01-31T10:00:00Z"),
    ]
    ddl = "a string, b bigint, c double, d string, e int, f string, g string, h string, i string, j string, k string"
    t = _types(spark, rows, ddl)
    assert t["a"] == ("boolean", None)
    assert t["b"] == ("boolean", None)
    assert t["c"] == ("numeric", None)
    assert t["d"] == ("boolean", None)
    assert t["e"] == ("numeric", None)
    assert t["f"] == ("numeric", None)
    assert t["g"] == ("string", None)
    assert t["h"] == ("numeric", None)
    assert t["i"] == ("datetime", 1)
    assert t["j"] == ("string", None)
    assert t["k"] == ("string", None)


def test_each_datetime_format(spark):
    samples = [
        "2024-01-31",
        "31.01.2024",
        "2024/01/31",
        "2024-01-31 10:00:00",
        "2024-01-31 10:00:00.5",
        "2024-01-31 10:00:00.5+02:00",
        "2024-01-31T10:00:00.5Z",
    ]
    rows = [tuple(samples)]
    ddl = ", ".join(f"f{i} string" for i in range(1, 8))
    t = _types(spark, rows, ddl)
    assert [t[f"f{i}"] for i in range(1, 8)] == [("datetime", i) for i in range(1, 8)]


def test_coercions(spark):
    df = spark.createDataFrame(
        [(" TRUE ", "  12.50 ", "2026-01-31 10:00:00.12+02:00"),
         ("\tf", "1.250e+01", "2026-02-30"),
         ("t rue", "0000012", "31.01.2026"),
         ("yes", "12,50", "2026-01-31T10:00:00.1234567Z"),
         (None, "N/A", None)],
        "b string, n string, d string",
    )
    fmt = C.datetime_format(F.col("d"))
    got = df.select(
        C.boolean_value(F.col("b")).alias("b"),
        C.numeric_value(F.col("n")).alias("n"),
        fmt.alias("fmt"),
        C.datetime_value(F.col("d"), fmt).alias("ts"),
    ).collect()
    assert [r.b for r in got] == [True, False, None, None, None]
    assert [r.n for r in got] == [12.5, 12.5, 12.0, None, None]
    assert [r.fmt for r in got] == [6, 1, 2, 7, None]
    assert got[0].ts == dt.datetime(2026, 1, 31, 8, 0, 0, 120000)
    assert got[1].ts is None
    assert got[2].ts == dt.datetime(2026, 1, 31)
    assert got[3].ts == dt.datetime(2026, 1, 31, 10, 0, 0, 123456)


def test_epoch_seconds_round_down(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)], "t timestamp_ntz")
    assert df.select(C.epoch_seconds(F.col("t"))).first()[0] == -1
