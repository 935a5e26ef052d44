"""The 32 profile metrics on hand-computed fixtures, edge cases and laws."""

import datetime as dt
import math

import pytest

from tidemark.operators.profile import profile

NUM = [1.0, 2.0, 2.0, 4.0, 16.0, None]
TXT = ["abc", "abc", "ABC", "N/A", "", "a1", None]


def _profile_one(spark, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    rows = profile(df, "t").collect()
    assert len(rows) == 1
    return rows[0].asDict()


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_numeric_fixture(spark):
    p = _profile_one(spark, NUM, "num double")
    assert p["semantic_dtype"] == "numeric"
    assert (p["row_count"], p["property_count"], p["absent_property"]) == (6, 5, 1)
    assert p["value_present"] == approx(5 / 6) and p["value_absent"] == approx(1 / 6)
    assert (p["unique_pattern_count"], p["unique_values_count"]) == (2, 4)
    assert (p["top_value_counts"], p["bottom_value_counts"], p["top_pattern_counts"], p["bottom_pattern_counts"]) == (2, 1, 4, 1)
    assert p["discrete_entropy"] == approx(1.921928)
    assert p["unique_values"] == approx(0.8)
    assert p["mean"] == approx(5) and p["sum"] == approx(25) and p["median"] == approx(2)
    assert p["std_dev"] == approx(5.585696) and p["mode"] == approx(2)
    assert p["min"] == approx(1) and p["max"] == approx(16)
    assert p["pearson_skewness"] == approx(1.611258)
    assert p["geometric_mean"] == approx(3.031433)
    assert p["variance"] == approx(31.2)
    for name in ("empty_property", "average_string_length", "trivial_values", "min_timestamp", "max_timestamp"):
        assert p[name] is None


def test_string_fixture(spark):
    p = _profile_one(spark, TXT, "txt string")
    assert p["semantic_dtype"] == "string"
    assert (p["row_count"], p["property_count"], p["absent_property"]) == (7, 6, 1)
    assert (p["unique_pattern_count"], p["unique_values_count"]) == (5, 5)
    assert (p["top_value_counts"], p["bottom_value_counts"], p["top_pattern_counts"], p["bottom_pattern_counts"]) == (2, 1, 2, 1)
    assert p["discrete_entropy"] == approx(2.251629)
    assert p["unique_values"] == approx(5 / 6)
    assert p["empty_property"] == 1
    assert p["average_string_length"] == approx(14 / 6)
    assert (p["string_length_min"], p["string_length_max"]) == (0, 3)
    assert p["lower_case_strings"] == approx(0.5)
    assert p["upper_case_strings"] == approx(1 / 3)
    assert p["trivial_values"] == approx(1 / 6)
    assert p["mean"] is None and p["min_timestamp"] is None


@pytest.mark.parametrize(
    "values, metric, expected",
    [
        ([0.0, 4.0], "geometric_mean", 0.0),
        ([-1.0, 4.0], "geometric_mean", 4.0),
        ([7.0, 7.0], "pearson_skewness", None),
        ([3.0, 3.0, 1.0, 1.0, 2.0], "mode", 1.0),
        ([0.1, 0.1, 0.1], "std_dev", 0.0),
    ],
)
def test_numeric_edges(spark, values, metric, expected):
    p = _profile_one(spark, values, "x double")
    if expected is None:
        assert p[metric] is None
    else:
        assert p[metric] == approx(expected)


def test_datetime_and_nan(spark):
    p = _profile_one(spark, [dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(2026, 1, 1), None], "t timestamp_ntz")
    assert p["semantic_dtype"] == "datetime" and p["min_timestamp"] == -1 and p["max_timestamp"] == 1767225600
    q = _profile_one(spark, [1.0, float("nan"), None], "x double")
    assert (q["property_count"], q["absent_property"]) == (1, 2)


def test_all_null_column_is_boolean_and_empty_table(spark):
    p = _profile_one(spark, [None, None], "s string")
    assert p["semantic_dtype"] == "boolean" and p["unique_values_count"] == 0 and p["discrete_entropy"] == 0.0
    empty = profile(spark.createDataFrame([], "a bigint, b string"), "t").collect()
    assert {r.column_name: (r.row_count, r.value_present) for r in empty} == {"a": (0, None), "b": (0, None)}


def test_profile_laws_and_partitioning(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/intake_records.parquet")
    one = {r.column_name: r.asDict() for r in profile(df, "intake_records").collect()}
    many = {r.column_name: r.asDict() for r in profile(df.repartition(7), "intake_records").collect()}
    assert set(one) == set(f.name for f in df.schema.fields)
    for name, p in one.items():
        assert p["property_count"] + p["absent_property"] == p["row_count"]
        assert 0 <= p["discrete_entropy"] <= (math.log2(p["unique_values_count"]) + 1e-9 if p["unique_values_count"] else 0.0)
        assert p["unique_pattern_count"] <= p["unique_values_count"] or p["unique_values_count"] == 0
        for k, v in p.items():
            w = many[name][k]
            if isinstance(v, float):
                assert w == pytest.approx(v, rel=1e-9, abs=1e-9), (name, k)
            else:
                assert w == v, (name, k)


def test_shares_are_zero_not_null(spark):
    p = _profile_one(spark, ["ABC", "DEF"], "s string")
    assert p["lower_case_strings"] == 0.0 and p["trivial_values"] == 0.0 and p["upper_case_strings"] == 1.0
