"""Signed zeros, sessions outside UTC, impossible offsets, and value sets of any length."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators.profile import profile, value_counts


def test_signed_zeros_are_one_value(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, -0.0, 5.0, 5.0, 7.0)], "x double")
    row = profile(df, "t").first()
    assert (row["mode"], row["unique_values_count"]) == (0.0, 3)


def test_wall_clock_times_do_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # New York's clocks skip this time
        df = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' t union all select timestamp_ntz'1969-12-31 23:59:58.5'")
        rows = {tuple(r) for r in df.select(C.timestamp_text(F.col("t")), C.epoch_seconds(F.col("t"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == {("2026-03-08 02:30:00.000000", 1772937000), ("1969-12-31 23:59:58.500000", -2)}


def test_impossible_offsets_are_null(spark):
    texts = ["2026-01-31 10:00:00.12+99:99", "2026-01-31 10:00:00.12+02:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.timestamp_text(C.datetime_value(F.col("t"), F.lit(6)))).collect()]
    assert got == [None, "2026-01-31 08:00:00.120000"]


def test_long_texts_are_profiled_by_digest(spark):
    # Made-up texts: long ones that repeat or differ in their last letter, long numbers and padded dates.
    plain = ["x" * 99 + "a", "x" * 99 + "b", "x" * 99 + "a", "X" * 120, "Aé" * 60, "short", None, ""]
    numbers = ["0" * 90 + "7", "7", " " * 80 + "7 ", "-0", "0", "5", "5", "9"]
    df = spark.createDataFrame(list(zip(plain, numbers)), "plain string, numbers string")
    rows = {r.column_name: r for r in profile(df, "t").collect()}
    p, n = rows["plain"], rows["numbers"]
    assert (p.semantic_dtype, p.unique_values_count, p.top_value_counts, p.unique_pattern_count, p.top_pattern_counts) == ("string", 6, 2, 5, 3)
    assert (p.string_length_min, p.string_length_max, p.average_string_length) == (0, 120, (3 * 100 + 120 + 120 + 5) / 7)
    assert (p.lower_case_strings, p.upper_case_strings, p.empty_property) == (4 / 7, 1 / 7, 1)
    assert (n.semantic_dtype, n.unique_values_count, n.mode, n.median, n.max) == ("numeric", 4, 7.0, 6.0, 9.0)
    counts = value_counts(df, "t", whole_texts=False)
    assert counts.filter(F.col("long").isNotNull()).count() == 4
    assert counts.filter(F.length("txt") > 64).count() == 2  # only the two long numbers stay


def test_signed_zeros_in_texts_are_one_number(spark):
    row = profile(spark.createDataFrame([("0",), ("-0",), ("5",), ("5",), ("7",)], "x string"), "t").first()
    assert (row.unique_values_count, row.mode, row.top_value_counts) == (3, 0.0, 2)
