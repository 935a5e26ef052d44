"""Profiles stay cheap on large tables: nothing is sorted by column, and no step is computed twice."""

from pyspark.sql import functions as F

from tidemark.operators import profile as P
from tidemark.operators.types import semantic_of, type_mask
from tidemark.plans import profiling


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_need_no_sorted_values(spark):
    counts = P.value_counts(spark.createDataFrame([(1.0, "a"), (2.0, "b")], "x double, y string"), "t", whole_texts=False)
    assert "Sort" not in _plan(P._key_metrics(P.coerce_counts(counts, P.types_from_counts(counts), True)))


def test_coerced_counts_are_computed_once(spark, data_dir):
    plan = _plan(profiling._coerced_counts(spark, data_dir))
    assert "FileScan" in plan and "Aggregate" not in plan and "Exchange" not in plan


def test_a_profile_read_again_is_not_computed_again(spark):
    plan = _plan(P.profile(spark.createDataFrame([(1.0, "a")], "x double, y string"), "t"))
    assert "Join" not in plan and "Aggregate" not in plan


def test_values_of_wide_tables_are_counted_a_few_columns_at_a_time(spark):
    df = spark.range(3).selectExpr(*[f"id * {i} as c{i}" for i in range(14)])
    counts = P.value_counts(df, "t")
    assert _plan(counts).count("Generate inline") >= 3
    assert counts.filter("n > 0").groupBy("column_name").count().count() == 14
    assert counts.filter("column_name = 'c0' and n > 0").collect()[0].n == 3


def test_types_of_texts_that_look_alike(spark):
    texts = {" T\n": "boolean", "faLse": "boolean", "tru": "string", "\t-.5e3 ": "numeric", "": "numeric", "2024-01-05": "datetime", "05.01.2024": "datetime", ":1": "string", "ı": "string"}
    rows = spark.createDataFrame([(t,) for t in texts], "txt string").select("txt", type_mask(F.col("txt")).alias("mask")).collect()
    assert {r.txt: semantic_of("string", r.mask)[0] for r in rows} == texts
