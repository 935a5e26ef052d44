"""Jobs without oracle SQL, checked against brute-force recomputation on the small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators.catalog import usable_rules
from tidemark.operators.profile import profile
from tidemark.plans import profiling, validation


@pytest.fixture(scope="module")
def intake(spark, tiny_dir):
    df = spark.read.parquet(f"{tiny_dir}/intake_records.parquet")
    catalog = spark.read.parquet(f"{tiny_dir}/rule_specs.parquet")
    return df, catalog, usable_rules(df, catalog, "intake_records")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_slices_equal_profiles_of_each_slice(spark, tiny_dir, intake):
    df, _, _ = intake
    slices = profiling.profile_slices(spark, tiny_dir)
    feed = df.select("feed_name").first()[0]
    want = {r.column_name: r.asDict() for r in profile(df.filter(F.col("feed_name") == feed), f"intake_records_{feed}").collect()}
    got = {r.column_name: r.asDict() for r in slices.filter(F.col("table_name") == f"intake_records_{feed}").collect()}
    assert want.keys() == got.keys()
    for col, row in want.items():
        for k, v in row.items():
            assert (_close(v, got[col][k]) if isinstance(v, float) else v == got[col][k]), (col, k)


def test_batch_checks_match_pandas(spark, tiny_dir, intake):
    df, _, _ = intake
    pdf = df.select("batch_id", "amount").toPandas()
    pdf["amount"] = pdf["amount"].where(~pdf["amount"].isna())
    got = {(r.batch_id, r.rule_type): r for r in validation.learn_and_check_batches(spark, tiny_dir).collect()}
    by = {b: g["amount"].dropna().to_numpy() for b, g in pdf.groupby("batch_id")}
    rows = pdf.groupby("batch_id").size().to_dict()
    for b in sorted(by):
        prev = by.get(b - 1)
        if prev is None or len(prev) == 0:
            assert (b, "min_in_range") not in got
            continue
        cur = by[b]
        lo = float(prev.min())
        assert got[(b, "min_in_range")].rho == lo
        assert _close(got[(b, "min_in_range")].error_rate, float((cur < lo).sum()) / rows[b])
        assert _close(got[(b, "median_in_range")].rho, float(np.median(prev)))
        if len(cur):
            assert _close(got[(b, "avg_in_range")].actual, float(cur.mean()))


def test_approximations_within_bounds(spark, tiny_dir, intake):
    df, _, _ = intake
    approx = {(r.batch_id, r.column_name): r.approx_distinct for r in validation.approx_distinct_values(spark, tiny_dir).collect()}
    exact = df.groupBy("batch_id").agg(F.countDistinct("account_ref").alias("account_ref"), F.countDistinct("email").alias("email")).collect()
    for r in exact:
        for c in ("account_ref", "email"):
            d = r[c]
            assert abs(approx[(r.batch_id, c)] - d) <= 0.05 * d
    med = validation.approx_median_check(spark, tiny_dir).first()
    values = np.sort(df.select(F.when(~F.isnan("amount"), F.col("amount")).alias("a")).dropna().toPandas()["a"].to_numpy())
    ranks = np.nonzero(values == med.actual)[0]
    assert any(abs(r + 1 - len(values) / 2) <= 0.01 * len(values) + 1 for r in ranks)


def test_catalog_merge_is_idempotent(spark, tiny_dir, intake):
    df, _, _ = intake
    from tidemark.session import run_folder
    from tidemark.sources import read_latest, write_version

    stored = run_folder(spark, "catalog_test")
    write_version(spark.read.parquet(f"{tiny_dir}/rule_specs.parquet"), stored, "version", 0)
    validation.merge_bounds(spark, df, stored, ["amount", "quantity"])
    once = read_latest(spark, stored, "version").drop("rule_id").collect()
    validation.merge_bounds(spark, df, stored, ["amount", "quantity"])
    twice = read_latest(spark, stored, "version").drop("rule_id").collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    assert len(once) == spark.read.parquet(f"{tiny_dir}/rule_specs.parquet").count() + 1
