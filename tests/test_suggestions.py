"""Suggested rules, their SQL, the catalog merge, back-tests and own aggregate rules."""

import math

from pyspark.sql import functions as F

from tidemark.functions.vocabulary import METRIC_NAMES
from tidemark.operators.sql_export import add_rule_sql
from tidemark.operators.stored_trees import score_with_leaves
from tidemark.plans import suggestions as S
from tidemark.sources import read_latest


def test_leaf_scores_against_plain_python(spark, tiny_dir):
    profiles = spark.read.parquet(f"{tiny_dir}/column_profiles.parquet").limit(20)
    leaves = spark.read.parquet(f"{tiny_dir}/rule_classifiers.parquet")
    expected = {}
    for p in profiles.collect():
        odds = {}
        for leaf in leaves.collect():
            reached = True
            for c in leaf.conditions:
                v = p[c.metric]
                if v is None or math.isnan(v):
                    reached &= c.or_missing
                else:
                    reached &= (c.above is None or v > c.above) and (c.up_to is None or v <= c.up_to)
            if reached:
                odds[leaf.rule_type] = odds.get(leaf.rule_type, 0.0) + leaf.leaf_value
        for rule, x in odds.items():
            expected.setdefault((p.table_name, p.column_name, rule), set()).add(round(1 / (1 + math.exp(-x)), 9))
    got = {}
    for r in score_with_leaves(profiles, leaves).collect():
        got.setdefault((r.table_name, r.column_name, r.rule_type), set()).add(round(r.confidence, 9))
    assert got == expected and len(METRIC_NAMES) == 32


def test_suggested_sql_runs_and_agrees(spark, tiny_dir):
    df = spark.read.parquet(f"{tiny_dir}/intake_records.parquet")
    rules = S.suggest_runnable_rules(spark, tiny_dir).collect()
    assert rules
    df.createOrReplaceTempView("intake_records")
    for r in rules:
        assert r.confidence > 0.5
        rate = spark.sql(r.validation_sql).first()["error_rate"]
        if r.rule_type in ("min_in_range", "max_in_range", "values_in_set"):
            assert rate == 0, r.column_name
        assert "rule_id" not in spark.sql(r.sample_sql).columns


def test_sql_of_sets_with_quotes(spark):
    df = spark.createDataFrame([("O'Brien",), ("a\\b",), ("x",)], "`odd name` string")
    learned = spark.createDataFrame(
        [("t", "odd name", "values_in_set", 1.0, None, None, ["O'Brien", "a\\b"])],
        "table_name string, column_name string, rule_type string, confidence double, rho_num double, rho_text string, rho_set array<string>",
    )
    df.createOrReplaceTempView("odd_table")
    rule = add_rule_sql(df, learned, "odd_table", ["odd name"]).first()
    assert spark.sql(rule.validation_sql).first()[0] == 1 / 3
    assert [r.value for r in spark.sql(rule.sample_sql).collect()] == ["x"]
    assert df.filter(F.expr(rule.violation_condition_sql)).count() == 1


def test_merge_keeps_hand_written_parameters(spark, tmp_path):
    df = spark.createDataFrame([(1.0, "x")], "amount double, status string")
    ddl = "rule_id long, table_name string, column_name string, rule_type string, rho_num double, rho_text string, rho_set array<string>, error_tolerance double"
    rows = [
        (1, "intake_records", "amount", "min_in_range", 5.0, None, None, 0.1),
        (2, "intake_records", "amount", "max_in_range", None, None, None, 0.2),
        (7, "intake_records", "gone", "min_in_range", None, None, None, 0.0),
    ]
    spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_path}/version=0")
    new = [("amount", "min_in_range", 0.0, None), ("amount", "max_in_range", 9.0, None), ("status", "values_in_set", None, ["x"])]
    new = spark.createDataFrame([("intake_records", c, t, n, None, s) for c, t, n, s in new], "table_name string, column_name string, rule_type string, rho_num double, rho_text string, rho_set array<string>")
    want = {(1, 5.0, None, 0.1), (2, 9.0, None, 0.2), (7, None, None, 0.0), (8, None, ("x",), 0.0)}
    for _ in range(2):  # a second merge changes nothing
        S.merge_suggestions(spark, df, str(tmp_path), new)
        merged = read_latest(spark, str(tmp_path), "version").collect()
        assert {(r.rule_id, r.rho_num, tuple(r.rho_set) if r.rho_set else None, r.error_tolerance) for r in merged} == want and len(merged) == 4


def test_backtest_of_small_batches(spark):
    rows = [(1, 1.0), (1, 3.0), (2, 2.0), (2, 4.0), (3, None), (3, 3.0), (4, 1.0)]
    df = spark.createDataFrame(rows, "batch_id int, x double")
    got = {(r.column_name, r.rule_type): tuple(r)[2:] for r in S.backtest(df, F.col("batch_id") <= 1, "batch_id", "t").collect()}
    assert got["x", "max_in_range"] == (3, 1, 0.5)
    assert got["x", "min_in_range"] == (3, 0, 0.0)
    assert got["x", "values_in_set"] == (3, 1, 1.0)
    assert got["x", "values_are_not_empty"] == (3, 1, 0.5)
    assert got["x", "avg_in_range"] == (3, 3, 1.0)
    assert ("x", "sum_in_range") not in got


def test_backtest_keeps_long_value_sets_in_rows(spark, monkeypatch):
    catalogs, validate = [], S.V.validate
    monkeypatch.setattr(S.V, "validate", lambda df, rules, group_by, catalog: catalogs.append(catalog) or validate(df, rules, group_by, catalog))
    rows = [(1, f"v{i}", "a") for i in range(1100)] + [(2, "v0", "a"), (2, "v0", "b"), (2, "new", "a"), (2, "new", "a"), (3, "v1", "a")]
    df = spark.createDataFrame(rows, "batch int, code string, kind string")
    got = {r.column_name: r for r in S.backtest(df, F.col("batch") <= 1, "batch", "t").filter("rule_type = 'values_in_set'").collect()}
    assert (got["code"].batches, got["code"].failed_batches, got["code"].max_error_rate) == (2, 1, 0.5)
    assert (got["kind"].failed_batches, got["kind"].max_error_rate) == (1, 0.25)
    assert catalogs[0].filter(F.size("rho_set") > 1).count() == 0
