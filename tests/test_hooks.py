"""Caller-supplied metrics, rule types and voters."""

from pyspark.sql import functions as F
from tidemark.operators import labeling as LB
from tidemark.operators.profile import profile

CATALOG_DDL = (
    "rule_id bigint, table_name string, column_name string, rule_type string, rho_num double, "
    "rho_text string, rho_set array<string>, error_tolerance double"
)


def test_extra_metrics_join_the_profile(spark):
    df = spark.createDataFrame([(float(i), f"s{i}") for i in range(1, 11)], "x double, s string")
    extra = {"numeric": {"p90": lambda c: F.percentile_approx(c, 0.9)}, "any": {"non_null": lambda c: F.count(c)}}
    rows = {r.column_name: r for r in profile(df, "t", extra=extra).collect()}
    assert rows["x"].p90 == 9.0 and rows["s"].p90 is None
    assert rows["x"].non_null == 10.0 and rows["s"].non_null == 10.0


def test_extra_voter(spark):
    profiles = spark.createDataFrame([("t", "a", "numeric"), ("t", "b", "string")], "table_name string, column_name string, semantic_dtype string")
    empty_k = spark.createDataFrame([], "table_name string, column_name string, kmeans_cluster string, kmeans_confidence double")
    empty_d = spark.createDataFrame([], "table_name string, column_name string, dbscan_cluster string, dbscan_confidence double")
    cmap = spark.createDataFrame([], "algorithm string, cluster_type string, cluster_id int, rule_type string")
    attached = LB.attach_clusters(profiles, empty_k, empty_d)
    extra = {"numeric_bounds": (F.col("semantic_dtype") == "numeric") & (F.col("rule_type") == "min_in_range")}
    votes = LB.vote_matrix(attached, LB.cluster_rule_lookup(empty_k, empty_d, cmap), extra_voters=extra)
    fired = [(r.column_name, r.rule_type) for r in votes.filter(F.col("numeric_bounds") == 1).collect()]
    assert fired == [("a", "min_in_range")]
