"""Cluster descriptions, suggestions for stored profiles and their agreement with labels, against plain Python."""

import math

import numpy as np

from tidemark.functions.vocabulary import METRIC_NAMES, PROFILE_DDL
from tidemark.operators.labeling import describe_clusters
from tidemark.operators.median import exact_quantiles
from tidemark.operators.stored_trees import score_with_leaves
from tidemark.plans.suggestions import suggest_for_corpus


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"one": [4.0], "two": [1.0, 2.0], "many": [*rng.lognormal(3, 2, 500), *[-7.5] * 300]}
    df = spark.createDataFrame([(k, float(x)) for k, v in groups.items() for x in v] + [("none", None), ("one", float("nan"))], "k string, x double")
    shares = {"low": 0.1, "q1": 0.25, "q3": 0.75}
    for limit in (1 << 22, 0):
        found = {r.k: r for r in exact_quantiles(df, ["k"], "x", shares, direct_limit=limit).collect()}
        assert set(found) == set(groups)
        for k, values in groups.items():
            for name, share in shares.items():
                assert math.isclose(found[k][name], np.quantile(values, share), rel_tol=1e-12), (k, name)


def test_describe_clusters(spark):
    # Made-up profiles: a repeated row, a metric that failed, and a column in two clusters.
    metrics = {"a": 1.0, "b": 4.0, "c": float("nan"), "d": None}
    base = {name: None for name in ("dtype", *METRIC_NAMES)}
    rows = [{**base, "table_name": "t", "column_name": c, "semantic_dtype": "numeric", "mean": m} for c, m in metrics.items()]
    profiles = spark.createDataFrame([*rows, rows[0]], PROFILE_DDL)
    kmeans = spark.createDataFrame([("t", "a", "numeric_0"), ("t", "a", "numeric_0"), ("t", "b", "numeric_0"), ("t", "c", "numeric_1"), ("t", "x", "numeric_2"), ("t", "b", None)], "table_name string, column_name string, kmeans_cluster string")
    dbscan = spark.createDataFrame([("t", "b", "numeric_-1"), ("t", "b", "other_0")], "table_name string, column_name string, dbscan_cluster string")
    out = describe_clusters(profiles, kmeans, dbscan)
    assert out.count() == 4 * len(METRIC_NAMES)
    found = {(r.algorithm, r.cluster): tuple(r)[3:] for r in out.filter("metric = 'mean'").collect()}
    assert found == {
        ("kmeans", "numeric_0"): (3, 3, 1.0, 1.0, 2.5, 1.0), ("kmeans", "numeric_1"): (1, 0, None, None, None, 1.0),
        ("dbscan", "numeric_-1"): (1, 1, 4.0, 4.0, 4.0, 1.0), ("dbscan", "other_0"): (1, 1, 4.0, 4.0, 4.0, None),
    }


def test_corpus_suggestions_take_the_highest_confidence(spark, tiny_dir):
    scores = score_with_leaves(*[spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("column_profiles", "rule_classifiers")])
    best = {}
    for r in scores.collect():
        key = tuple(r)[:3]
        best[key] = max(best.get(key, 0), round(r.confidence, 12))
    found = {tuple(r)[:3]: round(r.confidence, 12) for r in suggest_for_corpus(spark, tiny_dir).collect()}
    assert found and found == {k: v for k, v in best.items() if v > 0.5}
