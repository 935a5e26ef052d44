"""Votes, overlaps, the label model, splits, folds and the Hamming loss on small corpora."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import labeling as LB

PROFILE_DDL = "table_name string, column_name string, semantic_dtype string"


def test_votes_bands_and_unknown_clusters(spark):
    # Made-up cluster assignments covering every band edge and a column without a cluster.
    profiles = spark.createDataFrame([("t", f"c{i}", "numeric") for i in range(6)], PROFILE_DDL)
    kmeans = spark.createDataFrame(
        [("t", "c0", "numeric_0", 0.8), ("t", "c1", "numeric_0", 0.5), ("t", "c2", "numeric_0", 0.49),
         ("t", "c3", "string_0", 0.9), ("t", "c4", "numeric_-1", 0.9)],
        "table_name string, column_name string, kmeans_cluster string, kmeans_confidence double",
    )
    dbscan = spark.createDataFrame([], "table_name string, column_name string, dbscan_cluster string, dbscan_confidence double")
    cmap = spark.createDataFrame([("kmeans", "numeric", 0, "min_in_range")], "algorithm string, cluster_type string, cluster_id int, rule_type string")
    votes = LB.vote_matrix(LB.attach_clusters(profiles, kmeans, dbscan), LB.cluster_rule_lookup(kmeans, dbscan, cmap))
    got = {r.column_name: (r.kmeans_high, r.kmeans_mid) for r in votes.filter(F.col("rule_type") == "min_in_range").collect()}
    assert got == {"c0": (1, -1), "c1": (-1, 1), "c2": (-1, -1), "c3": (-1, -1), "c4": (-1, -1), "c5": (-1, -1)}
    assert votes.count() == 6 * 13
    lookup = {r.cluster: r.rules for r in LB.cluster_rule_lookup(kmeans, dbscan, cmap).collect()}
    assert lookup["numeric_0"] == ["min_in_range"] and lookup["numeric_-1"] == []


def test_cluster_members_are_not_held_whole_by_any_task(spark):
    profiles = spark.createDataFrame([("t", "a", "numeric"), ("t", "a", "numeric"), ("t", "b", "string")], PROFILE_DDL)
    sides = [spark.createDataFrame([("t", "a", f"numeric_{k}", 0.5) for k in range(n)], f"table_name string, column_name string, {a}_cluster string, {a}_confidence double") for a, n in (("kmeans", 3), ("dbscan", 1))]
    attached = LB.attach_clusters(profiles, *sides)
    assert attached.count() == 2 * 3 + 1
    attached.collect()
    assert "BroadcastHashJoin" not in attached._jdf.queryExecution().executedPlan().toString()


def test_overlaps_symmetric_and_label_model(spark):
    rows = []
    for i in range(40):
        kh = 1 if i % 4 == 0 else -1
        km = 1 if i % 4 == 1 else -1
        dh = 1 if i % 2 == 0 else -1
        rows.append(("t", f"c{i}", "min_in_range", kh, km, dh, -1))
    votes = spark.createDataFrame(rows, "table_name string, column_name string, rule_type string, kmeans_high int, kmeans_mid int, dbscan_high int, dbscan_mid int")
    ov = {(r.voter_a, r.voter_b): r.share for r in LB.vote_overlaps(votes).collect()}
    assert len(ov) == 16
    for (a, b), s in ov.items():
        assert s == pytest.approx(ov[(b, a)])
    assert ov[("kmeans_high", "kmeans_mid")] == 0.0
    assert ov[("kmeans_high", "kmeans_high")] == pytest.approx(0.25)
    model = LB.fit_label_model(LB.vote_overlaps(votes))
    assert model.count() == 4
    labels = {r.column_name: r for r in LB.weak_labels(votes, model).collect()}
    assert labels["c3"].label == -1 and labels["c3"].prob == 0.5
    assert labels["c0"].label == 1 and labels["c0"].prob > 0.5


def _numpy_fit(o, epochs=500, step=0.01):
    import numpy as np

    o = np.array(o, dtype=float)
    diag = np.diag(o).copy()
    mu = np.clip(np.stack([0.6 * diag, 1.4 * diag], axis=1), 0.001, 0.999)
    off = ~np.eye(len(o), dtype=bool)
    for _ in range(epochs):
        resid = np.where(off, 0.5 * mu @ mu.T - o, 0.0)
        grad = 2.0 * resid @ mu + (0.5 * mu.sum(axis=1) - diag)[:, None]
        mu = np.clip(mu - step * grad, 0.001, 0.999)
    return mu


def test_label_model_matches_a_numpy_fit(spark):
    o = [[0.3, 0.0, 0.1, 0.05], [0.0, 0.2, 0.04, 0.02], [0.1, 0.04, 0.25, 0.0], [0.05, 0.02, 0.0, 0.15]]
    rows = [("r", a, b, o[i][j]) for i, a in enumerate(LB.VOTERS) for j, b in enumerate(LB.VOTERS)]
    overlaps = spark.createDataFrame(rows, "rule_type string, voter_a string, voter_b string, share double")
    got = {r.voter: (r.mu_neg, r.mu_pos) for r in LB.fit_label_model(overlaps).collect()}
    want = _numpy_fit(o)
    for j, v in enumerate(LB.VOTERS):
        assert got[v] == pytest.approx(tuple(want[j]), rel=1e-9, abs=1e-12)
