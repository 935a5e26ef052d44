"""Hard negatives against scoring all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def invented_vectors():
    """Made-up vectors: clusters, copies of a single one, zero and unusable ones, two lengths."""
    r = np.random.default_rng(3)
    centres = r.standard_normal((5, 12))
    rows = [(k, (centres[k % 5] + 0.4 * r.standard_normal(12)).tolist(), k % 4, "x") for k in range(300)]
    rows += [(1000 + k, rows[10][1], k % 3, "x") for k in range(150)] + [(2000 + k, r.standard_normal(3).tolist(), k % 2, "x") for k in range(40)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    return rows + [(3000 + k, v, 0, "x") for k, v in enumerate(odd)] + [(4000, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (4010, [-1.0] * 12, 3, "x")]


def by_hand(rows, positives=5, negatives=3, low=50, high=95):
    whole = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v], label) for i, v, label, _ in rows if i is not None and v and label is not None and None not in v and np.isfinite(v).all()]
    out = []
    for i, u, label in (row for row in whole if row[0] % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(u, v)), j, other) for j, v, other in whole if j != i and len(u) == len(v))
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -positive <= 100 * -s[0] <= high * -positive][:negatives]
            out += [(i, p, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(fits, 1)]
    return out


@pytest.mark.parametrize("sizes", [(1024, 1 << 20), (7, 900)])
def test_hard_negatives_against_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(hn, "GROUP_ANCHORS", sizes[0])
    monkeypatch.setattr(hn, "PART_VALUES", sizes[1])
    rows = invented_vectors()
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = by_hand(rows)
    assert len(expected) > 300
    assert sorted(map(tuple, found)) == sorted(expected)


def test_walk_stops_before_the_end_of_the_list():
    r = np.random.default_rng(1)
    anchors, candidates = r.standard_normal((40, 8)) * 0.05 + 1, r.standard_normal((5000, 8))
    order, bounds = hn.shared_list(anchors, candidates, np.arange(5000))
    scores, length = anchors @ candidates[order].T, np.sqrt((anchors**2).sum(1))
    assert (scores <= length[:, None] * bounds).all()
    tenth = np.sort(scores, 1)[:, -10]
    assert (length * bounds[1000] < tenth).all()


def test_no_anchors_and_no_rows(spark):
    vectors = spark.createDataFrame(invented_vectors(), SCHEMA)
    assert hn.hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
    assert hn.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
