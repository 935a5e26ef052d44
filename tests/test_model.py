"""Boosted trees against signals they must learn, their leaves against their own scores, and the search."""

import random

import numpy as np
import pytest

from tidemark.functions.vocabulary import METRIC_NAMES
from tidemark.operators.boosting import TreeParams, boost, cut_into_bins

METRICS = ", ".join(f"{m} double" for m in METRIC_NAMES)


def _synthetic(spark, n=240, seed=3):
    # Made-up profiles for the test: one rule suits columns with many distinct values, one columns without a mean.
    rng = random.Random(seed)
    rows, targets = [], []
    for i in range(n):
        metrics = {m: rng.uniform(0, 1) for m in METRIC_NAMES}
        metrics["unique_values"] = rng.uniform(0.6, 1.0) if i % 2 else rng.uniform(0.0, 0.4)
        metrics["mean"] = None if i % 3 == 0 else float("nan") if i % 3 == 1 and i % 5 == 0 else metrics["mean"]
        rows.append((f"t{i // 4}", f"c{i}", *[metrics[m] for m in METRIC_NAMES]))
        targets.append((f"t{i // 4}", f"c{i}", "values_are_unique", i % 2))
        targets.append((f"t{i // 4}", f"c{i}", "matches_pattern", int(metrics["mean"] is None or metrics["mean"] != metrics["mean"])))
        targets.append((f"t{i // 4}", f"c{i}", "values_are_empty", 0))
    profiles = spark.createDataFrame(rows, f"table_name string, column_name string, {METRICS}")
    return profiles, spark.createDataFrame(targets, "table_name string, column_name string, rule_type string, target int")


def test_a_first_tree_against_trying_every_split():
    r = np.random.default_rng(0)
    x, y = r.integers(0, 9, (60, 3)).astype(float), r.integers(0, 2, 60).astype(float)
    x[::7, 1] = np.nan
    weights, l2 = r.random(60) + 0.5, 0.7
    share = (weights * y).sum() / weights.sum()
    g, h = weights * (share - y), weights * share * (1 - share)
    gain = lambda side: g[side].sum() ** 2 / (h[side].sum() + l2)
    best = 0
    for column in x.T:
        for cut in np.unique(column[~np.isnan(column)]):
            for missing in (False, True):
                left = np.where(np.isnan(column), missing, column <= cut)
                if 8 <= left.sum() <= 52:
                    best = max(best, gain(left) + gain(~left))
    params = TreeParams(num_leaves=2, min_child_samples=8, lambda_l2=l2, learning_rate=1.0, n_estimators=1)
    odds, start, _ = boost(cut_into_bins(x), y[None], weights, np.ones(60, bool), params)
    added = odds[0] - start[0]
    sides = [added == value for value in np.unique(added)]
    assert len(sides) == 2 and sum(gain(side) for side in sides) == pytest.approx(best, rel=1e-4)
    assert all(added[side][0] == pytest.approx(-g[side].sum() / (h[side].sum() + l2), rel=1e-4) for side in sides)


def test_rows_that_do_not_teach_are_only_scored():
    r = np.random.default_rng(1)
    x, y = r.standard_normal((300, 4)), r.integers(0, 2, (2, 300)).astype(float)
    teaches = np.arange(300) % 3 > 0
    rows, params = cut_into_bins(x), TreeParams(num_leaves=6, n_estimators=5, min_child_samples=5)
    changed = np.where(teaches, y, 1 - y)
    assert (boost(rows, y, np.ones(300), teaches, params)[0] == boost(rows, changed, np.ones(300), teaches, params)[0]).all()
