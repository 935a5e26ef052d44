"""Scoring column profiles with boosted trees that are stored as a table of leaves.

Each leaf names its rule, what it adds to the rule's log-odds, and the conditions on metrics that lead to
it. A profile reaches a leaf when it meets all of its conditions. The leaves, whose number depends on the model and
not on the profiles, go to every task, and each task scores its profiles by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.vocabulary import METRIC_NAMES
from tidemark.session import find_package

STEP_CELLS = 20_000_000  # profiles times conditions looked at together


class Forest:
    """All leaves of all rules as flat arrays of conditions."""

    def __init__(self, leaves: list):
        leaves = sorted(leaves, key=lambda leaf: leaf.rule_type)
        self.rules = sorted({leaf.rule_type for leaf in leaves})
        self.rule_starts = np.searchsorted([leaf.rule_type for leaf in leaves], self.rules)
        self.values = np.array([leaf.leaf_value for leaf in leaves], float)
        always = ("", None, None, True)  # so that a leaf without conditions counts too
        steps = [(*always, k) for k in range(len(leaves))] + [(*c, k) for k, leaf in enumerate(leaves) for c in leaf.conditions]
        steps.sort(key=lambda step: step[-1])
        of = {name: k for k, name in enumerate(["", *METRIC_NAMES])}
        self.metric = np.array([of[s[0]] for s in steps], int)
        self.above = np.array([-np.inf if s[1] is None else s[1] for s in steps])
        self.no_floor = np.array([s[1] is None for s in steps], bool)  # minus infinity itself lies above no number
        self.up_to = np.array([np.inf if s[2] is None else s[2] for s in steps])
        self.or_missing = np.array([s[3] for s in steps], bool)
        self.leaf_starts = np.searchsorted([s[-1] for s in steps], np.arange(len(leaves)))

    def odds(self, metrics: np.ndarray) -> np.ndarray:
        """Log-odds per profile and rule; missing metrics are NaN."""
        out = []
        size = max(1, STEP_CELLS // max(1, len(self.metric)))
        for at in range(0, len(metrics), size):
            x = np.concatenate([np.full((len(metrics[at : at + size]), 1), np.nan), metrics[at : at + size]], 1)[:, self.metric]
            met = np.where(np.isnan(x), self.or_missing, ((x > self.above) | self.no_floor) & (x <= self.up_to))
            reached = np.logical_and.reduceat(met, self.leaf_starts, axis=1)
            out.append(np.add.reduceat(reached * self.values, self.rule_starts, axis=1))
        return np.concatenate(out)


def score_with_leaves(profiles: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(table_name, column_name, rule_type, confidence)`` for every profile and rule of ``leaves``.

    ``leaves`` has ``rule_type, leaf_value`` and ``conditions``, an array of (metric, above, up_to,
    or_missing): the metric lies above ``above`` and is at most ``up_to``, NULL meaning no limit. A metric
    that is NULL or NaN meets the condition only with ``or_missing``. Repeated profiles are scored once.
    """
    spark = profiles.sparkSession
    find_package(spark)
    forest = spark.sparkContext.broadcast(Forest(leaves.select("rule_type", "leaf_value", "conditions").collect()))
    nan = F.lit(float("nan"))
    metrics = F.array(*[F.coalesce(F.col(m).cast("double"), nan) for m in METRIC_NAMES])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = forest.value
        for rows in frames:
            if not len(rows) or not trees.rules:
                continue
            odds = trees.odds(np.stack(rows["metrics"]))
            keys = {name: rows[name].repeat(len(trees.rules)) for name in ("table_name", "column_name")}
            yield pd.DataFrame({**keys, "rule_type": np.tile(trees.rules, len(rows)), "confidence": 1 / (1 + np.exp(-odds.ravel()))})

    rows = profiles.select("table_name", "column_name", metrics.alias("metrics")).distinct()
    return rows.mapInPandas(score, "table_name string, column_name string, rule_type string, confidence double")
