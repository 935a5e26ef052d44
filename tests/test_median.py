"""The radix-select exact median against numpy on awkward inputs."""

import random

import numpy as np
import pytest

from tidemark.operators.median import exact_median, radix_median


def _cases():
    rng = random.Random(7)
    yield [5.0]
    yield [1.0, 2.0]
    yield [0.0, -0.0, 0.0, 3.0]
    yield [-5.5, -5.5, -1e-300, 2e-308, 1e308, -1e308, 7.0]
    yield [float("-inf"), 1.0, 2.0, float("inf"), 3.0]
    yield [rng.lognormvariate(3, 2) * rng.choice([-1, 1]) for _ in range(2001)]
    yield [1.0] * 500 + [2.0] * 499
    yield [1 + i * 2**-40 for i in range(300)] + [1 + 2**-52 * k for k in range(50)]


@pytest.mark.parametrize("values", list(_cases()))
def test_median_matches_numpy(spark, values):
    df = spark.createDataFrame([("k", v) for v in values] + [("k", None)], "key string, x double")
    want = np.median(np.array(values))
    assert exact_median(df, ["key"], "x").first()["median"] == want
    assert radix_median(df, ["key"], "x").first()["median"] == want


def test_weighted_and_many_keys(spark):
    rows = [("a", 1.0, 3), ("a", 10.0, 1), ("b", -2.0, 2), ("b", 4.0, 2)]
    df = spark.createDataFrame(rows, "key string, x double, n bigint")
    for fn in (exact_median, radix_median):
        got = {r.key: r.median for r in fn(df, ["key"], "x", "n").collect()}
        assert got == {"a": 1.0, "b": 1.0}
