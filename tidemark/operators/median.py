"""Exact medians of many keys at once, without buffering a key's values in one task.

Spark's exact ``median`` keeps every distinct value of a group in one aggregation buffer, so a
column with billions of distinct values would sit in one task. Here the median is found by a
three-level radix selection instead:

1. every value gets an order-preserving coarse bucket (sign, binary exponent, top 10 mantissa
   bits); counts per bucket are summed with map-side combining, and a running sum per key
   over its at most ~2 million occupied buckets finds the bucket holding each middle rank;
2. rows of the chosen buckets are re-bucketed on the next 20 mantissa bits the same way;
3. the few values left (at most 2^22 per key) are ranked exactly.

Each level is a plain aggregation, a bounded window and a join with a table of two rows per
key. Weights let the input be a frequency table ``(key, value, count)`` as well as raw rows.
The lower and upper middle values are averaged, so an even count gives the mean of the two.
Other quantiles are found the same way, from the two ranks next to their position.

Only bucket counts and the values of the chosen buckets are ever shuffled; for these, the rows
are read a second time. When no chosen level-1 bucket holds more than ``DIRECT_LIMIT`` distinct
values (the bound the last level guarantees), they are ranked directly and the middle level is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

_COARSE_BITS = 1 << 10
_FINE_BITS = 1 << 20
DIRECT_LIMIT = 1 << 22


def _buckets(x: Column) -> tuple[Column, Column, Column]:
    """(class, level-1 bucket, level-2 bucket), lexicographically non-decreasing in x."""
    a = F.abs(x)
    e = F.least(F.greatest(F.floor(F.log2(a)), F.lit(-1022)), F.lit(1023))
    m = a / F.pow(F.lit(2.0), e)
    scaled = (m - F.lit(1.0)) * F.lit(float(_COARSE_BITS))
    b1 = F.floor(scaled)
    b2 = F.floor((scaled - b1) * F.lit(float(_FINE_BITS)))
    finite = ~F.isnan(x) & (a != F.lit(float("inf")))
    cls = (
        F.when(x == F.lit(float("-inf")), F.lit(0))
        .when(x < 0, F.lit(1))
        .when(x == 0, F.lit(2))
        .when(finite, F.lit(3))
        .otherwise(F.lit(4))
    )
    neg = x < 0
    level1 = F.when(finite & (x != 0), F.when(neg, -(e * 4096 + b1)).otherwise(e * 4096 + b1)).otherwise(F.lit(0))
    level2 = F.when(finite & (x != 0), F.when(neg, -b2).otherwise(b2)).otherwise(F.lit(0))
    return cls, level1.cast("bigint"), level2.cast("bigint")


def _pick(counts: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """Rows of ``counts`` (part..., target, order..., c) whose running-sum interval holds the target."""
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("c").over(w))
    return ranked.filter((F.col("_cum") - F.col("c") < F.col("target")) & (F.col("target") <= F.col("_cum")))


def _targets(totals: DataFrame, keys: list[str], shares: list[float]) -> DataFrame:
    """The ranks next to each share's position among ``_n`` values, and how much each counts (``part``)."""
    ranks = []
    for k, share in enumerate(shares):
        at = (F.col("_n") - 1) * F.lit(float(share))
        ranks.append(F.struct(F.lit(2 * k).alias("tid"), (F.floor(at) + 1).alias("target"), (1 - (at - F.floor(at))).alias("part")))
        ranks.append(F.struct(F.lit(2 * k + 1).alias("tid"), (F.floor(at) + 2).alias("target"), (at - F.floor(at)).alias("part")))
    return totals.select(*keys, F.inline(F.filter(F.array(*ranks), lambda r: r["part"] > 0)))


def _interpolate(sel: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    of = lambda k: F.sum(F.when(F.floor(F.col("tid") / 2) == k, F.col("part") * F.col("_x")))
    return sel.groupBy(*keys).agg(*[of(k).alias(name) for k, name in enumerate(names)])


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    weight: str | None = None,
    small_keys: bool = False,
    direct_limit: int = DIRECT_LIMIT,
) -> DataFrame:
    """``(keys..., names...)``, interpolated linearly, for every key with at least one non-null value.

    ``quantiles`` maps each result column to its share, 0.5 being the median. ``value`` must be a double column; NULL and NaN values are ignored. ``weight`` is an
    optional count column (a frequency table). ``small_keys`` says the number of keys is known
    to be small, so the two-rows-per-key selection tables may be broadcast. Values of the chosen
    coarse buckets are ranked directly when no key has more than ``direct_limit`` of them, else refined once more.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    freq = df.select(*keys, F.col(value).cast("double").alias("_x"), w.alias("_w")).filter(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    cls, l1, l2 = _buckets(F.col("_x"))
    base = freq.select(*keys, "_x", "_w", cls.alias("_c0"), l1.alias("_c1"), l2.alias("_c2"))

    def maybe_small(t: DataFrame) -> DataFrame:
        return F.broadcast(t) if small_keys else t

    lvl1 = cut_lineage(base.groupBy(*keys, "_c0", "_c1").agg(F.sum("_w").alias("c")))
    targets = _targets(lvl1.groupBy(*keys).agg(F.sum("c").alias("_n")), keys, list(quantiles.values()))
    sel1 = _pick(lvl1.join(maybe_small(targets), keys), keys + ["tid"], ["_c0", "_c1"]).select(
        *keys, "tid", "part", "_c0", "_c1", (F.col("target") - (F.col("_cum") - F.col("c"))).alias("target")
    )
    near = base.join(maybe_small(sel1), keys + ["_c0", "_c1"])
    cand = cut_lineage(near.groupBy(*keys, "tid", "part", "target", "_c0", "_c1", "_c2", "_x").agg(F.sum("_w").alias("_w")))
    widest = cand.groupBy(*keys, "tid").count().agg(F.max("count")).first()[0] or 0
    if widest > direct_limit:
        lvl2 = cand.groupBy(*keys, "tid", "target", "_c0", "_c1", "_c2").agg(F.sum("_w").alias("c"))
        sel2 = _pick(lvl2, keys + ["tid"], ["_c2"]).select(
            *keys, "tid", "_c0", "_c1", "_c2", (F.col("target") - (F.col("_cum") - F.col("c"))).alias("target")
        )
        cand = cand.drop("target").join(maybe_small(sel2), keys + ["tid", "_c0", "_c1", "_c2"])
    ranked = cand.select(*keys, "tid", "part", "target", "_x", F.col("_w").alias("c"))
    return _interpolate(_pick(ranked, keys + ["tid"], ["_x"]), keys, list(quantiles))


def exact_median(
    df: DataFrame, keys: list[str], value: str, weight: str | None = None, small_keys: bool = False, direct_limit: int = DIRECT_LIMIT
) -> DataFrame:
    """``(keys..., median)``, see :func:`exact_quantiles`."""
    return exact_quantiles(df, keys, value, {"median": 0.5}, weight, small_keys, direct_limit)


def radix_median(df: DataFrame, keys: list[str], value: str, weight: str | None = None, small_keys: bool = False) -> DataFrame:
    """The exact median with every radix level applied, whatever the bucket widths."""
    return exact_median(df, keys, value, weight, small_keys, direct_limit=0)


def bucketed(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys..., _c0, _c1, _x, n)``: how often each value occurs, with its coarse bucket."""
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    cls, l1, _ = _buckets(F.col("_x"))
    return x.groupBy(*keys, cls.alias("_c0"), l1.alias("_c1"), "_x").agg(F.count(F.lit(1)).alias("n"))


def medians_so_far(buckets: DataFrame, values: DataFrame, key: str, batch: str, batches: list) -> DataFrame:
    """``(key, batch, median)`` of all values up to and including each of ``batches``.

    ``values`` comes from :func:`bucketed` with the keys ``key`` and ``batch``, and ``buckets`` holds its sums
    ``n`` per bucket. Running sums of the bucket counts find the bucket of each median, so that only the values
    of these buckets are read, and only those are looked at once per batch.
    """
    first, keys = min(batches), [key, batch]
    counts = buckets.select(key, "_c0", "_c1", F.greatest(batch, F.lit(first)).alias(batch), "n").filter(F.col(batch) <= max(batches))
    gaps = counts.select(key, "_c0", "_c1").distinct().select(key, "_c0", "_c1", F.explode(F.array(*map(F.lit, batches))).alias(batch), F.lit(0).cast("bigint").alias("n"))
    counts = counts.unionByName(gaps).groupBy(*keys, "_c0", "_c1").agg(F.sum("n").alias("n"))
    before = Window.partitionBy(key, "_c0", "_c1").orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per batch
    counts = cut_lineage(counts.withColumn("c", F.sum("n").over(before)).filter("c > 0").drop("n"))
    targets = _targets(counts.groupBy(*keys).agg(F.sum("c").alias("_n")), keys, [0.5])
    chosen = _pick(counts.join(targets, keys), [*keys, "tid"], ["_c0", "_c1"])
    chosen = chosen.select(*keys, "tid", "part", "_c0", "_c1", (F.col("target") - (F.col("_cum") - F.col("c"))).alias("target"))
    near = values.withColumnRenamed(batch, "_seen").join(chosen, [key, "_c0", "_c1"]).filter(F.col("_seen") <= F.col(batch))
    near = near.groupBy(*keys, "tid", "part", "target", "_x").agg(F.sum("n").alias("c"))
    return _interpolate(_pick(near, [*keys, "tid"], ["_x"]), keys, ["median"])
