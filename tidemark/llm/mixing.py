"""Mixing sources to target weights, as output shards that each hold the whole mix in small.

Every source has a weight; the sources share a total number of words by weight, but none gives more than
``most`` times what it has: its excess is shared again by weight among the rest.

Documents are dealt into blocks by a hash, and each source's blocks get a random order. A source's target
is read off that order: as many full passes as it covers, then the first blocks of another, the last
document being cut so that the sum is exact. Which shard gets which blocks is decided by a splitting tree:
the draws of a node are divided between its two halves by a multivariate hypergeometric draw, so that
the shards' quotas add up exactly. Each shard finds its own quotas by walking down from the root, and takes
the next blocks in each source's order. Inside a shard, ``order_key`` is a random order.

Null and empty texts have size 0 and are never taken, a null source is a source of its own, and repeated
rows count one by one. Columns other than the id, text and source are ignored. The same input, weights and
seed give the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow import map_batches
from tidemark.llm.tables import store

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 256
SHARD_BLOCKS = 64


def source_targets(rows: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source: its number, rows, words and target, for rows of (source, size)."""
    sources = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    sources = sources.withColumn("source_no", number).withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)].cast("double"))
    # In order of the level at which they fill up, the first source that does not fill sets the level.
    full = (F.col("source_size") * most / F.col("weight")).alias("full")
    everything, before = Window.partitionBy(), Window.orderBy("full", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.select("*", full).withColumn("level", open_words / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "source_no", "level"))).over(everything)["level"]
    target = F.least(F.col("source_size") * most, F.coalesce(level, F.col("full")) * F.col("weight"))
    return levels.select("source", "source_no", "n", "source_size", target.alias("target"))


def shard_quotas(draws: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of each source's draws a shard gets, and how many earlier shards get before it."""
    first, left, lo, hi = np.zeros_like(draws), draws.copy(), 0, shards
    while hi - lo > 1:
        middle = (lo + hi) // 2
        total = int(left.sum())
        half = np.random.default_rng([seed, lo, hi]).multivariate_hypergeometric(left, total * (middle - lo) // (hi - lo), method="marginals")
        if shard < middle:
            left, hi = half, middle
        else:
            first, left, lo = first + half, left - half, middle
    return left, first


def row_key(seed: int, doc_id: str, text: str) -> Column:
    """What places a document in its source's random order."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def mix(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 17, whole: bool = False, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``source``, ``size``, ``source_size``, ``target`` and ``draws``.

    ``draws`` lists each time the mix takes it, as (copy, shard, words, order_key). With ``whole`` the last
    document of a source is taken whole or not at all, whichever is nearer to the target.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    hashed = row_key(seed, doc_id, text)
    rows = store(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), hashed.alias("hash")))
    sources = store(source_targets(rows.select("source", "size"), weights, share, most))
    plan = sources.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)).withColumn("goal", F.round("target").cast("long"))
    plan = plan.withColumn("passes", F.when(F.col("source_size") > 0, F.expr("goal div source_size")).otherwise(0)).withColumn("rest", F.col("goal") - F.col("passes") * F.col("source_size"))
    placed = rows.join(plan.withColumnRenamed("source", "_source"), rows["source"].eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("block", F.pmod("hash", "blocks"))

    blocks = placed.groupBy("source_no", "block", "rest", "passes").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")  # a row per block
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("blocks", F.count("*").over(Window.partitionBy("source_no")))  # those that hold rows
    blocks = blocks.withColumn("position", F.row_number().over(order) - 1).withColumn("open", F.greatest(F.col("rest") - before, F.lit(0)))
    blocks = store(blocks.withColumn("times", F.col("passes") + (F.col("open") > 0).cast("long")))

    drawn = {r["source_no"]: r["n"] for r in blocks.groupBy("source_no").agg(F.sum("times").alias("n")).collect()}  # a number per source
    draws = np.array([drawn[i] for i in range(len(drawn))], np.int64)
    shards = max(1, -(-int(draws.sum()) // SHARD_BLOCKS))

    def quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                n, first = shard_quotas(draws, shards, shard, seed)
                taken = np.flatnonzero(n)
                yield pa.record_batch({"source_no": pa.array(taken, pa.int32()), "shard": pa.array(np.full(len(taken), shard)), "first": pa.array(first[taken]), "n": pa.array(n[taken])})

    dealt = map_batches(docs.sparkSession.range(shards), quotas, "source_no int, shard long, first long, n long")
    dealt = dealt.select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("draw"))
    copies = blocks.filter("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)))
    copies = copies.withColumn("draw", F.col("copy") * F.col("blocks") + F.col("position"))
    copies = copies.join(dealt, ["source_no", "draw"]).groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("copies"))
    copies = blocks.select("source_no", "block", "open").join(copies, ["source_no", "block"], "left")

    rows = placed.select("doc_id", "source", "source_no", "block", "size", "source_size", "target", "passes", "hash").join(copies, ["source_no", "block"])
    inside = Window.partitionBy("source_no", "block").orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)  # about BLOCK_ROWS rows
    left = F.col("open") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    last = F.when(left * 2 >= F.col("size"), F.col("size")).otherwise(0) if whole else F.least(F.greatest(left, F.lit(0)), F.col("size"))
    rows = rows.withColumn("last", last)
    words = lambda c: F.when(c["copy"] < F.col("passes"), F.col("size")).otherwise(F.col("last"))
    taken = F.transform("copies", lambda c: F.struct(c["copy"].alias("copy"), c["shard"].alias("shard"), words(c).alias("words"), F.xxhash64(F.lit(seed), "hash", c["copy"]).alias("order_key")))
    taken = F.coalesce(F.filter(taken, lambda d: d["words"] > 0), F.array().cast("array<struct<copy:bigint,shard:bigint,words:bigint,order_key:bigint>>"))
    return rows.select("doc_id", F.col("hash").alias("row_key"), "source", "size", "source_size", "target", taken.alias("draws"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as a mix of whole documents takes them, with all their columns."""
    mixed = mix(docs, weights, share, most, seed, True, doc_id, text, source).filter(F.size("draws") > 0)
    times = mixed.groupBy("row_key").agg(F.max(F.size("draws")).alias("times"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(seed, doc_id, text).alias("row_key")).join(times, "row_key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
