"""Near-duplicate documents by one-permutation MinHash, with links confirmed on full shingle sets.

1. Every document's words become hashed shingles. One hash per shingle picks a bin and a value; each
   bin keeps its smallest value, and an empty bin borrows from the first filled bin in an order of its own
   (optimal densification). Documents with equal sets form a class, of which one document goes on.
2. Runs of bins (bands) are hashed into buckets. In each bucket every document is a candidate of one
   centre only, so the candidate pairs grow with the rows, not with the square of a bucket.
3. Candidate pairs are grouped by cluster, so that a set travels once, and are confirmed on full sets.
4. A bucket may still hold documents that no confirmed link joins, since two near copies of a text may
   be less alike than each is to the text. They are compared with the bucket's most linked document next.
   Those that stay outside their bucket's largest component are at last compared with their whole cluster, in
   cells that each hold a bounded part of it and return one link per component.

With the defaults, two sets at the threshold share no bucket with probability 3e-6; from there on
nothing is estimated or capped.

Null texts and texts without words have no shingles and link with nothing, as do rows without an id. Rows
that repeat an id are returned one by one. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import find_package, map_batches, mix, slices, word_hashes
from tidemark.llm.components import components
from tidemark.llm.tables import store

BANDS, BAND_BINS = 42, 6
BINS = BANDS * BAND_BINS
CELL_DOCS = 256
#: Words of 64 bits that mark which documents a step needs. They are sent to all tasks, so their number is fixed.
MARK_WORDS = 1 << 19
_random = np.random.default_rng(11)
#: For each bin, the order in which it looks at the others when it is empty.
BORROW_ORDER = np.argsort(_random.random((BINS, BINS)), axis=1)
BIN_WEIGHTS = _random.integers(1, 2**63, (BANDS, BAND_BINS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    h, starts = word_hashes(texts)
    runs = h.copy()
    for k in range(1, words):
        runs[:-k] = mix(runs[:-k] * np.uint64(0x9E3779B97F4A7C15) + h[k:])
    for a, b in zip(starts, starts[1:]):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            one = np.array([b - a], np.uint64)
            for k in range(a, b):
                one = mix(one * np.uint64(0x9E3779B97F4A7C15) + h[k : k + 1])
            yield one
        else:
            yield h[:0]


def buckets(shingles: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The bucket in each band of ``count`` sets, whose sorted shingles are joined; ``owner`` tells whose each is."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner * BINS + bins, prepend=-1))  # the sets are sorted, so a bin's first value is its smallest
    signature, filled = np.zeros((count, BINS), np.uint64), np.zeros((count, BINS), bool)
    signature[owner[first], bins[first]] = shingles[first]
    filled[owner[first], bins[first]] = True
    row, empty = np.nonzero(~filled)
    for step in range(BINS):
        if not len(row):
            break
        lender = BORROW_ORDER[empty, step]
        lends = filled[row, lender]
        signature[row[lends], empty[lends]] = signature[row[lends], lender[lends]]
        row, empty = row[~lends], empty[~lends]
    bands = (mix(signature).reshape(count, BANDS, BAND_BINS) * BIN_WEIGHTS).sum(2)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two hashes of the whole set and the ``buckets``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], words))
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            values, owner = np.concatenate(sets), np.repeat(np.arange(len(some)), sizes[some])
            whole = np.zeros((2, len(sets)), np.uint64)
            if len(some):
                starts = np.cumsum(sizes[some]) - sizes[some]
                whole[:, some] = np.add.reduceat(values, starts), np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5)), starts)
            ends = np.cumsum(np.append(0, np.where(sizes > 0, BANDS, 0)))
            placed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets(values, owner, len(some)).ravel()))
            x, y = (pa.array(w.view(np.int64)) for w in whole)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes), "set_x": x, "set_y": y, "buckets": placed})

    return map_batches(docs, sign, "doc_id long, n_shingles long, set_x long, set_y long, buckets array<long>")


def probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` is not in ``ids``; no other row is dropped.

    Every id sets one bit of a small table, so that texts which no later join needs are not shuffled for it.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MARK_WORDS))
    word, bit = F.shiftright(place, 6).cast("int"), F.element_at(F.array(*[F.lit(1 << k if k < 63 else -1 << 63) for k in range(64)]), (place % 64 + 1).cast("int"))
    marks = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    rows = docs.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return rows.filter(F.col("_bits").bitwiseAND(bit) != 0).select(*docs.columns)


def sets_by_cell(docs: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents in ``needed`` (node and the fields of a cell), once per cell."""
    fields = [c for c in needed.columns if c != "node"]
    needed = store(needed.groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(F.struct(*fields)).alias("cells")))
    kind = f"array<struct<{', '.join(f'{c}: long' for c in fields)}>>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"], words)], pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "cells": batch["cells"], "shingles": sets})

    wanted = probably_in(docs, needed).join(needed, "doc_id").select("doc_id", "text", F.col("cells").cast(kind).alias("cells"))
    sets = map_batches(wanted, encode, f"doc_id long, cells {kind}, shingles binary")
    return sets.select(F.explode("cells").alias("cell"), "doc_id", "shingles").select("cell.*", "doc_id", "shingles")


def confirm(docs: DataFrame, pairs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    A cluster is cut into groups of about ``CELL_DOCS`` documents; a cell is a pair of groups and gets
    each document of its pairs once. ``clusters`` has (node, cluster, cluster_size).
    """
    placed = clusters.select("node", "cluster", group("node", "cluster_size").alias("part"))
    a, b = (placed.select(F.col("node").alias(x), "cluster", F.col("part").alias(f"part_{x}")) for x in "ab")
    pairs = pairs.join(a, "a").join(b.drop("cluster"), "b")
    pairs = store(pairs.select("cluster", F.least("part_a", "part_b").alias("low"), F.greatest("part_a", "part_b").alias("high"), "a", "b"))
    cell = ["cluster", "low", "high"]
    sets = sets_by_cell(docs, pairs.select(*cell, F.explode(F.array("a", "b")).alias("node")).distinct(), words)

    def compare(sets: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        by_id: dict[int, list[np.ndarray]] = {}  # an id that repeats has several texts
        for i, s in zip(sets["doc_id"], sets["shingles"]):
            by_id.setdefault(i, []).append(np.frombuffer(s, np.uint64))

        def alike(x: np.ndarray, y: np.ndarray) -> bool:
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                return False
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        linked = [(a, b) for a, b in zip(pairs["a"], pairs["b"]) if any(alike(x, y) for x in by_id[a] for y in by_id[b])]
        return pd.DataFrame(linked, columns=["a", "b"], dtype="int64")

    find_package(docs.sparkSession)
    return sets.groupBy(*cell).cogroup(pairs.groupBy(*cell)).applyInPandas(compare, "a long, b long")


def group(node: str, size: str) -> Column:
    return F.pmod(F.xxhash64(node), F.ceil(F.col(size) / CELL_DOCS))


def confirm_rest(docs: DataFrame, outside: DataFrame, clusters: DataFrame, joined: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the documents ``outside`` (node) and other components of their clusters, one per component."""
    members = clusters.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    outside = members.join(outside, "node", "left_semi")
    members = members.join(outside.groupBy("cluster").agg(F.count("*").alias("n_outside")), "cluster")
    outside = members.join(outside.select("node"), "node", "left_semi")
    each = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / CELL_DOCS) - 1))
    asked = outside.select("node", "cluster", group("node", "n_outside").alias("low"), each("cluster_size").alias("high"), "component", F.lit(1).alias("asks"))
    others = members.select("node", "cluster", each("n_outside").alias("low"), group("node", "cluster_size").alias("high"), "component", F.lit(0).alias("asks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy() == 1
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum([0, *sizes[:-1]])
        node, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        linked = []
        for i in np.flatnonzero(asks):
            has = np.zeros(values.max() + 1, np.int64)
            has[values[starts[i] : starts[i] + sizes[i]]] = 1
            both = np.add.reduceat(has[values], starts)
            alike = (100 * both >= percent * (sizes[i] + sizes - both)) & ~asks & (component != component[i])
            linked += [(node[i], node[j]) for j in np.flatnonzero(alike)[np.unique(component[alike], return_index=True)[1]]]
        return pd.DataFrame(linked, columns=["a", "b"], dtype="int64")

    sets = sets_by_cell(docs, asked.union(others), words)
    return sets.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def unjoined(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with the ``largest`` of the bucket."""
    inside = members.join(joined, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    sizes = inside.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
    return inside.join(largest.filter("parts > 1"), "bucket")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their shingles of ``words`` words overlap by ``percent`` of their union; the
    component is the smallest id reachable by links, and the document with that id is kept.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = store(signatures(docs, words))
    same_set = ["n_shingles", "set_x", "set_y"]
    # Equal sets have equal buckets.
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
    classes = store(classes.agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")))
    spread = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node")).alias("centre")).filter("n > 1")
    members = store(spread.join(shared, "bucket"))  # only documents that share a bucket

    stars = members.filter("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    stars = store(stars)
    clusters = components(stars).withColumnRenamed("component", "cluster")
    clusters = store(clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("cluster_size")), "cluster"))
    links = store(confirm(docs, stars, clusters, words, percent))

    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    joined = components(links)
    open_members = store(unjoined(members, joined).join(degree, "node", "left"))
    hubs = open_members.groupBy("bucket").agg(F.max(F.struct(F.coalesce("degree", F.lit(0)), "node", "component")).alias("hub"))
    spokes = open_members.join(hubs, "bucket").filter("component != hub.component")
    spokes = spokes.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
    joined = components(store(confirm(docs, spokes, clusters, words, percent)), joined)

    outside = store(unjoined(members, joined).filter("component != largest").select("node").distinct())
    joined = components(store(confirm_rest(docs, outside, clusters, joined, words, percent)), joined)

    classes = classes.drop("buckets").join(joined, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    found = signed.drop("buckets").join(classes, same_set, "left")
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
