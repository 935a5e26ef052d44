"""Near-duplicate vectors of the same label, by binary codes with correction factors.

Each vector is normalised, rotated at random, and stored with the signs of its coordinates as a packed code and, as its
correction factor, the cosine between it and that code. The code's inner product with another rotated vector, divided
by the factor, estimates the cosine of the two without bias. Its error is a random direction's share in a fixed one, so it
shrinks with the width of the vectors; ``CONFIDENCE`` standard deviations of it are allowed for, beyond which fewer than one
in 10^9 linked pairs lie, and never more than the error can be at all. Only pairs within this bound are computed exactly.

Equal vectors of a label are compared once and counted with their number. Labels are cut into groups of about
``GROUP_ROWS`` vectors, and each pair of groups is one unit of work that returns counts and a spanning forest,
never its pairs.

Vectors that are null, empty or zero, that hold null or non-finite components, or have no label link with nothing. Columns
other than the id, vector and label are ignored; rows that repeat an id are compared once per distinct vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.arrow import find_package
from tidemark.llm.components import components
from tidemark.llm.top_k import usable
from tidemark.llm.tables import store

GROUP_ROWS = 1024
CONFIDENCE = 6.0
SLACK = 1e-5  # far above the rounding of single precision


@cache
def rotation(width: int) -> np.ndarray:
    """A random rotation, the same for a width in every task."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one width as rows of length 1."""
    v = np.stack(vectors).astype(np.float64)
    v /= np.abs(v).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def add_codes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector's packed code and correction factor."""
    for rows in frames:
        for width, same in rows.groupby("width"):
            turned = unit(same["v"]) @ rotation(width)
            yield same.assign(code=[c.tobytes() for c in np.packbits(turned >= 0, axis=1)], factor=np.abs(turned).sum(1) / np.sqrt(width))


def least_estimate(factor: np.ndarray, cosine: float, width: int) -> np.ndarray:
    """The lowest estimate to expect, per code, for any pair of at least this cosine."""
    error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * min(1.0, CONFIDENCE / np.sqrt(max(width - 1, 1)))
    worst = np.maximum(cosine, -1 / np.sqrt(1 + error**2))
    return worst - error * np.sqrt(np.maximum(1 - worst**2, 0)) - SLACK / factor


def close_pairs(codes: pd.Series, factor: np.ndarray, x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors with at least this cosine; ``codes`` and ``factor`` are those of ``x``."""
    width = x.shape[1]
    packed = np.frombuffer(b"".join(codes), np.uint8).reshape(len(x), -1)
    signs = np.unpackbits(packed, axis=1, count=width).astype(np.float32) * 2 - 1
    estimates = signs @ (y @ rotation(width)).T.astype(np.float32) / (factor * np.sqrt(width)).astype(np.float32)[:, None]
    i, j = np.nonzero(estimates >= least_estimate(factor, cosine, width).astype(np.float32)[:, None])
    exact = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
    return i[exact], j[exact]


def compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per vector of a pair of groups: how many vectors it links with, and the root of its tree."""
    same = rows["low"].iat[0] == rows["high"].iat[0]
    v = unit(rows["v"])
    node, weight = rows["node"].to_numpy(), rows["weight"].to_numpy()
    a = np.arange(len(v)) if same else np.flatnonzero(rows["part"] == rows["low"])
    b = a if same else np.flatnonzero(rows["part"] == rows["high"])
    if not len(a) or not len(b):
        return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
    i, j = close_pairs(rows["code"].iloc[a], rows["factor"].to_numpy()[a], v[a], v[b], cosine)
    i, j = a[i], b[j]
    if same:
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        i, j = np.unique(np.stack([i, j]), axis=1) if len(i) else (i, j)
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, weight[j], len(v))
    else:
        links = np.bincount(i, weight[j], len(v)) + np.bincount(j, weight[i], len(v))
    root = np.arange(len(v))
    while True:
        lower = root.copy()
        np.minimum.at(lower, i, root[j])
        np.minimum.at(lower, j, root[i])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})


def vector_duplicates(vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``."""
    v = F.col(vector)
    fit = usable(v) & F.coalesce(F.exists(v, lambda x: x != 0), F.lit(False)) & F.col(label).isNotNull() & F.col(vec_id).isNotNull()
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.when(fit, F.col(label)).alias("label"), F.when(fit, v).alias("v"))
    classes = rows.filter("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("weight"))
    classes = classes.withColumn("width", F.size("v"))
    find_package(vectors.sparkSession)
    classes = store(classes.mapInPandas(add_codes, StructType([*classes.schema.fields]).add("code", "binary").add("factor", "double")))
    parts = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    placed = classes.join(parts, ["label", "width"]).withColumn("part", F.pmod(F.xxhash64("node", "v"), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = placed.select("label", "width", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "weight", "v", "code", "factor")
    found = placed.groupBy("label", "width", "low", "high").applyInPandas(lambda rows: compare(rows, cosine), "node long, links long, root long")
    found = store(found)
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "node", "left").join(joined, "node", "left")
    classes = classes.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    out = rows.join(classes, ["label", "v"], "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
