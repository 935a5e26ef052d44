"""Exact top-k inner products of query vectors against all vectors, with blocks pruned by bounds.

Vectors are stored in blocks of neighbouring ids, each with the largest and smallest value per dimension. For
a query, the sum over dimensions of its value times the block's extreme bounds every score in the block.
Blocks are visited in descending order of that bound, and a query stops once its bound is below its
k-th best score so far. Vectors and queries meet in cells of bounded size, whose best rows are merged.

Vectors that are null, empty, or hold null or non-finite components take no part, as do rows without an
id; vectors only meet others of their length. Ties go to the smaller id. Columns other than the
id and the vector are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow import find_package
from tidemark.llm.tables import store

BLOCK_ROWS = 256
CELL_ROWS, CELL_QUERIES = 8192, 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def best_rows(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors of one cell."""
    columns = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(vectors):
        return pd.DataFrame(columns=columns)
    vectors = vectors.sort_values("vec_id")
    ids, v, q = vectors["vec_id"].to_numpy(), np.stack(vectors["v"]), np.stack(queries["v"])
    if float(np.abs(v).max()) * float(np.abs(q).max()) * v.shape[1] < 2**53:  # sums are exact in doubles
        v, q = v.astype(np.float64), q.astype(np.float64)
    cuts = np.arange(0, len(v), BLOCK_ROWS)
    bounds = np.maximum(q, 0) @ np.maximum.reduceat(v, cuts).T + np.minimum(q, 0) @ np.minimum.reduceat(v, cuts).T
    order = np.argsort(-bounds, axis=1, kind="stable")
    own = queries["query_id"].to_numpy()
    scores, found = [np.zeros(0, q.dtype)] * len(q), [np.zeros(0, np.int64)] * len(q)
    kth = np.full(len(q), -np.inf)
    active = np.arange(len(q))
    for step in range(len(cuts)):
        block = order[active, step]
        going = bounds[active, block] >= kth[active]
        active, block = active[going], block[going]
        for b in np.unique(block):
            rows, at = active[block == b], slice(cuts[b], cuts[b] + BLOCK_ROWS)
            for i, s in zip(rows, q[rows] @ v[at].T):
                near = (s >= kth[i]) & (ids[at] != own[i])
                if near.any():
                    s, x = np.concatenate([scores[i], s[near]]), np.concatenate([found[i], ids[at][near]])
                    top = np.lexsort((x, -s))[:k]
                    scores[i], found[i] = s[top], x[top]
                    if len(top) == k:
                        kth[i] = s[top[-1]]
    out = (np.repeat(own, [len(x) for x in found]), np.concatenate(found), np.concatenate(scores).astype(np.int64))
    return pd.DataFrame(dict(zip(columns, out)))


def split_by_id(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with ``part``, from 0: at most ``parts`` ranges of ``vec_id`` with about equally many rows."""
    cuts = rows.approxQuantile("vec_id", [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    if not cuts:
        return rows.withColumn("part", F.lit(0).cast("long"))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    return Bucketizer(splits=splits, inputCol="vec_id", outputCol="part").transform(rows).withColumn("part", F.col("part").cast("long"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query and rank from 1: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are turned into ``floor(scale * x)``; rows for which ``is_query`` holds are the queries.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.filter(usable(F.col(vector))).filter(F.col(vec_id).isNotNull())
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = store(rows.withColumn("width", F.size("v")))
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, groups = max(1, -(-n // CELL_ROWS)), max(1, -(-asked // CELL_QUERIES))
    data = split_by_id(rows, parts).select("width", "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("chunk"), "vec_id", "v")
    asking = rows.filter("is_query").dropDuplicates(["vec_id"])
    asking = asking.select("width", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("chunk"), F.col("vec_id").alias("query_id"), "v")
    find_package(vectors.sparkSession)
    cell = ["width", "part", "chunk"]
    found = asking.groupBy(*cell).cogroup(data.groupBy(*cell)).applyInPandas(lambda q, v: best_rows(q, v, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
