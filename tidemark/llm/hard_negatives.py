"""Hard negatives for contrastive training, exactly, by lists that similar anchors share.

For each anchor vector, its positives are the best-scoring rows of its label. A hard negative has another label and scores
within a share of the positive's score. Scores are inner products of components turned into integers.

Anchors are clustered by direction. An angle between an anchor and a candidate is at least the candidate's angle to
the cluster's centre less the widest angle between the centre and a member. That bounds the candidate's score for the whole
cluster, up to the anchor's length. Each cluster sorts its candidates by this bound once, and every member walks the
shared list in blocks, until the bound shows that no later candidate can enter its result.

Clusters are cut into groups of about ``GROUP_ANCHORS`` anchors and candidates into parts of about ``PART_VALUES`` components. Each group
meets each part in one task, and only the best rows of each meeting are merged.

Rows without an id or label, and vectors that are null, empty, or hold null or non-finite components take no part; vectors
only meet others of their length. Ties go to the smaller id. Rows that repeat an id are candidates one by one, but an anchor's
id is asked for once, with its smallest label and vector. Scores are exact up to 2**53. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow import find_package
from tidemark.llm.tables import store
from tidemark.llm.top_k import usable

GROUP_ANCHORS, PART_VALUES = 1024, 1 << 20
MAX_CLUSTERS, SAMPLED_ANCHORS = 64, 4096  # the centres are fitted to at most so many anchors; every anchor is assigned
BLOCK_ROWS = 256
SLACK = 1e-6  # of the candidate's length, far above the rounding of angles


def directions(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (zero vectors stay zero) and lengths."""
    length = np.sqrt((v * v).sum(1))
    return v / np.where(length > 0, length, 1)[:, None], length


def fit_centres(v: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` mean directions of the vectors."""
    unit, centres = directions(v)[0], directions(v[np.linspace(0, len(v) - 1, k).astype(int)])[0]
    for _ in range(rounds):
        near = np.argmax(unit @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, unit)
        centres = np.where(sums.any(1)[:, None], directions(sums)[0], centres)
    return centres


def shared_list(anchors: np.ndarray, candidates: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates in descending order of their bound for all anchors of length 1, and the bounds in that order."""
    unit, length = directions(anchors)
    centre = directions(unit.sum(0, keepdims=True))[0][0]
    widest = np.arccos(np.clip(unit[length > 0] @ centre, -1, 1)).max(initial=0)
    unit, length = directions(candidates)
    angle = np.maximum(np.arccos(np.clip(unit @ centre, -1, 1)) - widest, 0)
    bound = length * (np.cos(angle) + SLACK)
    order = np.lexsort((ids, -bound))
    return order, bound[order]


def walk(anchors: pd.DataFrame, candidates: pd.DataFrame, k: int, scale: int, band: tuple[int, int] | None) -> pd.DataFrame:
    """The best ``k`` candidates of one part for each anchor of one group.

    Without ``band``, candidates have the anchor's label. With it, they have another one, and each of the anchor's positives
    asks for candidates whose score is within these percentages of its own.
    """
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    if not len(anchors) or not len(candidates):
        return pd.DataFrame({name: pd.Series(dtype="int64") for name in names})
    whole = lambda rows: np.floor(np.stack(rows["v"]).astype(np.float64) * scale)
    u, c, ids, labels = whole(anchors), whole(candidates), candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    order, bounds = shared_list(u, c, ids)
    c, ids, labels = c[order], ids[order], labels[order]

    asks = np.repeat(np.arange(len(u)), anchors["positive_ids"].map(len))
    positive_ids, positive_scores = (np.concatenate(anchors[name].to_numpy()).astype(np.int64) for name in ("positive_ids", "positive_scores"))
    low, high = np.full(len(asks), -np.inf), np.full(len(asks), np.inf)
    if band:
        low, high = -(-band[0] * positive_scores // 100).astype(np.float64), (band[1] * positive_scores // 100).astype(np.float64)
    own, label, length = anchors["anchor_id"].to_numpy()[asks], anchors["label"].to_numpy()[asks], directions(u)[1][asks]
    best, found = np.full((len(asks), k), -np.inf), np.full((len(asks), k), np.iinfo(np.int64).max)
    active = np.flatnonzero(low <= high)
    for start in range(0, len(c), BLOCK_ROWS):
        active = active[length[active] * bounds[start] >= np.maximum(best[active, -1], low[active])]
        if not len(active):
            break
        at = slice(start, start + BLOCK_ROWS)
        scores = u[asks[active]] @ c[at].T
        fits = (ids[at] != own[active, None]) & ((labels[at] == label[active, None]) == (band is None)) & (scores >= low[active, None]) & (scores <= high[active, None])
        enters = fits & ((scores > best[active, -1:]) | ((scores == best[active, -1:]) & (ids[at] < found[active, -1:])))
        rows = np.flatnonzero(enters.any(1))
        scores = np.concatenate([best[active[rows]], np.where(enters[rows], scores[rows], -np.inf)], 1)
        near = np.concatenate([found[active[rows]], np.broadcast_to(ids[at], (len(rows), len(ids[at])))], 1)
        top = np.lexsort((near, -scores), axis=1)[:, :k]
        best[active[rows]], found[active[rows]] = np.take_along_axis(scores, top, 1), np.take_along_axis(near, top, 1)
    ask, place = np.nonzero(best > -np.inf)
    return pd.DataFrame(dict(zip(names, (own[ask], positive_ids[ask], positive_scores[ask], found[ask, place], best[ask, place].astype(np.int64)))))


def group_anchors(anchors: DataFrame) -> DataFrame:
    """The anchors with ``cluster`` and ``chunk``, which together name a group of about ``GROUP_ANCHORS`` similar ones."""
    clusters = min(MAX_CLUSTERS, -(-anchors.count() // GROUP_ANCHORS))
    sample: dict[int, list] = {}
    for row in anchors.orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(SAMPLED_ANCHORS).select("v").collect():
        sample.setdefault(len(row.v), []).append(row.v)
    centres = {width: fit_centres(np.array(v, np.float64), min(clusters, len(v))) for width, v in sample.items()}

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield rows.assign(cluster=[int(np.argmax(centres[len(v)] @ v)) if len(v) in centres else 0 for v in rows["v"]])

    placed = store(anchors.mapInPandas(assign, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in anchors.schema)}, cluster int"))
    chunks = placed.groupBy("width", "cluster").agg(F.ceil(F.count("*") / GROUP_ANCHORS).alias("chunks"))  # at most MAX_CLUSTERS a width
    return placed.join(F.broadcast(chunks), ["width", "cluster"]).withColumn("chunk", F.pmod(F.xxhash64("anchor_id"), "chunks")).drop("chunks")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Per anchor, positive and rank from 1: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows for which ``is_anchor`` holds are the anchors. A negative scores between the ``band``'s percentages of the positive's score.
    """
    find_package(vectors.sparkSession)
    fit = usable(F.col(vector)) & F.col(label).isNotNull() & F.col(vec_id).isNotNull()
    rows = vectors.filter(fit).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v"), F.size(vector).alias("width"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    anchors = rows.filter("asks").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "width", "v")).alias("row")).select("anchor_id", "row.*")
    anchors = store(group_anchors(anchors))
    parts = max(1, -(-(rows.agg(F.sum("width")).first()[0] or 0) // PART_VALUES))
    groups = anchors.groupBy("width").agg(F.collect_set(F.struct("cluster", "chunk")).alias("groups"))  # one of 1,024 anchors each
    part = F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)).alias("part")
    data = rows.join(F.broadcast(groups), "width").select("width", part, F.inline("groups"), "vec_id", "label", "v")
    cell = ["width", "part", "cluster", "chunk"]

    def search(asking: DataFrame, k: int, band: tuple[int, int] | None) -> DataFrame:
        asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        found = asking.groupBy(*cell).cogroup(data.groupBy(*cell)).applyInPandas(lambda u, c: walk(u, c, k, scale, band), schema)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    nothing = F.array(F.lit(0).cast("long"))
    best = search(anchors.withColumns({"positive_ids": nothing, "positive_scores": nothing}), positives, None)
    best = best.groupBy("anchor_id").agg(F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))
    found = search(anchors.join(best, "anchor_id"), negatives, band)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
