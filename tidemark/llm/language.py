"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per language and one column per hash bucket,
so its size depends on ``BUCKETS`` and the number of languages alone. It is fitted on a sample of at most about
``TRAINING_TEXTS`` labelled texts per language, chosen by a hash of their id; every text is scored
as a whole, by summing the entries of its n-grams.

Null texts and texts without a letter (a character of Unicode's letter categories) are ``und`` with score 0. Without labelled rows every text is
``und``. Repeated rows are predicted row by row; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import map_batches, slices

BUCKETS = 1 << 15
TRAINING_TEXTS = 4_000
UNDETERMINED = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character 2-grams and 3-grams of all texts (one row each), and where each text begins."""
    texts = [" " + t.lower() + "  " for t in texts]
    c = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77)
    triples = pairs ^ c[2:] * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.stack([(pairs * np.uint32(0x27D4EB2F)) >> shift, (triples * np.uint32(0x165667B1)) >> shift]), np.cumsum([0, *map(len, texts[:-1])])


def fit(docs: DataFrame, lang: Column, text: str = "text", doc_id: str = "doc_id", per_language: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """The languages learned from rows with a non-null ``lang``, and the log-probability matrix."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), lang.cast("string").alias("lang")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return [], np.zeros((0, BUCKETS), np.float32)
    names = sorted(sizes)
    share = F.create_map(*[F.lit(x) for n in names for x in (n, float(per_language) / sizes[n])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    number = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])
    sample = rows.filter(draw < share[F.col("lang")]).select("text", number[F.col("lang")].alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), BUCKETS), np.int64)
        for batch in slices(batches):
            g, starts = grams(batch["text"].to_pylist())
            for lang, a, b in zip(batch["lang"].to_numpy(), starts, [*starts[1:], g.shape[1]]):
                total[lang] += np.bincount(g[:, a:b].ravel(), minlength=BUCKETS)
        lang, bucket = np.nonzero(total)
        yield pa.record_batch({"lang": pa.array(lang), "bucket": pa.array(bucket), "n": pa.array(total[lang, bucket])})

    counts = map_batches(sample, count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # at most a row per language and bucket
    total = np.full((len(names), BUCKETS), 0.5)
    total[found["lang"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    return names, np.log(total / total.sum(1, keepdims=True)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        for batch in slices(batches, "_text"):
            texts = batch["_text"].to_pylist()
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if names else []
            lang, p = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known:
                g, starts = grams([texts[i] for i in known])
                ll = np.stack([np.add.reduceat(row[g].sum(0), starts, dtype=np.float64) for row in matrix], 1)
                ll = np.exp(ll - ll.max(1, keepdims=True))
                best = ll.argmax(1)
                p[known] = 1 / ll.sum(1)
                for i, k in zip(known, best):
                    lang[i] = names[k]
            yield pa.record_batch([*[batch[c] for c in keep], pa.array(lang), pa.array(p)], [*keep, "lang_pred", "score"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return map_batches(rows, score, f"{fields}, lang_pred string, score double")
