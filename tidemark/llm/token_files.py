"""Token ids of a corpus as ORC files, ordered by document id.

ORC's integer run-length encoding stores the ids, its row indexes and Bloom filters on ``doc_id``
let a reader of a few documents skip stripes, and stripes are read in parallel. Each row holds one
document: ``part`` and ``start_in_part`` place it in the whole stream of ids.

Null and empty texts give only the end id. Rows that repeat an id are kept, ordered by their text;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow import map_batches, slices
from tidemark.llm.tokens import words_of

SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def write_token_ids(docs: DataFrame, tokenizer: bytes, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending id order."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = words_of(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            rows = [ids + end for ids in words.ids(batch["text"].to_pylist())]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            yield pa.record_batch(
                {"part": pa.array(np.full(len(rows), part, np.int32)), "doc_id": batch["doc_id"], "start_in_part": pa.array(start + ends[:-1]), "n_tokens": pa.array(np.diff(ends)), "ids": ids}
            )
            start += int(ends[-1])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = map_batches(rows.repartitionByRange(*order).sortWithinPartitions(*order), encode, SCHEMA)
    rows.write.options(**{"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: ``part``, ``doc_id``, ``start_in_part``, ``n_tokens`` and ``ids``."""
    return spark.read.schema(SCHEMA).orc(path)


def document_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: where its ids start in the whole stream, how many, and their CRC-32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = batch["ids"].values.to_numpy().astype("<u4"), batch["ids"].offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({**{c: batch[c] for c in ("part", "doc_id", "start_in_part", "n_tokens")}, "ids_crc32": pa.array(crc, pa.int64())})

    stored = read_token_ids(spark, path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # one row per written file
    before = F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = map_batches(stored, digest, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long")
    spans = spans.join(parts.select("part", before.alias("_before")), "part")
    return spans.select("doc_id", (F.col("_before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
