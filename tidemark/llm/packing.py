"""Packing documents into fixed-length sequences, so that similar documents share a sequence.

Each text becomes a vector of hashed byte pairs, projected to a few dimensions. The cell it
falls in has a key on a Hilbert curve, along which near cells follow each other. Documents are sorted
by that key across the cluster, and each partition lays its ids end to end and cuts them at the
sequence length; only a partition's last sequence can be short, and only that one needs padding.
The curve is cut into partitions of about equally many bytes, as a sample of the documents tells.

Null and empty texts give only the end id. Repeated rows are packed one by one; columns other than
the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import map_batches, raw, slices
from tidemark.llm.tokens import words_of

DIMENSIONS, BITS, BUCKETS = 4, 6, 1024
STRETCHES = 4096  # of the curve; several short ones share a partition, and one with much text has several
SAMPLED = 16  # every so manieth document, by hash, tells how much text each stretch holds
PART_BYTES = 32 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each row's cell on the Hilbert curve; rows hold integers below ``2**bits``."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (x[:, i] & q) != 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, 0] ^= np.where(high, q - 1, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[:, n - 1] & q, q - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[:, i] >> b) & 1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text's hashed and projected byte pairs."""
    data, offsets = raw(texts)
    b = np.append(data, np.uint8(0)).astype(np.uint16)
    grams = (b[:-1] * np.uint16(31421) + b[1:]) * np.uint16(40503) >> np.uint16(6)
    vectors = np.stack([np.bincount(grams[a:z], minlength=BUCKETS) for a, z in zip(offsets, offsets[1:])]).astype(np.float64)
    vectors = np.sqrt(vectors / np.maximum(vectors.sum(1, keepdims=True), 1))
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    directions -= directions.mean(0)
    place = 1 / (1 + np.exp(-1.7 * (vectors @ directions)))  # about the share of texts below it
    return hilbert_keys(np.minimum((place * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def deal_curve(stretch: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First partition and number of partitions of every stretch, and how many there are in all, at least about ``least``."""
    held = np.bincount(stretch, sizes, STRETCHES)
    share = min(PART_BYTES, max(held.sum() / least, 1 << 20))
    end = np.cumsum(held)
    first = ((end - held) / share).astype(np.int64)
    own = np.maximum(np.ceil(held / share), 1).astype(np.int64)
    return first, own, int((first + own).max())


def pack(docs: DataFrame, tokenizer: bytes, end_id: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: its ids, its place in the document and in its sequence."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(STRETCHES, np.int64)
        for batch in slices(batches):
            np.add.at(held, curve_keys(batch["text"]) // per_stretch, np.diff(raw(batch["text"])[1]))
        yield pa.record_batch({"stretch": pa.array(np.flatnonzero(held)), "bytes": pa.array(held[held > 0])})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = curve_keys(batch["text"])
            at = keys // per_stretch
            part = first[at] + batch["draw"].to_numpy() % own[at]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": batch["text"], "curve_key": pa.array(keys), "part": pa.array(part.astype(np.int32))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, filled = words_of(tokenizer.value), TaskContext.get().partitionId() << 36
        filled *= length  # ids laid out so far, counted from the first that this partition may number
        for batch in slices(batches):
            rows, ids = [], []
            for doc, own in zip(batch["doc_id"].to_pylist(), words.ids(batch["text"].to_pylist())):
                own += end
                total, start = len(own) // 4, 0
                while start < total:
                    n = min(length - filled % length, total - start)
                    piece = own[4 * start : 4 * (start + n)]
                    rows.append((doc, start, n, zlib.crc32(piece), total, filled // length, filled % length))
                    ids.append(np.frombuffer(piece, "<i4"))
                    start, filled = start + n, filled + n
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pa.record_batch([*columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))], names)

    per_stretch = (1 << DIMENSIONS * BITS) // STRETCHES
    draw = F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 30))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), draw.alias("draw"))
    held = map_batches(rows.filter(F.col("draw") % SAMPLED == 0), measure, "stretch long, bytes long").groupBy("stretch").agg(F.sum("bytes").alias("bytes"))
    held = held.toArrow()  # at most a row per stretch
    cores = docs.sparkSession.sparkContext.defaultParallelism
    first, own, parts = deal_curve(held["stretch"].to_numpy(), held["bytes"].to_numpy() * SAMPLED, cores)
    placed = map_batches(rows, place, "doc_id long, text string, curve_key long, part int")
    placed = placed.repartitionById(parts, "part").drop("part").sortWithinPartitions("curve_key", "doc_id", F.xxhash64("text"))
    return map_batches(placed, cut, PIECES)
