"""Removing every byte of a corpus that lies in a repeated string of a given length.

1. Each window of ``length`` bytes picks an anchor, the stretch of ``ANCHOR`` bytes in it with the smallest hash, so
   equal windows pick equal anchors. Neighbouring windows with the same anchor form a segment.
2. Only segments whose anchor occurs again can hold a repeat. Equal segments are repeats as a whole and go
   on as one, so that any number of copies costs one segment.
3. Different segments with a common anchor are brought together by the half of the window that they must
   share, and their suffixes are sorted by inserting one symbol per segment and round
   (:mod:`tidemark.llm.suffix_order`). Neighbours with a common prefix of ``length`` bytes are repeats.
4. The covered bytes are cut from each text.

Texts are UTF-8 bytes; matches never cross documents; null texts are empty. Rows that repeat an id are judged
one by one. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import map_batches, mix, powers, prefix_hashes, raw, slices
from tidemark.llm.suffix_order import repeated_windows
from tidemark.llm.tables import store
from tidemark.session import run_folder

ANCHOR = 40
COLLECTION_BYTES = 1 << 17
ROW = ["row_a", "row_b"]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def text_segments(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Per segment: the text's number, anchor hash, content hash, start, anchor's offset and length."""
    data, offsets = raw(texts)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    h, inverse = prefix_hashes(data), powers(len(data) + 1)[1]
    part = lambda a, b: mix((h[b] - h[a]) * inverse[a])
    anchors = mix((h[ANCHOR:] - h[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    bits = np.uint64(max(24, len(data).bit_length()))
    chosen = window_minima(anchors >> bits << bits | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
    chosen = (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    windows = np.arange(len(chosen))
    text = np.searchsorted(offsets, windows, side="right") - 1
    inside = windows + length <= offsets[text + 1]
    windows, text, chosen = windows[inside], text[inside], chosen[inside]
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    start, text, chosen = windows[new], text[new], chosen[new]
    stop = windows[np.append(new[1:], len(windows))[: len(new)] - 1] + length
    content = mix(part(start, stop) ^ ((stop - start) * 1024 + chosen - start).astype(np.uint64))
    return text, anchors[chosen].view(np.int64), content.view(np.int64), start - offsets[text], chosen - start, stop - start


def segments(docs: DataFrame, length: int) -> DataFrame:
    """Per segment: ``anchor``, ``content``, the row's key, ``start``, ``at`` (the anchor's offset) and ``size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, anchor, content, start, at, size = text_segments(batch["text"], length)
            place = (start << 24) | (at << 12) | size
            rows = {c: batch[c].take(pa.array(text)) for c in ROW}
            yield pa.record_batch({"anchor": pa.array(anchor), "content": pa.array(content), **rows, "place": pa.array(place)})

    return map_batches(docs, cut, "anchor long, content long, row_a long, row_b long, place long")


def find_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of segments that arrive ordered by ``half``, in collections of whole halves."""
    held: dict[tuple, bytes] = {}  # a segment may come by both of its halves
    size, last = 0, None

    def repeats() -> pa.RecordBatch:
        rows, texts = list(held), list(held.values())
        ends = np.cumsum([len(t) for t in texts])
        found = repeated_windows(texts, length)
        owner = np.searchsorted(ends, found, side="right")
        run = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        stop = found[np.append(run[1:], len(found))[: len(run)] - 1] + length
        owner, begin = owner[run], found[run]
        origin = ends[owner] - np.array([len(t) for t in texts])[owner] if len(run) else owner
        start = np.array([r[2] for r in rows])[owner] if len(run) else owner
        keys = [pa.array(np.array([r[i] for r in rows])[owner], pa.int64()) for i in (0, 1)]
        return pa.record_batch([*keys, pa.array(start + begin - origin, pa.int64()), pa.array(start + stop - origin, pa.int64())], [*ROW, "start", "stop"])

    for batch in batches:
        for half, *row in zip(*(batch[c].to_pylist() for c in ("half", *ROW, "start", "segment"))):
            if size > COLLECTION_BYTES and half != last:
                yield repeats()
                held, size = {}, 0
            held[tuple(row[:-1])] = row[-1]
            size, last = size + len(row[-1]), half
    if held:
        yield repeats()


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the bytes that remain."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumns({"row_a": F.coalesce("doc_id", F.lit(0)), "row_b": F.xxhash64("doc_id", "text")})
    cut = segments(docs, length)
    again = cut.groupBy("anchor").count().filter("count > 1").select("anchor")
    shared = store(cut.join(again, "anchor"))
    kinds = store(shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct(*ROW, "place")).alias("one")))
    start, size = F.shiftright("place", 24), F.col("place").bitwiseAND(4095)
    copied = shared.join(kinds.filter("n > 1").select("anchor", "content"), ["anchor", "content"])
    copied = copied.select(*ROW, start.alias("start"), (start + size).alias("stop"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor")
    unlike = kinds.join(mixed, "anchor").select("anchor", "one.*").groupBy(*ROW).agg(F.collect_list(F.struct("anchor", "place")).alias("places"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw_texts = [t.encode() for t in batch["text"].to_pylist()]
            packed = [pa.compress(t, "zstd", asbytes=True) if t else b"" for t in raw_texts]
            yield pa.record_batch({**{c: batch[c] for c in ("doc_id", *ROW)}, "n_bytes": pa.array([len(t) for t in raw_texts], pa.int64()), "packed": pa.array(packed, pa.binary())})

    stored = map_batches(docs, compress, "doc_id long, row_a long, row_b long, n_bytes long, packed binary")
    unpack = lambda packed, n: pa.decompress(packed, n, "zstd", asbytes=True) if n else b""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = (length - ANCHOR) // 2  # a window reaches at least so far to one side of its anchor
        for batch in batches:
            rows = []
            for a, b, n, packed, places in zip(*(batch[c].to_pylist() for c in (*ROW, "n_bytes", "packed", "places"))):
                whole = unpack(packed, n)
                for p in places:
                    start, at, size = p["place"] >> 24, p["place"] >> 12 & 4095, p["place"] & 4095
                    segment = whole[start : start + size]
                    sides = (segment[at - side : at + ANCHOR] if at >= side else b"", segment[at : at + ANCHOR + side])
                    for mark, s in zip((b"<", b">"), sides):
                        if len(s) == ANCHOR + side:
                            rows.append((int.from_bytes(hashlib.blake2b(mark + s, digest_size=8).digest(), "little", signed=True), a, b, start, segment))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["half", *ROW, "start", "segment"])

    unlike = map_batches(stored.join(unlike, ROW), halves, "half long, row_a long, row_b long, start long, segment binary")
    path = run_folder(docs.sparkSession, "segments")  # neighbours are alike, so the table is far smaller than a checkpoint
    unlike.write.option("compression", "zstd").parquet(path)
    unlike = docs.sparkSession.read.parquet(path)
    unlike = unlike.join(unlike.groupBy("half").count().filter("count > 1").select("half"), "half")
    partly = map_batches(unlike.repartition("half").sortWithinPartitions("half"), lambda b: find_repeats(b, length), "row_a long, row_b long, start long, stop long")

    covers = copied.union(partly).groupBy(*ROW).agg(F.collect_set(F.struct("start", "stop")).alias("covers"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n, packed, covers in zip(*(batch[c].to_pylist() for c in ("n_bytes", "packed", "covers"))):
                whole, at, kept, removed, spans = unpack(packed, n), 0, [], 0, 0
                for c in sorted(covers or [], key=lambda c: c["start"]):
                    if c["start"] > at or not spans:
                        kept.append(whole[at : c["start"]])
                        at, spans = c["start"], spans + 1
                    if c["stop"] > at:
                        removed, at = removed + c["stop"] - at, c["stop"]
                left = b"".join([*kept, whole[at:]])
                rows.append((removed, spans, hashlib.sha256(left).hexdigest(), left))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], *(pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return map_batches(stored.join(covers, ROW, "left"), remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
