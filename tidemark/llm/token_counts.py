"""Token counts by byte-pair merging, without making token ids.

A text's symbols start as its characters. A heap gives the adjacent pair with the lowest merge rank,
a linked list joins it, and the count is the number of initial symbols less the number of merges.
Characters outside the vocabulary count as their UTF-8 bytes. Merges never join a word to the space
after it, so the counts of words add up and each distinct word is merged once per worker.

Null and empty texts have 0 tokens. Repeated rows are counted row by row; columns other than the id
and the text are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import map_batches, slices

SPACE = "▁"
CACHED_WORDS = 1_000_000
_loaded: dict[str, "Counts"] = {}


class Counts(dict):
    """The token count of each word, for one vocabulary of pieces with merge ranks."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(vocabulary.vocab_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.rank = {vocabulary.id_to_piece(i): -vocabulary.get_score(i) for i in ids}
        self.additive = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.rank)

    def merge(self, text: str) -> int:
        """Tokens of ``text``, in which spaces are already written as the vocabulary writes them."""
        rank, symbols = self.rank, list(text)
        n = count = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank[p], i, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in rank]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of its halves has been merged meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            count -= 1
            if follower < n:
                before[follower] = left
                if (p := pair + symbols[follower]) in rank:
                    heapq.heappush(heap, (rank[p], left, p))
            if (leader := before[left]) >= 0 and (p := symbols[leader] + pair) in rank:
                heapq.heappush(heap, (rank[p], leader, p))
        return count + sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in rank)

    def __missing__(self, word: str) -> int:
        count = self.merge(SPACE + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = count
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if self.additive and text[0] != " " and "  " not in text and SPACE not in text:
            return sum(map(self.__getitem__, text.split(" ")))
        text = SPACE + text.replace(" ", SPACE)
        if not self.additive:
            return self.merge(text)
        return sum(self[w[1:]] for w in re.findall(f"{SPACE}+[^{SPACE}]*", text))


def counts_of(model: bytes) -> Counts:
    key = hashlib.sha256(model).hexdigest()
    if key not in _loaded:
        _loaded[key] = Counts(model)
    return _loaded[key]


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, UTF-8 length, token count and whether that exceeds ``limit``."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counts_of(model.value)
        for batch in slices(batches):
            n = [counts.of(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(n, pa.int64())})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_batches(rows, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
