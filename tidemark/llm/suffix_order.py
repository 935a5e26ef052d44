"""The suffixes of many short strings in sorted order, built one symbol per string and round.

Round ``j`` inserts the suffix of length ``j`` of every string that has one. The Burrows-Wheeler transform
of what is there already tells where: a suffix ``c + t`` goes to the place of ``t``'s symbol ``c`` among all
symbols, ordered by symbol first and place second. The transform, the suffixes and their common prefixes
with the suffix before them are rewritten in one sequential pass per round.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from tidemark.llm.arrow import powers, prefix_hashes


@lru_cache(4096)
def phases(size: int, width: int) -> tuple[np.ndarray, list[int]]:
    """The places in a string at which words of ``width`` bytes begin, by phase, and how many each phase has."""
    by_phase = [np.arange(f, size - width + 1, width) for f in range(min(width, size - width + 1))]
    return np.concatenate(by_phase), [len(p) for p in by_phase]


def repeated_windows(texts: list[bytes], length: int) -> np.ndarray:
    """Where, in the joined texts, windows of ``length`` bytes begin that also begin elsewhere.

    Each text is read as strings of wide symbols, one for each phase, which takes as many fewer rounds.
    """
    width = math.gcd(length, 8)
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8).astype(np.uint64)
    words = sum(data[k : len(data) - width + k] << np.uint64(8 * (width - 1 - k)) for k in range(width))
    symbols = np.unique(words, return_inverse=True)[1]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    read = [phases(len(t), width) for t in texts]
    places = np.concatenate([s + p for s, (p, _) in zip(starts, read)])
    sizes = np.array([n for _, counts in read for n in counts])
    begins, common = sorted_suffixes(symbols[places], np.cumsum(sizes), sizes, length // width)
    twice = common >= length // width
    return np.sort(places[begins[twice | np.append(twice[1:], False)]])


def common_prefix(h: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on are equal, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = (h[a + middle] - h[a]) * inverse[a] == (h[b + middle] - h[b]) * inverse[b]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the strings ``data[end - length : end]`` in sorted order.

    ``data`` holds non-negative integer symbols. Returns where each suffix begins, and its common prefix with
    the one before, counted up to ``most``.
    """
    kind = np.uint16 if len(data) and data.max() < 2**16 - 1 else np.int64  # short symbols are sorted by radix
    h, inverse = prefix_hashes(data), powers(len(data) + 1)[1]
    count = len(ends)
    longest_first = np.argsort(-lengths, kind="stable")
    ends, lengths = ends[longest_first], lengths[longest_first]
    symbol = lambda begin, k: np.where(lengths[:k] > ends[:k] - begin, data[begin - 1].astype(kind) + kind(1), kind(0))
    begin = ends.astype(np.int32)  # of each string's last inserted suffix
    begins, stops, transform = begin.copy(), begin.copy(), symbol(begin, count)
    common = np.zeros(count, np.int16)
    active, place = count, np.arange(count)
    for j in range(1, int(lengths[0]) + 1 if count else 0):
        active = int(np.searchsorted(-lengths[:active], -j, side="right"))
        order = np.argsort(transform, kind="stable")
        finished = int((transform == 0).sum())  # whole strings have no symbol before them
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - finished + count
        place = rank[place[:active]]
        begin = begin[:active] - 1
        total = len(transform) + active
        old = np.ones(total, bool)
        old[place] = False
        merged = []
        for before, new in ((begins, begin), (stops, ends[:active]), (transform, symbol(begin, active)), (common, np.zeros(active, np.int16))):
            after = np.empty(total, before.dtype)
            after[old], after[place] = before, new
            merged.append(after)
        begins, stops, transform, common = merged
        touched = np.unique(np.concatenate([place, place + 1]))
        touched = touched[(touched > 0) & (touched < total)]
        a, b = begins[touched - 1], begins[touched]
        limit = np.minimum(np.minimum(stops[touched - 1] - a, stops[touched] - b), most)
        common[touched] = common_prefix(h, inverse, a, b, limit)
    return begins, common
