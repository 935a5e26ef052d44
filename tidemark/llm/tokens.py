"""Token ids of whole texts by a tokenizer file, with a cache of the words seen by each worker.

Pre-tokenizers of this family never join what a single space separates, nor a letter and the mark
after it. So a text is cut at the spaces before a visible character, and each distinct piece is
encoded once per worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

CACHED_WORDS = 600_000
MARKS = ".,;:!?|"
_CUT = re.compile(r" (?=\S)")
_SPACES = re.compile(r" \s")
_loaded: dict[str, "Words"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Words:
    """Encodes texts as unsigned 32-bit ids, remembering the ids of each piece that follows a space."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = b'"Lowercase"' in content
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words not seen since the cache last filled up
        self.marks = dict(zip(MARKS, self.encode(list(MARKS))))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def cut(self, text: str) -> list[str]:
        """The first piece, then those that follow a space."""
        if self.lower:
            try:  # in these characters, lower-casing ahead of the tokenizer changes nothing
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        return _CUT.split(text) if text[-1:] == " " or _SPACES.search(text) else text.split(" ")

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        missing = pieces.difference(self.known)
        self.known.update((w, self.older[w]) for w in missing.intersection(self.older))
        missing = missing.difference(self.older)
        marked = [w for w in missing if len(w) > 1 and w[-1] in self.marks and w[-2].isalpha()]
        stems = {w[:-1] for w in marked}.difference(self.known)
        self.known.update((w, self.older[w]) for w in stems.intersection(self.older))
        plain = list(missing.difference(marked).union(stems).difference(self.known))
        self.known.update(zip(plain, self.encode([" " + w for w in plain])))
        for w in marked:
            self.known[w] = self.known[w[:-1]] + self.marks[w[-1]]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian bytes; null texts have none."""
        texts = [t or "" for t in texts]
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        pieces = [[t] if i in whole else self.cut(t) for i, t in enumerate(texts)]
        self.learn(set().union(*(p[1:] for p in pieces)))
        known = self.known.__getitem__
        return [first + b"".join(map(known, p[1:])) for first, p in zip(self.encode([p[0] for p in pieces]), pieces)]


def words_of(content: bytes) -> Words:
    """The worker's cache for a tokenizer file's content."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _loaded:
        _loaded[key] = Words(content)
    return _loaded[key]
