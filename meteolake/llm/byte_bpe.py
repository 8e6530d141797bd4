"""Byte-level BPE vocabularies (``.json`` files of the ``tokenizers`` library) inside Spark tasks.

A text is taken apart at its single spaces: no token reaches across such a space,
so a space-led word always gives the same tokens and each task keeps those it has
seen. Texts where that does not hold (a space between other white space, or a
special token's string) are tokenized whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import SparkSession

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TIED_SPACE = re.compile(r"\s (?:\s|\Z)")

# Words that a task remembers before it starts afresh; bounds memory, never results.
MAX_KNOWN = 600_000


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str):
    """Send a vocabulary file (a few MB, whatever the corpus) to the executors, which may not see the path."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_names() -> list[str]:
    """The character that stands for each byte: itself if visible in Latin-1, else the next one from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def count_symbols(symbols: str, ranks: dict) -> int:
    """Symbols left after merging adjacent pairs, lowest rank first and leftmost among equals.

    Live symbols form a linked list of start positions; a heap entry is stale when
    the list no longer holds its three borders. Only merges are counted, so no
    token identifier is ever looked up.
    """
    n = len(symbols)
    after = [*range(1, n + 1), n]
    before = [*range(-1, n)]
    heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapify(heap)
    left = n
    while heap:
        _, start, middle, end = heappop(heap)
        if after[start] != middle or after[middle] != end:
            continue
        left -= 1
        after[start], after[middle], before[end] = end, -1, start
        merged = symbols[start:end]
        if end < n and (rank := ranks.get((merged, symbols[end : after[end]]))) is not None:
            heappush(heap, (rank, start, end, after[end]))
        if start and (rank := ranks.get((symbols[before[start] : start], merged))) is not None:
            heappush(heap, (rank, before[start], start, end))
    return left


class Known(dict):
    """Results by word, computed when first asked for."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, word):
        if len(self) >= MAX_KNOWN:
            self.clear()
        self[word] = result = self.compute(word)
        return result


class _Vocabulary:
    def __init__(self, content: bytes):
        spec = json.loads(content)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.spec = spec

    def words(self, text: str) -> list[str] | None:
        """The text's words (a space leads all but the first), or None if it has to be taken whole."""
        if TIED_SPACE.search(text) or any(s in text for s in self.special):
            return None
        return text.split(" ")


class TokenCounter(_Vocabulary):
    """Counts a text's tokens without producing them."""

    def __init__(self, content: bytes):
        super().__init__(content)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.names = dict(enumerate(byte_names()))
        self.pieces = Known(lambda p: count_symbols(p.encode().decode("latin-1").translate(self.names), self.ranks))
        self.known = Known(lambda word: self._count(" " + word))
        self.split = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def _count(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def count(self, text: str) -> int:
        words = self.words(text)
        if words is None:
            parts = self.split.split(text)
            return len(parts) - 1 + sum(map(self._count, parts))
        return self._count(words[0]) + sum(map(self.known.__getitem__, words[1:]))


class TokenIds(_Vocabulary):
    """A text's token ids as little-endian unsigned 32-bit numbers.

    Where ids follow the order of merges, single words go to ``tiktoken``, which
    gives the same ids several times faster.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        ids, merges = self.spec["model"]["vocab"], self.spec["model"]["merges"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        self.encode = self._word_ids(ids) if merged == sorted(set(merged)) and merged[:1] > [255] else self._ids
        self.known = Known(lambda word: self.encode(" " + word))

    def _word_ids(self, ids: dict[str, int]):
        import tiktoken

        byte = {name: b for b, name in enumerate(byte_names())}
        ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in ids.items() if piece not in self.special}
        encode = tiktoken.Encoding("words", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda word: np.array(encode(word), "<u4").tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        words = self.words(text)
        return self._ids(text) if words is None else self.encode(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))


@functools.lru_cache(maxsize=2)
def token_counter(content: bytes) -> TokenCounter:
    return TokenCounter(content)


@functools.lru_cache(maxsize=2)
def token_ids(content: bytes) -> TokenIds:
    return TokenIds(content)
