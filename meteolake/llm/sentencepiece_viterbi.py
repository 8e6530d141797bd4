"""Encoding and decoding with a SentencePiece BPE model, by Viterbi over many words at once.

Merging leaves exactly one last piece for every prefix of a word: the one that fits
the last piece of the prefix before it, where two pieces fit if merging their joined
text gives them back. So the merges need not be replayed. Hashes of all runs of
characters first find every piece in all distinct words at once. Then the words advance
together, one character at a time: misfits are masked, and the maximum over the rest
is stored as the back-pointer.

No piece has a space after a letter, so texts are cut into words, spaces first.
Characters without a piece become byte pieces. Null and empty texts give no pieces;
repeated rows are encoded one by one; extra columns pass through.
"""

from __future__ import annotations

import functools
import math
import re
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import broadcast_file, vocabulary_file
from meteolake.llm.words import mixed
from meteolake.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
BORDER = "\U0010ffff"  # stands between words; no piece holds it
GROUP = 10_000  # words that advance together
SLOT_BITS = 21  # log of the number of remembered pairs of pieces
BUCKET_BITS = 20  # leading bits of a hash that find pieces
LOT = 1 << 21  # characters of text whose new words are encoded together
RECENT = 200_000  # words remembered, and as many from before that
ARROW_ROWS = 1000  # texts that a worker holds at a time, with their pieces and what they decode to
UNKNOWN, NONE = -1, -2


def split_words(text: str) -> list[str]:
    """The matches of ``WORD``, found faster if no two spaces follow each other."""
    if 2 * SPACE in text or not text:
        return WORD.findall(text)
    return (text[0] + text[1:].replace(SPACE, f" {SPACE}")).split(" ")


def hashed_runs(chars: np.ndarray, longest: int):
    """Hashes of all runs of one character, then of two, and so on, by their first character."""
    values = hashes = mixed(chars.astype(np.uint64) + np.uint64(1))
    power = np.ones(1, np.uint64)
    for size in range(1, longest + 1):
        yield hashes
        power = power * BASE
        hashes = hashes[1:] + values[:-size] * power


class Model:
    """Pieces of a model as sorted hashes, and the words and pairs of pieces seen so far."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        size = self.processor.get_piece_size()
        self.text = [self.processor.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        self.bytes = {int(self.text[i][3:-1], 16): i for i in range(size) if self.processor.is_byte(i)}
        self.ascii = np.array([self.bytes.get(b, UNKNOWN) for b in range(128)])
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw = [byte_of.get(i, text.encode()) for i, text in enumerate(self.text)]
        self.rank = {self.text[i]: -self.processor.get_score(i) for i in normal}
        if any(rank % 1 for rank in self.rank.values()):
            raise ValueError("not a BPE model: its pieces have probabilities, not merge ranks")
        self.sizes = np.array([*map(len, self.text), 1])  # in characters; the last is for UNKNOWN
        self.sizes[[*self.bytes.values()]] = 1
        self.longest = int(self.sizes[normal].max())
        starts = np.cumsum(self.sizes[normal]) - self.sizes[normal]
        hashes = np.zeros(len(normal), np.uint64)
        for size, runs in enumerate(hashed_runs(np.array([ord(c) for i in normal for c in self.text[i]]), self.longest), 1):
            own = self.sizes[normal] == size
            hashes[own] = runs[starts[own]]
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(normal)[order]
        buckets = self._buckets(self.hashes)
        self.maybe = np.zeros(1 << BUCKET_BITS, bool)  # by a hash's first bits: whether any piece has them
        self.maybe[buckets] = True
        self.first = np.searchsorted(buckets, np.arange(1 << BUCKET_BITS)).astype(np.int32)
        self.fullest = int(np.bincount(buckets).max())
        self.pairs = np.full(1 << SLOT_BITS, -1)  # a pair of pieces seen last, by a hash of it
        self.fits = np.zeros(1 << SLOT_BITS, bool)  # whether its second piece can follow the first
        self.edged: dict[int, tuple] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    def edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """A piece's first parts and its last parts while it is merged, each with the rank that absorbs it."""
        if piece not in self.edged:
            parts = list(self.text[piece])
            firsts, lasts, latest = [], [], -math.inf
            while len(parts) > 1:
                ranks = [self.rank.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
                latest = max(latest, min(ranks))
                if latest == math.inf:  # merging never gives this piece
                    self.edged[piece] = [], []
                    return self.edged[piece]
                best = ranks.index(min(ranks))
                if best == 0:
                    firsts.append((parts[0], latest))
                if best == len(parts) - 2:
                    lasts.append((parts[-1], latest))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.edged[piece] = [*firsts, (parts[0], math.inf)], [*lasts, (parts[0], math.inf)]
        return self.edged[piece]

    def stay_apart(self, before: int, after: int) -> bool:
        """Whether no merge reaches across the border of two pieces; of equal ranks the leftmost merges first."""
        lasts, firsts = self.edges(before)[1], self.edges(after)[0]
        i = j = 0
        while lasts and firsts:
            (left, left_until), (right, right_until) = lasts[i], firsts[j]
            across = self.rank.get(left + right, math.inf)
            if across < left_until and across <= right_until:
                return False
            if left_until == right_until == math.inf:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1
        return False

    def fit(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it; unknown characters merge with nothing."""
        pairs = before * len(self.text) + after
        slots = (pairs.astype(np.uint64) * BASE >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        apart = (before < 0) | (after < 0)
        new = np.flatnonzero((self.pairs[slots] != pairs) & ~apart)
        out = self.fits[slots] | apart
        if len(new):
            some, first, at = np.unique(pairs[new], return_index=True, return_inverse=True)
            fits = np.array([self.stay_apart(*divmod(pair, len(self.text))) for pair in some.tolist()])
            out[new] = fits[at]
            # Of pairs that share a slot the last one stays, with its own answer.
            slots = slots[new[first]]
            self.pairs[slots] = some
            self.fits[slots] = fits[np.searchsorted(some, self.pairs[slots])]
        return out

    def endings(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per character the pieces that end there, shortest first, and their number; each starts with its own piece or ``UNKNOWN``."""
        pieces, number = np.full((self.longest, len(chars)), UNKNOWN, np.int32), np.ones(len(chars), np.int8)
        for size, wanted in enumerate(hashed_runs(chars, self.longest), 1):
            buckets = self._buckets(wanted)
            probed = np.flatnonzero(self.maybe[buckets])
            at, wanted = self.first[buckets[probed]], wanted[probed]
            for _ in range(self.fullest - 1):
                at = np.minimum(at + (self.hashes[at] < wanted), len(self.hashes) - 1)
            found = self.hashes[at] == wanted
            ends = probed[found] + size - 1
            if size == 1:
                pieces[0, ends] = self.ids[at[found]]
            else:
                pieces[number[ends], ends] = self.ids[at[found]]
                number[ends] += 1
        return pieces, number

    def viterbi(self, words: list[str]) -> list[bytes]:
        """Piece ids of words, which come longest first, as 32-bit numbers."""
        lengths = np.array([len(word) for word in words])
        chars = np.frombuffer((BORDER + BORDER.join(words)).encode("utf-32-le"), np.uint32)
        borders = np.cumsum(lengths + 1) - lengths - 1
        pieces, number = self.endings(chars)
        last = np.full(len(chars), NONE)
        last[borders] = UNKNOWN
        for end in range(1, lengths[0] + 1):
            left = borders[: np.searchsorted(-lengths, -end, side="right")] + end
            rank = number[left] - 1
            while len(left):  # the first that fits is the maximum
                piece = pieces[rank, left].astype(np.int64)
                before = last[left - self.sizes[piece]]
                fits = (before != NONE) & self.fit(before, piece)
                last[left[fits]] = piece[fits]
                more = ~fits & (rank > 0)
                left, rank = left[more], rank[more] - 1
        return self._traced(words, chars, borders, borders + lengths, last)

    def _traced(self, words: list[str], chars: np.ndarray, borders: np.ndarray, ends: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Follow the back-pointers of all words at once, from their ends."""
        used, start, at = np.zeros(len(last), bool), borders, ends
        while len(at):
            used[at] = True
            at = at - self.sizes[last[at]]
            start, at = start[at > start], at[at > start]
        ids, until = last[used].astype(np.int32), np.cumsum(used)[ends]
        single = np.flatnonzero((ids == UNKNOWN) & (chars[used] < 128))
        ids[single] = self.ascii[chars[used][single]]
        raw, cuts = ids.tobytes(), [0, *(4 * until).tolist()]
        out = [raw[a:b] for a, b in pairwise(cuts)]
        for row in np.unique(np.searchsorted(until, np.flatnonzero(ids == UNKNOWN), side="right")).tolist():
            out[row] = self._with_bytes(words[row], ids[cuts[row] // 4 : cuts[row + 1] // 4].tolist())
        return out

    def _with_bytes(self, word: str, ids: list[int]) -> bytes:
        """A word's pieces with byte pieces for each unknown character."""
        at, out = 0, []
        for piece in ids:
            if piece == UNKNOWN:
                out += [self.bytes[b] for b in word[at].encode()]
            else:
                out.append(piece)
            at += self.sizes[piece]
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, as 32-bit numbers."""
        words = [split_words(self.processor.normalize(t)) if t else [] for t in texts]
        if len(self.known) > RECENT:  # words in steady use are found again among the older ones
            self.known, self.older = {}, self.known
        new = []
        for word in set().union(*words).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        new.sort(key=len, reverse=True)
        for at in range(0, len(new), GROUP):
            self.known.update(zip(new[at : at + GROUP], self.viterbi(new[at : at + GROUP])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in words]

    def decode(self, ids) -> str:
        """The text of piece ids: bytes joined, space marks as spaces, without the one put before a text."""
        text = b"".join(map(self.raw.__getitem__, np.asarray(ids, np.int32).tolist()))
        return text.decode(errors="replace").replace(SPACE, " ").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def model(content: bytes) -> Model:
    return Model(content)


def with_pieces(docs: DataFrame, path: str) -> DataFrame:
    """The documents with ``pieces``, the piece ids of their text."""
    content = broadcast_file(docs.sparkSession, path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        own = model(content.value)
        lot = texts.str.len().fillna(0).cumsum() // LOT
        return pd.Series([ids for _, part in texts.groupby(lot) for ids in own.encode(part.tolist())], dtype=object)

    return docs.withColumn("pieces", encode("text"))


def with_decoded(docs: DataFrame, path: str) -> DataFrame:
    """The documents with ``decoded``, the text of their ``pieces``."""
    content = broadcast_file(docs.sparkSession, path)

    @F.pandas_udf("string")
    def decode(pieces: pd.Series) -> pd.Series:
        return pieces.map(model(content.value).decode)

    return docs.withColumn("decoded", decode("pieces"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back.

    Sets the session's Arrow batches to fewer rows, so that workers need little memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    path = vocabulary_file("piece_bpe_32k.model")
    docs = with_decoded(with_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), path), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), same.alias("round_trip"), "pieces")
