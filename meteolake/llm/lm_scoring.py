"""Log-probability of whole texts under context-tree weighting, next to a word-frequency baseline.

A text is its words in lower case (A to Z), joined by one space, and an end; layout and
capitals are not scored. A byte is eight binary choices, and its context is the bytes before it. At every
depth from 0 to 5 bytes, a Krichevsky-Trofimov estimator counts the choices of the
training texts. Context-tree weighting mixes the depths by how well each would have
coded them. A context that was never seen leaves the choice to the depth above it.

Texts are dealt into blocks. A block gathers which words and six-byte strings it
holds and how often its training texts use them; the counts of all blocks are summed
by Spark, and each block gets back the values of just its own strings. So no table
that grows with the corpus is ever broadcast or collected.

A null text counts as empty and still has an end. Repeated rows are scored, and
learned from, one by one. Extra columns of the input are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import stored
from meteolake.llm.words import word_hashes
from meteolake.sources.tables import read_table

DEPTH = 5
BLOCK_BYTES = 24 << 20
CHUNK = 1 << 20  # strings counted at a time
END = 255  # ends a text; no UTF-8 text holds this byte

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def strings(text: bytes) -> np.ndarray:
    """Every byte of a text and its end, each with the bytes of context before it, as one number."""
    data = np.frombuffer(bytes(DEPTH) + text + bytes([END]), np.uint8).astype(np.int64)
    n = len(data) - DEPTH
    return sum(data[k : k + n] << 8 * (DEPTH - k) for k in range(DEPTH + 1))


def chunks(parts):
    """The parts in lists of about CHUNK values."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _merged(found: list) -> tuple[np.ndarray, np.ndarray]:
    """Values with counts, each value once."""
    values, counts = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return values[first], np.add.reduceat(counts, first)


def _counted(learnt, others) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of both, with their counts in the parts to learn from."""
    found, held, whole = [], 0, 0
    for counts, parts in ((1, learnt), (0, others)):
        for chunk in chunks(parts):
            values, n = np.unique(np.concatenate(chunk), return_counts=True)
            found.append((values, n * counts))
            held += len(values)
            if held > 2 * whole + 2 * CHUNK:  # merge now and then, so repeats don't pile up
                found = [_merged(found)]
                held = whole = len(found[0][0])
    return _merged(found) if held else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def gather(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's distinct words (by hash) and strings, with their counts in its training texts."""
    # Texts are taken apart one by one, twice: a block's words would not fit as objects.
    each = lambda out: map(words_of, rows.text[rows.held_out == out])
    words, of_words = _counted(*((word_hashes(w).astype(np.int64) for w in each(out)) for out in (False, True)))
    found, of_found = _counted(*((strings(b" ".join(w)) for w in each(out)) for out in (False, True)))
    kinds = np.repeat([True, False], [len(words), len(found)])
    return pd.DataFrame({"block": rows.block.iloc[0], "word": kinds, "key": np.concatenate([words, found]), "n": np.concatenate([of_words, of_found])})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0: Stirling's series eight steps further on."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + k) for k in range(8))


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that a Krichevsky-Trofimov estimator gives to this many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def choices(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes (1 to 255) that lead to each byte and the bit chosen at each."""
    k = np.arange(8)
    return (1 << k) | (byte[:, None] >> (8 - k)), byte[:, None] >> (7 - k) & 1


def weigh(rows: pd.DataFrame) -> pd.DataFrame:
    """Mix the depths from the deepest to 2 for all strings that share the two bytes before the last.

    Returns each string's eight probabilities, and, as rows with a node, what the
    depths above need: zeros, ones and weighted log-probability.
    """
    key, n = rows.key.to_numpy(), rows.n.to_numpy().astype(float)
    node, bit = choices(key & 255)
    mixed, seen_below, below, inner = None, None, None, None
    for depth in range(DEPTH, 1, -1):
        context = (key >> 8) & ((1 << 8 * depth) - 1)
        ids, at = np.unique((context[:, None] << 8 | node).ravel(), return_inverse=True)
        at = at.reshape(node.shape)
        count = lambda which: np.bincount(at.ravel(), (n[:, None] * which).ravel(), len(ids))
        zeros, ones = count(1 - bit), count(bit)
        total = zeros + ones
        kt = (np.where(bit, ones[at], zeros[at]) + 0.5) / (total[at] + 1)
        own = kt_log(zeros, ones)
        if mixed is None:
            weighted, mixed = own, kt
        else:
            up = np.zeros(len(inner), np.int64)
            up[below.ravel()] = at.ravel()
            children = np.bincount(up, weighted, len(ids))
            weighted = np.logaddexp(own, children) - math.log(2)
            share = np.exp(own - math.log(2) - weighted)[at]
            mixed = share * kt + (1 - share) * np.where(seen_below, mixed, kt)
        below, inner, seen_below = at, ids, total[at] > 0
    chances = np.where(seen_below, mixed, -1.0)
    strings_ = pd.DataFrame({"key": key, "node": 0, "zeros": 0.0, "ones": 0.0, "weighted": 0.0, "chances": list(chances)})
    nodes = pd.DataFrame({"key": key[0] >> 8 & 255, "node": ids & 255, "zeros": zeros, "ones": ones, "weighted": weighted, "chances": None})
    return pd.concat([strings_, nodes])


def upper_depths(rows: list) -> tuple[np.ndarray, ...]:
    """For depths 0 and 1: counts of both choices and the estimator's share, by last byte and node (at most 65,280 rows)."""
    counts, below = np.zeros((2, 256, 256)), np.zeros((256, 256))
    for r in rows:
        counts[:, r.key, r.node] = r.zeros, r.ones
        below[r.key, r.node] = r.weighted
    own = kt_log(*counts)
    weighted = np.logaddexp(own, below) - math.log(2)
    top = counts.sum(axis=1)
    own_top = kt_log(*top)
    return counts, np.exp(own - math.log(2) - weighted), top, np.exp(own_top - np.logaddexp(own_top, weighted.sum(axis=0)))


def string_scores(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10-probability of each string's last byte after the others."""
    by_context = F.expr("(key >> 8) & 65535")
    parts = stored(
        counts.groupBy(by_context.alias("context")).applyInPandas(weigh, "key long, node int, zeros double, ones double, weighted double, chances array<double>"),
        "context-trees",
    )
    sums = parts.filter("node > 0").groupBy("key", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")])
    one, share_one, top, share_top = upper_depths(sums.collect())

    def finish(batches):
        for batch in batches:
            if len(batch):
                key = batch.key.to_numpy()
                node, bit = choices(key & 255)
                last = (key >> 8 & 255)[:, None]
                kt = lambda counts, at: (counts[(bit, *at)] + 0.5) / (counts[(0, *at)] + counts[(1, *at)] + 1)
                chances, of_one, of_top = np.stack(batch.chances), kt(one, (last, node)), kt(top, (node,))
                chances = np.where(chances < 0, of_one, chances)
                lower = share_one[last, node] * of_one + (1 - share_one[last, node]) * chances
                lower = np.where(one[0][last, node] + one[1][last, node] > 0, lower, of_top)
                yield pd.DataFrame({"key": key, "value": np.log10(share_top[node] * of_top + (1 - share_top[node]) * lower).sum(axis=1)})

    return parts.filter("node = 0").select("key", "chances").mapInPandas(finish, "key long, value double")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text, learning from those that are not held out."""
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    totals = texts.agg(F.sum(F.octet_length("text").cast("long")), F.count(F.when(~F.col("held_out"), 1))).first()
    blocks, ends = (totals[0] or 0) // BLOCK_BYTES + 1, totals[1]
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    held = stored(texts.groupBy("block").applyInPandas(gather, "block long, word boolean, key long, n long"), "strings")

    # A word has one row per block at most, so a window over it stays small.
    words = held.filter("word").select("block", "key", F.sum("n").over(Window.partitionBy("key")).alias("total"))
    words = stored(words, "word-counts")
    known = words.filter("total > 0").groupBy("key").agg(F.first("total").alias("total")).agg(F.count("*"), F.sum("total")).first()
    tokens, distinct = (known[1] or 0) + ends, known[0] + bool(ends)
    found = held.filter("NOT word").select("block", "key", "n")
    values = found.join(string_scores(found.groupBy("key").agg(F.sum("n").alias("n"))), "key")
    lookup = words.select("block", F.lit(True).alias("word"), "key", F.col("total").cast("double").alias("value")).union(
        values.select("block", F.lit(False), "key", "value"))

    def sums(parts, keys, values):
        """Each part's sum of the values of its members; sorted lookups stay in the cache."""
        for chunk in chunks(parts):
            asked, inverse = np.unique(np.concatenate(chunk), return_inverse=True)
            borders = np.cumsum([0, *map(len, chunk)])
            total = np.concatenate(([0.0], np.cumsum(values[np.searchsorted(keys, asked)][inverse])))
            yield from (total[borders[1:]] - total[borders[:-1]]).tolist()

    def score_block(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        words, found = (table[table.word == is_word].sort_values("key") for is_word in (True, False))
        keys, totals = words.key.to_numpy(), words.value.to_numpy()
        counted = []
        for text in rows.text:
            counts = np.append(totals[np.searchsorted(keys, word_hashes(words_of(text)).astype(np.int64))], ends)
            counted.append((len(counts), int((counts > 0).sum()), np.log10((counts + 1) / (tokens + distinct + 1)).sum()))
        out = pd.DataFrame(counted, columns=["n_tokens", "n_known", "base_score"])
        out["score"] = list(sums((strings(b" ".join(words_of(t))) for t in rows.text), found.key.to_numpy(), found.value.to_numpy()))
        return pd.concat([rows[["doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    scored = texts.groupBy("block").cogroup(lookup.groupBy("block")).applyInPandas(score_block, SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and model score of every document; a seventh of them, by checksum of the id, is held out."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
