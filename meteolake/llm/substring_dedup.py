"""Exact removal of word passages that an earlier document already holds.

Of all windows of 13 consecutive words, those that also start in a document with a
smaller ``doc_id`` are repeats, and every word they cover goes. Windows are grouped
by their minimiser, the smallest hash among their word triples. Neighbouring windows
nearly always share it, so they travel as one packed string to its bucket. There the
strings are sorted by minimiser and document, and windows are compared as text, so
hashes decide only where windows meet, never whether they are equal.

Before anything is shuffled, each task settles repeats among the documents it holds:
a passage that a third of all documents share leaves a task once, not once for each
document. Strings for one bucket are compressed together.

Null and empty texts have no words and stay as they are. ``doc_id`` identifies a
document: repeated rows are no repeats of each other, and what is removed from one
row of an id is removed, by word position, from all. Extra columns pass through.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.identity import numbered
from meteolake.llm.words import shingle_hashes, word_hashes
from meteolake.sources.tables import read_table

WINDOW = 13
TRIPLE = 3
BUCKET_BYTES = 16 << 20  # text per bucket; sets their number
PACKET_BYTES = 8 << 20  # text that a task packs at a time

PACKETS = "bucket long, minimisers binary, docs binary, starts binary, strings binary, settled binary"
RANGES = "doc_id long, first int, last int"


def packed_runs(words: list[bytes], window: int = WINDOW):
    """(minimiser, first word, packed string) for each run of windows that share a minimiser."""
    if len(words) < window:
        return
    hashes = shingle_hashes(word_hashes(words), TRIPLE)
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, window - TRIPLE + 1).min(axis=1)
    borders = [0, *(np.flatnonzero(smallest[1:] != smallest[:-1]) + 1).tolist(), len(smallest)]
    text = b" ".join(words) + b" "
    at = np.concatenate(([0], np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1)).tolist()
    for (a, b), minimiser in zip(pairwise(borders), smallest[borders[:-1]].tolist()):
        yield minimiser, a, text[at[a] : at[b + window - 1] - 1]


def _packets(rows: list[tuple[int, str]], buckets: int, window: int) -> pd.DataFrame:
    """Pack the rows' windows by bucket; what a smaller document among the rows also holds is settled here."""
    seen: dict[bytes, int] = {}
    out: dict[int, tuple[list, list, list, list]] = {}
    settled = []
    for doc, text in sorted(rows):
        for minimiser, first, string in packed_runs(text.encode().split(), window):
            if seen.setdefault(string, doc) < doc:
                settled.append((doc, first, first + string.count(b" ") + 1))
                continue
            for column, value in zip(out.setdefault(minimiser % buckets, ([], [], [], [])), (minimiser >> 32, doc, first, string)):
                column.append(value)
    squeeze = zstandard.ZstdCompressor(level=3).compress
    array = lambda values, kind: squeeze(np.array(values, kind).tobytes())
    made = [(b, array(m, "u4"), array(d, "i8"), array(s, "i4"), squeeze(b"\n".join(t)), None) for b, (m, d, s, t) in out.items()]
    if settled:
        made.append((settled[0][0] % buckets, None, None, None, None, array(settled, "i8")))
    return pd.DataFrame(made, columns=["bucket", "minimisers", "docs", "starts", "strings", "settled"])


def _repeats(minimisers: np.ndarray, docs: np.ndarray, starts: np.ndarray, strings: list[bytes], window: int):
    """(document, first word, last word + 1) for each run of windows that a smaller document holds too."""
    order = np.lexsort((docs, minimisers))
    keys = minimisers[order]
    borders = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    for k in np.flatnonzero(np.diff(borders) > 1).tolist():
        group = order[borders[k] : borders[k + 1]].tolist()
        if docs[group[0]] == docs[group[-1]]:
            continue
        first_doc: dict[bytes, int] = {}
        for row in group:
            string, doc, start = strings[row] + b" ", int(docs[row]), int(starts[row])
            at = [0, *(np.flatnonzero(np.frombuffer(string, np.uint8) == 32) + 1).tolist()]
            run = None
            for i in range(len(at) - window):
                if first_doc.setdefault(string[at[i] : at[i + window]], doc) < doc:
                    run = (run[0] if run else start + i, start + i + window)
                elif run:
                    yield doc, *run
                    run = None
            if run:
                yield doc, *run


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (first, last exclusive) that repeat windows of smaller documents."""
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def pack(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(batch.doc_id.tolist(), batch.text):
                rows.append(row)
                held += len(row[1])
                if held >= PACKET_BYTES:
                    yield _packets(rows, buckets, window)
                    rows, held = [], 0
        if rows:
            yield _packets(rows, buckets, window)

    def compare(packets: pd.DataFrame) -> pd.DataFrame:
        expand = zstandard.ZstdDecompressor().decompress
        array = lambda column, kind: np.concatenate([np.frombuffer(expand(x), kind) for x in column])
        ranges = [array(packets.settled.dropna(), "i8").reshape(-1, 3)] if packets.settled.notna().any() else []
        full = packets[packets.strings.notna()]
        if len(full):
            strings = [s for x in full.strings for s in expand(x).split(b"\n")]
            found = list(_repeats(array(full.minimisers, "u4"), array(full.docs, "i8"), array(full.starts, "i4"), strings, window))
            ranges.append(np.array(found, "i8").reshape(-1, 3))
        return pd.DataFrame(np.concatenate(ranges), columns=["doc_id", "first", "last"])

    return texts.mapInPandas(pack, PACKETS).groupBy("bucket").applyInPandas(compare, RANGES)


def with_kept_words(docs: DataFrame, window: int = WINDOW, name: str = "kept") -> DataFrame:
    """The documents with a column ``name``: their remaining words joined by one space, and the numbers of words before and removed."""
    ranges = repeated_ranges(docs, window).groupBy(F.col("doc_id").alias("__doc")).agg(
        F.collect_list("first").alias("__first"), F.collect_list("last").alias("__last"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        def one(text, first, last):
            words = (text or "").encode().split()
            if first is None:
                return b" ".join(words).decode(), len(words), 0
            change = np.zeros(len(words) + 1, int)
            np.add.at(change, np.minimum(first, len(words)), 1)
            np.add.at(change, np.minimum(last, len(words)), -1)
            left = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
            return b" ".join([words[i] for i in left]).decode(), len(words), len(words) - len(left)

        return pd.DataFrame([one(*row) for row in zip(texts, firsts, lasts)], columns=["text", "n_words", "n_removed"])

    joined = docs.join(ranges, F.col("doc_id") == F.col("__doc"), "left")
    return joined.withColumn(name, keep("text", "__first", "__last")).drop("__doc", "__first", "__last")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many repeat earlier documents, and a digest of the rest."""
    kept = with_kept_words(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def passage_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: cut repeated passages; texts without any keep their layout.

    Rows without a ``doc_id`` and different texts under one are documents of their own.
    """
    cut = F.when(F.col("__kept.n_removed") > 0, F.col("__kept.text")).otherwise(F.col("text"))
    marked = numbered(docs, "__number").withColumnRenamed("doc_id", "__id").withColumnRenamed("__number", "doc_id")
    whole = with_kept_words(marked, name="__kept").withColumn("text", cut)
    return whole.drop("doc_id").withColumnRenamed("__id", "doc_id").select(docs.columns)
