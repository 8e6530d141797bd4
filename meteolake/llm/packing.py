"""Packing of tokenized documents into fixed windows with next to no padding.

Every document is its token ids and one end id. It is first cut into full windows
and a tail. Which tails share a window is decided on the histogram of tail lengths
alone: combinations of few pieces that fill a window exactly are enumerated,
non-negative least squares says how often to repeat each, and the rounded counts
are taken. The tails left over are laid end to end and cut at window borders, so
only the very last window can hold padding.

A null text is an empty document of one end id. Repeated rows are packed one by
one. Only ``doc_id`` and ``text`` of the input are used; other columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.byte_bpe import broadcast_file, token_ids, vocabulary_file
from meteolake.llm.storage import stored
from meteolake.sources.tables import read_table

WINDOW = 2048
END_ID = 1
MAX_COPIES = 6  # pieces of one length in a combination; one of another length may join them
SWEEPS = 60
ROWS_PER_BUCKET = 20_000
BATCH = 256
NO_ID = -(1 << 63)  # stands for a missing id where a column of numbers can't hold nulls

LOTS = "doc_id long, doc_tokens long, start long, length int, copies long, crcs array<long>, ids binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cut_into_lots(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Per document a lot of its full windows and a lot of its tail, each only if there is one.

    Checksums are taken while the ids are at hand. A tail keeps its ids, as it may be cut later.
    """
    content = broadcast_file(docs.sparkSession, vocabulary)

    def lots(doc_id, text, ids_of):
        ids = ids_of(text or "") + END_ID.to_bytes(4, "little")
        total, full = len(ids) // 4, len(ids) // 4 // window
        crc = lambda a, b: zlib.crc32(ids[4 * a : 4 * b])
        if full:
            yield doc_id, total, 0, window, full, [crc(k * window, (k + 1) * window) for k in range(full)], None
        if total > full * window:
            tail = np.frombuffer(ids, "<u4", offset=4 * full * window)
            short = tail.astype("<u2") if tail.max() < 1 << 16 else tail
            yield doc_id, total, full * window, len(tail), 1, [crc(full * window, total)], short.tobytes()

    def run(batches):
        ids_of = token_ids(content.value).ids
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch[at : at + BATCH]
                yield pd.DataFrame([lot for row in zip(part.doc_id, part.text) for lot in lots(*row, ids_of)], columns=LOTS.replace(",", "").split()[::2])

    return docs.select("doc_id", "text").mapInPandas(run, LOTS)


def combinations(histogram: dict[int, int], window: int) -> list[dict[int, int]]:
    """Ways to fill a window exactly with up to MAX_COPIES pieces of one length and at most one of another."""
    found = []
    for length in histogram:
        for copies in range(1, min(MAX_COPIES, window // length) + 1):
            rest = window - copies * length
            if not rest:
                found.append({length: copies})
            elif rest in histogram and rest != length and (copies > 1 or rest > length):
                found.append({length: copies, rest: 1})
    return found


def repeat_counts(combos: list[dict[int, int]], histogram: dict[int, int]) -> list[float]:
    """Non-negative least squares of the combinations' lengths against the histogram, by coordinate descent."""
    rest, counts = {k: float(v) for k, v in histogram.items()}, [0.0] * len(combos)
    for _ in range(SWEEPS):
        for j, combo in enumerate(combos):
            step = sum(n * rest[k] for k, n in combo.items()) / sum(n * n for n in combo.values())
            step = max(step, -counts[j])
            if step:
                counts[j] += step
                for k, n in combo.items():
                    rest[k] -= n * step
    return counts


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> pd.DataFrame:
    """Where pieces go, by length and rank among the pieces of that length.

    A row covers the ranks from ``first`` on: each window from position ``base`` on
    takes ``per_window`` of them, side by side. The plan has as many rows as there
    are lengths and combinations, however many documents there are.
    """
    full, rows, used = histogram.get(window, 0), [], dict.fromkeys(histogram, 0)
    if full:
        rows.append((window, 0, 0, 1))
    tails = {k: v for k, v in histogram.items() if k < window}
    combos, position = combinations(tails, window), full * window
    counts = repeat_counts(combos, tails)
    for j in sorted(range(len(combos)), key=lambda j: -counts[j]):
        times = min([int(counts[j]), *((tails[k] - used[k]) // n for k, n in combos[j].items())])
        if times:
            inside = 0
            for k, n in combos[j].items():
                rows.append((k, used[k], position + inside, n))
                used[k] += times * n
                inside += n * k
            position += times * window
    for k in sorted(tails, reverse=True):
        if tails[k] > used[k]:
            rows.append((k, used[k], position, 1 << 60))
            position += (tails[k] - used[k]) * k
    return pd.DataFrame(rows, columns=["length", "first", "base", "per_window"]).sort_values(["length", "first"])


def ranked(lots: DataFrame) -> DataFrame:
    """``rank``: pieces of the same length before this lot. A common length is ranked in many buckets side by side."""
    buckets = lots.count() // ROWS_PER_BUCKET + 1
    bucketed = lots.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "crcs"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = bucketed.groupBy("length", "bucket").agg(F.sum("copies").alias("n"))
    bases = bases.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "crcs").rowsBetween(Window.unboundedPreceding, -1)
    own = bucketed.withColumn("own", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
    return own.join(bases, ["length", "bucket"]).withColumn("rank", F.col("base") + F.col("own"))


def place(lots: DataFrame, plan: pd.DataFrame, window: int = WINDOW) -> DataFrame:
    """The pieces of ranked lots, each with its window and its offset there."""
    keys = plan.length.to_numpy("int64") << 44 | plan["first"].to_numpy("int64")
    first, base, per = (plan[c].to_numpy("int64") for c in ("first", "base", "per_window"))

    def pieces(row, position):
        if row.length == window:
            for k in range(row.copies):
                yield row.doc_id, k * window, window, row.crcs[k], row.doc_tokens, position // window + k, 0
            return
        offset = position % window
        if offset + row.length <= window:
            yield row.doc_id, row.start, row.length, row.crcs[0], row.doc_tokens, position // window, offset
            return
        ids, cut = np.frombuffer(row.ids, "<u2" if len(row.ids) == 2 * row.length else "<u4").astype("<u4"), window - offset
        yield row.doc_id, row.start, cut, zlib.crc32(ids[:cut].tobytes()), row.doc_tokens, position // window, offset
        yield row.doc_id, row.start + cut, row.length - cut, zlib.crc32(ids[cut:].tobytes()), row.doc_tokens, position // window + 1, 0

    def run(batches):
        for batch in batches:
            at = np.searchsorted(keys, batch.length.to_numpy("int64") << 44 | batch["rank"].to_numpy("int64"), side="right") - 1
            i = batch["rank"].to_numpy("int64") - first[at]
            positions = base[at] + i // per[at] * window + i % per[at] * batch.length.to_numpy("int64")
            rows = [p for row, position in zip(batch.itertuples(), positions.tolist()) for p in pieces(row, position)]
            yield pd.DataFrame(rows, columns=PIECES.replace(",", "").split()[::2])

    return lots.mapInPandas(run, PIECES)


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its checksum, window and offset."""
    lots = stored(cut_into_lots(docs, vocabulary, window), "packing-lots")
    histogram = {r.length: r.n for r in lots.groupBy("length").agg(F.sum("copies").alias("n")).collect()}  # at most ``window`` rows
    return place(ranked(lots), plan_windows(histogram, window), window)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: pack what the earlier stages kept."""
    known = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    return pack(known, vocabulary_file("byte_bpe_50k.json")).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
