"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with equal sets are one class and are compared once. Two sets that reach
the threshold differ in few shingles, which gives them a key in common:

- a small set lists its subsets of the sizes that an intersection can have;
- a large set is dealt into more blocks than there can be differences, so one block
  at least is equal in both, and inverted lists by block hold its documents.

The boundary is the largest size for which listing subsets costs less than scanning
lists. A bitmap of shingle parities bounds the difference of two sets from below and
rules out nearly all other pairs on a list; it is wider for larger sets, whose
difference would fill a narrow one. What is left falls into small clusters,
in which inverted lists over single shingles count every intersection exactly.

Lists and clusters yield a spanning forest, never all their pairs. Clusters of any
size are compared, large ones tile by tile.

A null or empty text has no shingles and is linked with nothing; repeated rows are
exact copies. Extra columns of the input are ignored by ``link_classes``.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.components import connected_components
from meteolake.llm.identity import numbered
from meteolake.llm.storage import Workspace, stored
from meteolake.llm.words import mixed, shingle_hashes, word_hashes
from meteolake.sources.tables import read_table

BITS = 1024  # of the narrowest bitmap
WIDEST = 8192  # a bitmap goes to every key that its set shares
SCAN_COST = 4  # reading a key's list, in units of writing a key
TILE = 1500  # documents of a cluster that one task holds on each side
TILE_BYTES = 8 << 20  # about as much text of them
SPARE_BITS = np.uint64(24)  # cut off keys, which travel in great numbers; two sets that share one by chance are told apart later
SCAN = 1 << 20  # list entries read at a time

SIGNATURES = "doc_id long, n long, set_a long, set_b long, keys array<long>, bits binary"


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text's lower-cased words."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower().split()), size))


def differences(total: int, percent: int) -> int:
    """Most shingles that two linked sets with ``total`` shingles together can differ in."""
    return total * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def levels(percent: int) -> list[int]:
    """Borders of size levels; linked sets are in the same level or in neighbouring ones."""
    borders = [1]
    while borders[-1] < 1 << 40:
        borders.append(borders[-1] * 100 // percent + 1)
    return borders


def _blocks(level: int, percent: int) -> tuple[int, int]:
    """Number of blocks when the larger set is in this level, and how many equal blocks are certain beyond one."""
    most = differences(2 * (levels(percent)[level + 1] - 1), percent)
    spare = most // 8 + 4
    return most + 1 + spare, spare


def _removals(n: int, percent: int) -> int:
    return n * (100 - percent) // 100


@lru_cache(maxsize=None)
def boundary(percent: int) -> int:
    """Largest set size for which listing subsets costs less than block keys and their lists."""
    n = 1
    while True:
        level = next(i for i, low in enumerate(levels(percent)) if low > n + 1) - 1
        subsets = sum(math.comb(n + 1, r) for r in range(_removals(n + 1, percent) + 1))
        if subsets > SCAN_COST * (_blocks(level, percent)[0] + _blocks(level + 1, percent)[0]):
            return n
        n += 1


def set_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set; linked sets that differ have at least one in common."""
    n, own, light = len(hashes), mixed(hashes), boundary(percent)
    keys = []
    if n <= light:
        total = own.sum(dtype=np.uint64)
        for r in range(_removals(n, percent) + 1):
            gone = np.array([sum(some) % (1 << 64) for some in combinations(own.tolist(), r)], np.uint64)
            keys.append(mixed(total - gone))
    if 100 * n >= percent * (light + 1):
        level = int(np.searchsorted(levels(percent), n, side="right")) - 1
        for larger in (level, level + 1):
            blocks, spare = _blocks(larger, percent)
            at = (hashes % np.uint64(blocks)).astype(np.int64)
            content = np.zeros(blocks, np.uint64)
            np.add.at(content, at, own)
            filled = np.bincount(at, minlength=blocks) > 0
            if blocks - filled.sum() > spare:
                filled[:] = True  # equal blocks may all be empty ones
            keys.append(mixed(content + mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(larger << 32)))[filled])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def bitmap_width(n: int, percent: int) -> int:
    """Bits for a set of size ``n``: four times what linked sets can differ in, while unrelated ones differ in half of all bits."""
    width = BITS
    while width < min(4 * differences(2 * n, percent), WIDEST):
        width *= 2
    return width


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's size and fingerprint, keys and parity bitmap."""
    def one(doc_id, text):
        own = shingles(text, size)
        if not len(own):
            return doc_id, 0, doc_id, 0, [], b""
        a, b = mixed(own).sum(dtype=np.uint64), mixed(own + np.uint64(1)).sum(dtype=np.uint64)
        width = bitmap_width(len(own), percent)
        parity = np.bincount((mixed(own) % np.uint64(width)).astype(np.int64), minlength=width) % 2
        return doc_id, len(own), a.astype(np.int64), b.astype(np.int64), (set_keys(own, percent) >> SPARE_BITS).astype(np.int64), np.packbits(parity).tobytes()

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at : at + 500]
                yield pd.DataFrame([one(*row) for row in zip(part.doc_id, part.text)], columns=["doc_id", "n", "set_a", "set_b", "keys", "bits"])

    return docs.select("doc_id", "text").mapInPandas(run, SIGNATURES)


def _forest(n: int, a: np.ndarray, b: np.ndarray, parent: list[int]) -> None:
    """Join the given pairs in a disjoint-set forest whose roots are the smallest members."""
    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    for x in range(n):
        parent[x] = root(x)


def _folded(bits: pd.Series, size: int) -> np.ndarray:
    """Bitmaps at a common size in bytes: the parts of a wider one, added up, are the narrower one."""
    out, sizes = np.empty((len(bits), size // 8), np.uint64), bits.map(len).to_numpy()
    for own in np.unique(sizes):
        parts = np.frombuffer(b"".join(bits[sizes == own]), np.uint64).reshape(-1, own // size, size // 8)
        out[sizes == own] = np.bitwise_xor.reduce(parts, axis=1)
    return out


def _screen(percent: int):
    """Per key list, a spanning forest of the pairs that the bitmaps don't rule out."""
    def near(bits, n, i, j):
        apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=-1, dtype=np.int64)
        return apart * (100 + percent) <= (n[i] + n[j]) * (100 - percent)

    def lists(rows):
        sizes = rows.bits.map(len).groupby(rows.key.to_numpy()).transform("min")
        found = np.unique(np.concatenate([forests(part, size) for size, part in rows.groupby(sizes.to_numpy())]), axis=0)
        return pd.DataFrame(found[found[:, 0] != found[:, 1]], columns=["a", "b"])

    def forests(rows, size):
        rows = rows.sort_values(["key", "doc_id"])
        doc, n = rows.doc_id.to_numpy(), rows.n.to_numpy()
        bits = _folded(rows.bits, size)
        borders = np.concatenate(([0], np.flatnonzero(np.diff(rows.key.to_numpy())) + 1, [len(rows)]))
        sizes = np.diff(borders)
        pairs = borders[:-1][sizes == 2]
        pairs = pairs[near(bits, n, pairs, pairs + 1)]
        found = [np.stack([doc[pairs + 1], doc[pairs]], axis=1)]
        for k in np.flatnonzero(sizes > 2):
            low, high = borders[k], borders[k + 1]
            parent = list(range(high - low))
            for i in range(low, high):
                j = np.arange(i + 1, high)
                close = j[near(bits, n, i, j)] - low
                _forest(0, np.full(len(close), i - low), close, parent)
            _forest(len(parent), np.empty(0), np.empty(0), parent)
            found.append(np.stack([doc[low:high], doc[low + np.array(parent)]], axis=1))
        return np.concatenate(found)

    def run(batches):
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = rows.key.iloc[-1] if len(rows) else None
            done, held = rows[rows.key != last], rows[rows.key == last]
            if len(done):
                yield lists(done)
        if held is not None and len(held):
            yield lists(held)

    return run


def _exact(size: int, percent: int):
    """Within a cluster, or between two tiles of one, link every document to the smallest it is connected with."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
        sets = [shingles(text, size) for text in rows.text]
        n = np.array([len(s) for s in sets])
        doc = np.repeat(np.arange(len(sets)), n)
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(token, kind="stable")
        holders, first = doc[order].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(token))))
        parent, at = list(range(len(sets))), np.concatenate(([0], np.cumsum(n)))
        for i in range(1, len(sets)):
            own = token[at[i] : at[i + 1]]
            own = own[first[own + 1] - first[own] > 1]
            both = np.zeros(i, np.int64)
            for part in np.array_split(own, len(own) * len(sets) // SCAN + 1) if len(own) else []:
                lengths = first[part + 1] - first[part]
                inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                both += np.bincount(holders[np.repeat(first[part], lengths) + inside], minlength=i)[:i]
            linked = np.flatnonzero(100 * both >= percent * (n[i] + n[:i] - both))
            _forest(0, np.full(len(linked), i), linked, parent)
        _forest(len(parent), np.empty(0), np.empty(0), parent)
        ids = rows.doc_id.to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[parent]}).query("a != b")

    return links


def _linked_clusters(docs: DataFrame, clusters: DataFrame, size: int, percent: int, work: Workspace) -> DataFrame:
    """Components of the exact links inside clusters of screened documents; large clusters are compared by pairs of tiles."""
    members = clusters.select("component", "node").union(clusters.select("component", F.col("component").alias("node")).distinct())
    lengths = docs.select(F.col("doc_id").alias("node"), F.octet_length("text").cast("long").alias("bytes"))
    totals = members.join(lengths, "node").groupBy("component").agg(F.count("*").alias("members"), F.sum("bytes").alias("bytes"))
    members = members.join(totals, "component")
    tiles = F.greatest(F.floor((F.col("members") - 1) / TILE), F.floor(F.col("bytes") / TILE_BYTES)).cast("int")  # the last tile's number
    own = F.pmod(F.xxhash64("doc_id"), tiles + 1).cast("int")
    pair = F.transform(F.sequence(F.lit(0), tiles), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    # Pairs are listed after the join: a large cluster has many for each document, and the join may broadcast this side.
    texts = docs.select("doc_id", "text").join(members.withColumnRenamed("node", "doc_id"), "doc_id")
    texts = texts.select("doc_id", "text", "component", F.explode(pair).alias("tile"))
    return connected_components(texts.groupBy("component", "tile").applyInPandas(_exact(size, percent), "a long, b long"), work)


def link_classes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links of at least ``percent`` similarity."""
    with Workspace(docs.sparkSession) as work:
        found = work.stored(signatures(docs, size, percent), "signatures")
        same = ["n", "set_a", "set_b"]
        classes = found.groupBy(same).agg(F.min("doc_id").alias("first_id"))
        # The few copies are taken out, not the many others picked: a small table can be broadcast, so keys stay in place.
        firsts = classes.select(F.col("first_id").alias("doc_id"))
        copies = work.stored(found.select("doc_id").join(firsts, "doc_id", "left_anti").distinct(), "copies")
        one = found.filter("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
        listed = one.select("doc_id", F.explode("keys").alias("key"))
        shared = listed.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).filter("holders > 1").drop("holders")
        lists = shared.join(one.select("doc_id", "n", "bits"), "doc_id").repartition("key").sortWithinPartitions("key")
        clusters = connected_components(lists.mapInPandas(_screen(percent), "a long, b long"), work)
        components = _linked_clusters(docs, clusters, size, percent, work)
        named = classes.join(components, F.col("first_id") == F.col("node"), "left")
        named = named.select(*same, F.coalesce("component", "first_id").alias("component_id"))
        return stored(found.select("doc_id", *same).join(named, same).select("doc_id", F.col("n").alias("n_shingles"), "component_id"), "near-copies")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under 90 % similarity of three-word shingles."""
    return link_classes(read_table(spark, folder, "documents"), 3, 90)


def near_copy_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: keep the first document of each group under 80 % similarity of five-word shingles.

    Rows without a ``doc_id`` all stay. Different texts under one ``doc_id`` are
    documents of their own; only rows that repeat the text too are dropped.
    """
    known = numbered(docs.filter(F.col("doc_id").isNotNull()), "__doc")
    linked = link_classes(known.select(F.col("__doc").alias("doc_id"), "text"), 5, 80)
    groups = linked.groupBy(F.col("doc_id").alias("__doc")).agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    # Most texts are neither copies nor repeated, and stay where they are.
    others = stored(groups.filter("rows > 1 OR first < __doc"), "near-copies")
    once = known.join(others, "__doc", "left_anti")
    repeated = known.join(others.filter("first = __doc"), "__doc", "left_semi").dropDuplicates(["__doc"])
    return once.union(repeated).select(docs.columns).union(docs.filter(F.col("doc_id").isNull()))
