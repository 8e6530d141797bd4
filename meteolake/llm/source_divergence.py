"""How far the word use of each source departs from its language's other sources.

A term is a run of letters (A to Z, a to z and all characters beyond ASCII), with only A to
Z lower-cased. The texts of a shard stay in their Arrow buffer. An array of pointers to the
starts of all terms in it is put in order by multikey quicksort, eight bytes at a time, so
that equal terms form runs. The length of a run tells how often a term occurs, and the
number of documents it points into is the term's document frequency. Spark adds up the
shards' runs.

Every language keeps the terms of at least three of its documents. Smoothed shares in
billionths and their divergences are whole numbers throughout, so results don't depend on
how the rows are spread.

Null texts, languages and sources are read as empty ones. Repeated rows are documents of
their own. A source without any term still takes part, and a language without kept terms
gives divergences of 0. Extra columns of the input are ignored.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import stored
from meteolake.sources.tables import read_table

SHARD_BYTES = 4 << 20  # text that is sorted at a time
MIN_DOCUMENTS = 3
BILLION = 1_000_000_000
TOP_TERMS = 200
SLICE_TERMS = 20_000  # terms whose shares in all sources one task compares
DEPTH = 4  # steps of eight bytes before the few terms left are compared as whole strings

RUNS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

# Letters in lower case, all other ASCII as 0.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
_FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)


def term_pointers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of letters in a buffer that starts and ends with other bytes."""
    edges = np.flatnonzero(np.diff(data != 0)) + 1
    return edges[::2], edges[1::2] - edges[::2]


def sorted_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the pointers in which equal terms stand together, and each ordered pointer's run.

    Each step sorts the slices that are still equal by their next eight bytes, where the
    end of a term counts as a zero. Slices of one pointer, and terms that have ended, are
    done. The buffer has eight bytes to spare.
    """
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))  # positions in the order that aren't settled yet
    for depth in range(0, 8 * DEPTH, 8):
        own = order[open_]
        left = np.clip(lengths[own] - depth, 0, 8)
        at = np.minimum(starts[own] + depth, len(data) - 8)
        windows = np.lib.stride_tricks.sliding_window_view(data, 8)[at]
        keys = np.ascontiguousarray(windows).view(">u8").ravel().astype(np.uint64) & _FIRST_BYTES[left]
        by_key = np.lexsort((keys, run[open_])) if depth else np.argsort(keys)
        order[open_], keys, before = own[by_key], keys[by_key], run[open_][by_key]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (before[1:] != before[:-1])
        # A run is named by the position it starts at, so splitting one leaves the others' names.
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))
        run[open_] = np.repeat(open_[first], sizes)
        longer = lengths[order[open_]] >= depth + 8
        open_ = open_[longer & (np.repeat(sizes, sizes) > 1)]
        if not len(open_):
            return order, run
    text = data.tobytes()
    rest = sorted((run[p], text[starts[q] : starts[q] + lengths[q]], q) for p, q in zip(open_.tolist(), order[open_].tolist()))
    order[open_] = [q for _, _, q in rest]
    for k, p in enumerate(open_.tolist()):
        run[p] = run[open_[k - 1]] if k and rest[k][:2] == rest[k - 1][:2] else p
    return order, run


def shard_runs(batch: pa.Table) -> pa.RecordBatch:
    """Per language, source and term of a shard: occurrences and documents. An empty term stands for the group itself."""
    groups = batch.select(["lang", "source"]).to_pandas()
    group, names = pd.factorize(pd.MultiIndex.from_frame(groups))
    texts = pa.concat_arrays(batch.column("text").chunks)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begins = offsets[:-1] - offsets[0]
    letters = _LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    # A zero before each text keeps it apart from the one before.
    data = np.concatenate([np.insert(letters, begins, 0), np.zeros(9, np.uint8)])
    starts, lengths = term_pointers(data)
    order, run = sorted_runs(data, starts, lengths)
    doc = np.searchsorted(begins + np.arange(1, len(texts) + 1), starts[order], side="right") - 1

    # Runs are counted by group and document: equal neighbours are one document.
    by = np.lexsort((doc, group[doc], run))
    run, doc, pointer = run[by], doc[by], order[by]
    new_group = np.ones(len(run), bool)
    new_group[1:] = (run[1:] != run[:-1]) | (group[doc[1:]] != group[doc[:-1]])
    new_doc = new_group.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new_group)
    text = data.tobytes()
    terms = [text[s : s + n].decode() for s, n in zip(starts[pointer[first]].tolist(), lengths[pointer[first]].tolist())]
    n = np.diff(np.append(first, len(run)))
    docs = np.add.reduceat(new_doc.astype(np.int64), first) if len(first) else n
    owner = np.concatenate([group[doc[first]], np.arange(len(names))])
    langs, sources = (np.array([name[i] for name in names], object)[owner] for i in (0, 1))
    none = [0] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip((langs, sources, terms + [""] * len(names), [*n, *none], [*docs, *none]), RUNS)], schema=RUNS)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents); an empty term with 0 of both for every lang and source."""
    def run(batches):
        held, size = [], 0
        for batch in filter(len, batches):
            texts = batch.column("text").cast(pa.large_string())
            batch = pa.Table.from_arrays([batch.column("lang"), batch.column("source"), texts], ["lang", "source", "text"])
            shard = (size + np.cumsum(pc.binary_length(texts).to_numpy())) // SHARD_BYTES
            borders = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(batch)]
            for low, high in pairwise(borders):
                if held and shard[low] > 0:
                    yield shard_runs(pa.concat_tables(held))
                    held = []
                held.append(batch.slice(low, high - low))
            size = sum(pc.sum(pc.binary_length(t.column("text"))).as_py() or 0 for t in held)
        if held:
            yield shard_runs(pa.concat_tables(held))

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths; decimals hold the products of any corpus."""
    ratio = F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)"))
    return 1 + ratio


def divergence(p, q):
    """(p - q)² / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """Counts of the terms that enough documents of a language hold, with the term's count in the language."""
    term = Window.partitionBy("lang", "term")  # at most one row per source
    whole = counts.filter("term != ''").select("*", F.sum("docs").over(term).alias("in_docs"), F.sum("n").over(term).alias("in_lang"))
    return whole.filter(F.col("in_docs") >= min_documents).select("lang", "source", "term", "n", "in_lang")


def group_totals(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Per lang and source: total (occurrences of kept terms), and the language's lang_total and terms."""
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = counts.filter("term = ''").select("lang", "source")
    return groups.join(own, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0, ["total", "lang_total", "terms"])


def compare_sources(key, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source of a language from every other one, summed over one slice of its terms."""
    groups = groups.sort_values("source")
    sources = groups.source.to_numpy()
    total = np.zeros((len(sources), len(sources)), np.int64)
    column = np.searchsorted(sources, terms.source.to_numpy()) if len(terms) else np.zeros(0, np.int64)
    row, _ = pd.factorize(terms.term)
    step = max(1, (1 << 22) // max(len(sources), 1))
    order = np.argsort(row, kind="stable")
    row, column, p = row[order], column[order], terms.p.to_numpy(np.int64)[order]
    for low in range(0, int(row[-1]) + 1 if len(row) else 0, step):
        a, b = np.searchsorted(row, [low, low + step])
        shares = np.repeat(groups.absent.to_numpy(np.int64)[None], min(step, int(row[-1]) + 1 - low), axis=0)
        shares[row[a:b] - low, column[a:b]] = p[a:b]
        for i in range(len(sources)):
            apart = shares[:, i : i + 1] - shares
            total[i] += (apart * apart // shares).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": sources[one], "item": sources[other], "value": total[one, other]})


def divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` compares a source with each other source of its language, part
    ``term`` lists the terms it uses more than its language does, up to rank ``top``.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(kept_terms(counts, min_documents), "kept-terms")
    groups = stored(group_totals(counts, kept), "source-totals")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))

    slices = F.floor(F.col("terms") / SLICE_TERMS).cast("int")  # the last slice's number
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), slices + 1).cast("int").alias("slice"))
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    all_sources = groups.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0), slices)).alias("slice"))
    pairs = dealt.groupBy("lang", "slice").cogroup(all_sources.groupBy("lang", "slice")).applyInPandas(
        compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    ranked = own.withColumn("rank", rank).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).select(columns("pair")).union(ranked.select(columns("term")))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of every language in the documents, and each source's own terms."""
    return divergences(read_table(spark, folder, "documents"))
