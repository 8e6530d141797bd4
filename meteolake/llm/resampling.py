"""Draw the documents that look most like a target text collection.

Every run of one to three words is a feature, and its checksum puts it in one of 10,000
buckets. A bucket's gain is the logarithm of how much likelier it is in the target than
in the corpus. A document's weight is the sum of its features' gains, looked up in one
array. Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement in proportion to their likelihood ratios.

The highest sums are found without sorting the corpus. Random rows serve as pivots, and
each round counts exactly how many keys come before and level with every pivot. That
narrows the range until a pivot is the last key to be drawn. Only the drawn documents are
sorted and ranked.

Null and empty texts have no features and weight 0. Repeated rows count, and compete, one
by one; a tie at the border between identical keys is settled by their rank. Documents without
an id draw their noise from an empty one and come last among ties. Extra columns of the
input are ignored. With an empty target, rare features weigh most.
"""

from __future__ import annotations

import math
import zlib
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import stored
from meteolake.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
PIVOTS = 24  # random keys that split the range in each round
CHUNK = 1 << 20  # bytes of a text taken apart at a time

# A to Z in lower case; all that is neither a letter, a digit nor beyond ASCII is a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_chunks(text: str | None):
    """A text's words as bytes, in lists of bounded size."""
    data = (text or "").encode().translate(_PLAIN)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def features(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and every feature's bucket, repeats included."""
    n, before, found = 0, [], np.zeros(0, np.int64)
    for words in word_chunks(text):
        own = before + words
        twos = list(map(b" ".join, zip(own, own[1:])))
        threes = map(b" ".join, zip(own, own[1:], own[2:]))
        # Runs that end in the words carried over were counted with the chunk before.
        sums = map(zlib.crc32, chain(words, twos[max(len(before) - 1, 0) :], threes))
        found = np.concatenate([found, np.fromiter(sums, np.int64) % BUCKETS])
        n, before = n + len(words), own[-2:]
    return n, found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in a table of texts: each task adds up its own, Spark the rest."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.text:
                total += np.bincount(features(text)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})[total > 0]

    rows = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for row in rows:  # at most one per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of every bucket's smoothed shares in target and corpus."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * in_corpus / ((s + 1) * in_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = map(features, texts)
        rows = [(n, len(buckets), int(gains[buckets].sum())) for n, buckets in found]
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("own")).select("doc_id", "own.*")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on seed and id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _order(score: int, doc_id) -> tuple[Column, Column]:
    """Whether a row's key comes before the given one, and whether it is level with it; missing ids come last."""
    same, own = F.col("score") == score, F.col("doc_id")
    if doc_id is None:
        return (F.col("score") > score) | (same & own.isNotNull()), same & own.isNull()
    return (F.col("score") > score) | (same & F.coalesce(own < doc_id, F.lit(False))), same & own.eqNullSafe(F.lit(doc_id))


def kth_key(keys: DataFrame, k: int) -> tuple[int, int | None]:
    """The k-th key (k from 1) by falling score, then rising doc_id, found by exact counts around random pivots."""
    after, until, skipped = F.lit(True), F.lit(True), 0
    while True:
        left = keys.filter(after & until)
        # Random numbers are drawn anew in each round, so no order of the rows can spoil the pivots.
        pivots = [(r.score, r.doc_id) for r in left.orderBy(F.rand()).limit(PIVOTS).collect()]
        pivots = sorted(set(pivots), key=lambda p: (-p[0], p[1] is None, p[1] or 0))
        sides = [_order(*p) for p in pivots]
        counts = left.agg(*[F.count_if(side) for pair in sides for side in pair]).first()
        for i, pivot in enumerate(pivots):
            before, level = counts[2 * i], counts[2 * i + 1]
            if k <= skipped + before:
                until = sides[i][0]
                break
            if k <= skipped + before + level:
                return pivot
            after = ~(sides[i][0] | sides[i][1])
            passed = before + level
        else:
            i = len(pivots)
        if i:
            skipped += passed


def ranked(winners: DataFrame) -> DataFrame:
    """``rank`` from 1 by falling score, then doc_id: ranges of keys are ranked side by side, each from its own base."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = stored(winners.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "drawn")
    sizes = parts.groupBy("__part").count()
    base = F.coalesce(F.sum("count").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return parts.join(sizes.select("__part", base.alias("__base")), "__part").withColumn("rank", F.col("__base") + own).drop("__part", "__base")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = 42) -> DataFrame:
    """Every document's n_words, n_features, weight and score, and the rank of those drawn.

    Draws ``percent`` of the documents that have at least ``min_words`` words.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = stored(scored, "weights")
    fit = F.col("n_words") >= min_words
    k = scored.filter(fit).count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select("*", unranked)
    before, level = _order(*kth_key(scored.filter(fit).select("score", "doc_id"), k))
    drawn = fit & (before | level)
    # Rows that repeat the last key may be more than are wanted; ranks beyond k are dropped.
    winners = ranked(scored.filter(drawn)).withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return scored.filter(~drawn).select("*", unranked).unionByName(winners)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth that is drawn."""
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
