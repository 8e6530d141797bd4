"""Nearest vectors by inner product, found in a low-dimensional projection.

One more component makes the largest inner product the smallest distance. A Gaussian
projection to 8 dimensions is stable: a squared distance d becomes d times a
chi-square variable. Vectors are dealt into shards, and each shard's projections are
indexed by a kd-tree. A query takes up the tree's leaves in order of their projected
distance and checks their vectors exactly, until a chi-square test says that a closer
vector would, with probability CONFIDENCE, have shown up already.

Vectors that are null, zero, or hold a null or non-finite component take no part.
Vectors of different length are never compared. Repeated rows stay separate rows.
Extra columns of the input are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.sources.tables import read_table

DIMENSIONS = 8  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.95
SHARD = 8192  # vectors in an index
LEAF = 64
QUERY_BATCH = 256


def chi_square(x: np.ndarray) -> np.ndarray:
    """Probability that a chi-square variable with DIMENSIONS degrees of freedom is at most x."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of the points in the leaves of a kd-tree, split at the median of the widest dimension."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: float, k: int):
    """Scores and rows (-1: none) of the k best vectors found for each query, best first, ties to smaller ids."""
    random = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    extra = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    points, asked = vectors @ random[:-1] + extra[:, None] * random[-1], queries @ random[:-1]
    tree = leaves(points)
    low, high = (np.stack([f(points[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
    padded = np.stack([np.pad(rows, (0, LEAF - len(rows)), constant_values=-1) for rows in tree])
    scores, best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    gap = np.maximum(np.maximum(low - asked[:, None], asked[:, None] - high), 0)
    near = (gap**2).sum(axis=2)
    order, own = np.argsort(near, axis=1), (queries**2).sum(axis=1)
    active = np.arange(len(queries))
    for turn in range(len(tree)):
        leaf = order[active, turn]
        distance = np.maximum(own[active] + longest - 2 * scores[active, -1], 0)
        seen = np.divide(near[active, leaf], distance, out=np.full(len(active), np.inf), where=distance > 0)
        go = (near[active, leaf] == 0) | (chi_square(np.where(np.isinf(distance), 0, seen)) < CONFIDENCE)
        active, leaf = active[go], leaf[go]
        if not len(active):
            break
        rows = padded[leaf]
        found = np.matmul(vectors[rows], queries[active][:, :, None])[:, :, 0]
        found[(rows < 0) | (ids[rows] == query_ids[active][:, None])] = -np.inf
        all_scores, all_rows = np.concatenate([scores[active], found], axis=1), np.concatenate([best[active], rows], axis=1)
        first = np.lexsort((ids[all_rows], -all_scores), axis=1)[:, :k]
        scores[active], best[active] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_rows, first, 1)
    best[np.isinf(scores)] = -1
    return scores, best


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest other vectors of every query row."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.select("vec_id", values.alias("v"), F.size("embedding").alias("size"), square.alias("square"), is_query.alias("asks")).filter(
        F.col("v").isNotNull() & finite & (F.col("square") > 0))
    sizes = usable.groupBy("size").agg(F.max("square").alias("longest"), F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = usable.join(sizes, "size")
    stored_in = dealt.withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    asked = dealt.filter("asks").select(F.col("size").alias("size"), shards.alias("shard"), F.col("vec_id").alias("vec_id"), F.col("v").alias("v"))

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows):
            x, ids, longest = np.stack(rows.v), rows.vec_id.to_numpy(), rows.longest.iloc[0]
            for at in range(0, len(queries), QUERY_BATCH):
                part = queries[at : at + QUERY_BATCH]
                scores, best = search(x, ids, np.stack(part.v), part.vec_id.to_numpy(), longest, k)
                i, j = np.nonzero(best >= 0)
                out.append(pd.DataFrame({"query_id": part.vec_id.to_numpy()[i], "vec_id": ids[best[i, j]], "score": scores[i, j]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["size", "shard"]
    found = stored_in.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
