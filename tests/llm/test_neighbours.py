"""Nearest vectors against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from meteolake.llm import neighbours as N


def test_recall_against_all_pairs(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in N.nearest_embeddings(spark, f"{data_root}/sf0.1").collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    place, hits = {i: k for k, i in enumerate(ids)}, 0
    asked = ids[ids % 20 == 0]
    assert set(found) == set(asked)
    for q in asked:
        scores = x @ x[place[q]]
        scores[place[q]] = -np.inf
        best = set(ids[np.lexsort((ids, -scores))[:20]])
        assert sorted(found[q]) == list(range(1, 21))
        assert all(abs(scores[place[i]] - s) < 1e-12 for i, s in found[q].values())
        hits += sum(i in best for i, _ in found[q].values())
    assert hits / (20 * len(asked)) > 0.9


def test_unusable_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (20, [1.0]), (9, []), (10, [-1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, size int")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in N.nearest(vectors, F.col("vec_id") % 20 == 0, 5).collect())
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 10, -1.0), (20, 1, 8, 1.0)]
    assert N.nearest(vectors.limit(0), F.lit(True), 5).count() == 0
