"""Text scores: the baseline by direct count, and the model by its sum to one and held-out gain."""

import math
import re
import zlib
from collections import Counter

import numpy as np

from meteolake.llm import lm_scoring as L


def test_baseline_matches_a_direct_count_and_model_compresses_unseen_texts(spark, data_root, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_BYTES", 1_000_000)
    small = f"{data_root}/sf0.01"
    got = L.text_scores(spark, small).collect()
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t in rows.items()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.held_out]
    size = sum(len(rows[r.doc_id].encode()) for r in held)
    assert -sum(r.score for r in held) / math.log10(2) < 2.7 * size  # bits per byte of texts it has not seen


def test_a_byte_s_probabilities_sum_to_one(spark):
    learned = np.concatenate([L.strings(b"abracadabra"), L.strings(b"abba")])
    asked = np.concatenate([(learned[:, None] >> 8 << 8 | np.arange(256)).ravel(), (5 << 40 | 97 << 8) + np.arange(256)])
    values, counts = np.unique(learned, return_counts=True)
    known = dict(zip(values.tolist(), counts.tolist()))
    table = spark.createDataFrame([(k, known.get(k, 0)) for k in np.unique(asked).tolist()], "key long, n long")
    total = Counter()
    for r in L.string_scores(table).collect():
        total[r.key >> 8] += 10**r.value
    assert all(math.isclose(p, 1, rel_tol=1e-6) for p in total.values())


def test_odd_rows(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "a b", 3), (3, "a b", 3)], "doc_id long, text string, block int")
    got = sorted((r.doc_id, r.n_tokens, r.n_known) for r in L.score(docs, F.col("doc_id") == 2).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 3, 3), (3, 3, 3)]
    assert L.score(docs.limit(0), F.lit(False)).count() == 0
