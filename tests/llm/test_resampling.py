"""Drawing documents like a target: weights and ranks equal a plain computation in one process."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from meteolake.llm import resampling

SCHEMA = "doc_id long, text string, rank string"
LOREM = "the quick Brown fox jumps over 12 lazy dogs and runs to the river where élan meets ça-va again"


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


def plain_resample(docs, target, percent, min_words):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus += plain_features(text)[1]
    for text in target:
        wanted += plain_features(text)[1]
    total, total_wanted = corpus.total() + 10000, wanted.total() + 10000
    out = []
    for doc_id, text in docs:
        n, own = plain_features(text)
        weight = sum(c * math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * total_wanted))) for b, c in own.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, n, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[5] = rank
    return out


def drawn(spark, docs, target, **options):
    rows = [(i, t, "an extra column") for i, t in docs]
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), **options)
    return [[r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()]


@pytest.fixture(scope="module")
def docs():
    words = LOREM.split()
    many = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 5 + i % 40))) for i in range(300)]
    return many + [(300, None), (301, ""), (302, "?!"), (None, LOREM * 3), (303, "long " * 2000 + "tail"), (2**60 + 1, LOREM * 2)]


@pytest.mark.parametrize("percent", [1, 5, 50, 100])
def test_equals_plain_computation(spark, docs, percent):
    target = ["the lazy dogs meet again", None, "river where the fox runs"]
    order = lambda rows: sorted(rows, key=repr)
    assert order(drawn(spark, docs, target, percent=percent, min_words=20)) == order(plain_resample(docs, target, percent, 20))


def test_repeated_rows_are_drawn_only_as_often_as_wanted(spark):
    found = drawn(spark, [(7, LOREM)] * 40, [LOREM], percent=25, min_words=5)
    assert sorted(r[5] for r in found if r[5]) == list(range(1, 11))
    assert len(found) == 40


def test_few_pivots_find_the_same_key(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 1)
    keys = [(i * 37 % 50, i) for i in range(200)] + [(3, None)]
    table = spark.createDataFrame(keys, "score long, doc_id long")
    want = sorted(keys, key=lambda k: (-k[0], k[1] is None, k[1] or 0))
    for k in (1, 100, 201):
        assert resampling.kth_key(table, k) == want[k - 1]


def test_texts_in_chunks_have_the_same_features(monkeypatch):
    whole = resampling.features(LOREM * 5)
    monkeypatch.setattr(resampling, "CHUNK", 7)
    pieces = resampling.features(LOREM * 5)
    assert whole[0] == pieces[0] and sorted(whole[1]) == sorted(pieces[1])


def test_empty_tables(spark):
    assert drawn(spark, [], []) == []
    assert [r[5] for r in drawn(spark, [(1, LOREM)], [])] == [None]
