"""Source divergences equal a plain computation with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meteolake.llm import source_divergence as S

SCHEMA = "doc_id long, lang string, source string, text string, term string, n long"


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_divergences(docs, min_documents=3, top=200):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = plain_terms(text)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_documents]
        sources = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(sources.values(), Counter())

        def shares(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(whole)
        apart = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            parts = {"pair": [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s],
                     "term": [(t, apart(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, i, v, r) for r, (i, v) in enumerate(items, 1) if part == "pair" or r <= top]
    return out


def found(spark, docs, **options):
    rows = [(i, *d, "an extra column", 1) for i, d in enumerate(docs)]
    return [tuple(r) for r in S.divergences(spark.createDataFrame(rows, SCHEMA), **options).collect()]


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(5)
    words = ["a", "ab", "Élan", "éclair", "eightltr", "eightltrs", "x" * 31, "x" * 32, "x" * 33, "x" * 40, "x" * 39 + "y", "数据处理", "don't", "e-mail", "42", "z9z"]
    rows = [(pick.choice(["en", "fr", None]), pick.choice(["web", "books", None, "news"]), " ".join(pick.choices(words, k=pick.randrange(30)))) for _ in range(150)]
    odd = [("en", "web", None), ("en", "silent", "12 34"), ("xx", "one", "rare"), ("xx", "two", ""), ("yy", "alone", "word word"), ("en", "web", "long " * 30000)]
    return rows + odd + [("fr", "copies", "le chat ab")] * 5


def test_equals_plain_computation(spark, docs):
    assert sorted(found(spark, docs)) == sorted(plain_divergences(docs))


def test_small_shards_slices_and_lists(spark, docs, monkeypatch):
    monkeypatch.setattr(S, "SLICE_TERMS", 3)
    assert sorted(found(spark, docs, top=2)) == sorted(plain_divergences(docs, top=2))


def test_sorted_pointers_group_equal_terms():
    pick = random.Random(1)
    terms = ["".join(pick.choices("ab", k=pick.choice([1, 2, 7, 8, 9, 16, 33, 50]))) for _ in range(3000)] + ["a" * 70] * 3 + ["a" * 71]
    data = np.frombuffer(b"\0" + "\0".join(terms).encode() + bytes(9), np.uint8)
    starts, lengths = S.term_pointers(data)
    order, run = S.sorted_runs(data, starts, lengths)
    ordered = [terms[i] for i in order]
    assert ordered == sorted(terms)
    assert all((run[i] == run[i - 1]) == (ordered[i] == ordered[i - 1]) for i in range(1, len(terms)))


def test_empty_table(spark):
    assert found(spark, []) == []
