"""Near copies against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pandas as pd
import pytest

from meteolake.llm import ngram_join as N


def expected(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return {i: (len(sets[i]), component[i]) for i in ids}


def made_up():
    pick = random.Random(11)
    word = lambda: pick.choice("abcdefgh") + str(pick.randrange(60))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "ONE\ttwo"), (8, "É"), (9, "é"), (10, "x " * 900), (11, "X " * 50)]
    for length in (5, 11, 12, 16, 21, 24, 40, 90, 300):
        for _ in range(3):
            base = [word() for _ in range(length)]
            for edits in (0, 0, 1, 1, 1, 2, 3, 5, 8, 9):
                text = list(base)
                for _ in range(edits):
                    at = pick.choice([0, len(text) - 1, pick.randrange(len(text))])
                    text[at : at + pick.randrange(2)] = [word()] * pick.randrange(2)
                    text = text or ["w"]
                rows.append((len(rows) * 37 % 9973 + 20, " ".join(text)))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(N, "TILE", 4)
    rows = made_up()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.link_classes(docs, size, percent).collect()}
    assert got == expected(rows, size, percent)


def test_stage_keeps_texts_without_an_id_or_with_a_shared_one(spark):
    rows = [(0, "a b c"), (1, "a b c"), (1, "d e f"), (1, "d e f"), (2, "g h i"), (2, "j k l"), (3, "m n o"), (4, "M n o"), (None, "p q r"), (None, "s t u"), (None, None)]
    out = N.near_copy_stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in out if r.text) == ["a b c", "d e f", "g h i", "j k l", "m n o", "p q r", "s t u"]
    assert sum(r.doc_id is None for r in out) == 3


def test_stage_keeps_one_row_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (1, "a b c", 5), (2, "A b c", 6), (3, None, 7), (4, None, 7)], "doc_id long, text string, key int")
    out = N.near_copy_stage(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "a b c", 5), (3, None, 7), (4, None, 7)]
    assert N.near_copy_stage(spark, docs.limit(0), "").count() == 0


def test_tiles_of_large_clusters_are_listed_after_the_join(spark, monkeypatch):
    # A broadcast join would otherwise hold every pair of tiles of every document in the driver.
    monkeypatch.setattr(N, "connected_components", lambda edges, work: edges)
    docs = spark.createDataFrame([(i, "a b c") for i in range(3)], "doc_id long, text string")
    clusters = spark.createDataFrame([(1, 0), (2, 0)], "node long, component long")
    plan = N._linked_clusters(docs, clusters, 3, 90, None)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join ")


def test_stage_moves_no_text_that_has_no_copy(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, "d e f"), (3, "d e f")], "doc_id long, text string")
    out = N.near_copy_stage(spark, docs, "")
    plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(plan) if "LeftAnti" in line]
    until = next(i for i, line in enumerate(plan) if "LeftSemi" in line)
    assert joins and not any("Exchange hashpartitioning" in line for line in plan[: joins[0] + 3])
    assert joins[0] < until and sorted(map(tuple, out.collect())) == [(1, "a b c"), (3, "d e f")]


def test_long_unrelated_texts_on_one_list_are_ruled_out(spark):
    pick = random.Random(5)
    one, two, three = ([f"w{pick.randrange(10**6)}" for _ in range(n)] for n in (4000, 4400, 9000))
    docs = [(i + 1, " ".join(words)) for i, words in enumerate((one, two, three, one[:-50]))]
    rows = N.signatures(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).select("doc_id", "n", "bits").toPandas()
    assert pd.concat(N._screen(80)([rows.assign(key=7)])).values.tolist() == [[4, 1]]


def test_tiles_of_a_cluster_hold_a_bounded_amount_of_text(spark, monkeypatch):
    monkeypatch.setattr(N, "connected_components", lambda edges, work: edges)
    monkeypatch.setattr(N, "TILE_BYTES", 2000)
    monkeypatch.setattr(N, "_exact", lambda size, percent: lambda rows: pd.DataFrame({"a": [rows.text.map(len).sum()], "b": [len(rows)]}))
    docs = spark.createDataFrame([(i, "a b c d " * 50) for i in range(60)], "doc_id long, text string")
    clusters = spark.createDataFrame([(i, 0) for i in range(1, 60)], "node long, component long")
    most = [r.a for r in N._linked_clusters(docs, clusters, 3, 90, None).collect()]
    assert len(most) > 1 and max(most) < 60 * 400 / 2
