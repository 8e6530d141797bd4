"""Passage removal against a dictionary of all windows."""

import hashlib
import random
import re

from meteolake.llm import substring_dedup as S


def expected(rows, window=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up():
    pick = random.Random(3)
    word = lambda: pick.choice(["a", "b", "rain", "été", "x\x85y", "z" * 30]) + str(pick.randrange(9))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 40, 300)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "short text"), (4, "short text"), (5, "go " * 3000), (6, "go " * 40), (7, "go\n" * 12)]
    for i in range(8, 260):
        parts = [pick.choice(passages) if pick.random() < 0.4 else " ".join(word() for _ in range(pick.randrange(40))) for _ in range(4)]
        rows.append((i * 7919 % 100003, pick.choice([" ", "\n", "  "]).join(parts)))
    return rows


def test_removed_words_match_a_full_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "PACKET_BYTES", 20_000)
    monkeypatch.setattr(S, "BUCKET_BYTES", 30_000)
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in S.repeated_passages(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_stage_keeps_columns_and_repeated_rows(spark):
    line = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, line, 5), (1, line, 5), (2, f"new\n{line} end", 6), (3, "a\nb", 7)], "doc_id long, text string, first int")
    out = S.passage_stage(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, line, 5), (1, line, 5), (2, "new end", 6), (3, "a\nb", 7)]
    assert S.passage_stage(spark, docs.limit(0), "").count() == 0


def test_stage_cuts_each_text_under_a_shared_or_missing_id_by_itself(spark):
    big = (1 << 60) + 1
    line, other = (" ".join(f"{c}{i}" for i in range(20)) for c in "wv")
    rows = [(big, line), (7, f"{other} one"), (7, "two"), (None, "three"), (None, f"four {line} five")]
    out = S.passage_stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {(r.doc_id, r.text) for r in out} >= {(7, f"{other} one"), (7, "two"), (None, "three")}
    assert len(out) == 5 and " ".join(r.text for r in out).count(line) == 1


def test_stage_leaves_a_column_named_kept_alone(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, 5), (2, passage + " tail", 6)], "doc_id long, text string, kept int")
    out = S.passage_stage(spark, docs, "")
    assert sorted(map(tuple, out.collect())) == [(1, passage, 5), (2, "tail", 6)]
