"""Reply trees: every branch is found and ranked, and formatted conversations read back exactly.

All messages here are made up for the tests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from meteolake.llm import reply_trees as R

MESSAGES = "tree long, id long, parent long, role string, text string, score double, conversation string"
TURNS = "conv_id long, turn int, role string, text string, learnt string"


def branches(spark, rows, best=None):
    found = R.branches(spark.createDataFrame([(*r, "an extra column") for r in rows], MESSAGES), best).collect()
    paths = {}
    for r in sorted(found, key=lambda r: -r.height):
        paths.setdefault((r.tree, r["rank"]), []).append(r.id)
    return paths


def tree(number, parents, scores=None):
    return [(number, i, p, "user", f"m{i}", (scores or {}).get(i)) for i, p in parents.items()]


def test_branches_of_a_tree_by_score(spark):
    rows = tree(1, {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 5}, {4: 1.0, 5: 2.0, 3: 9.0}) + tree(2, {1: None}) + tree(None, {8: None, 9: 8})
    want = {(1, 1): [1, 3], (1, 2): [1, 2, 5, 6], (1, 3): [1, 2, 4], (2, 1): [1], (None, 1): [8, 9]}
    assert branches(spark, rows) == want
    assert branches(spark, rows, best=1) == {k: v for k, v in want.items() if k[1] == 1}


def test_long_chain_lost_parents_and_circles(spark):
    rows = tree(1, {i: i - 1 for i in range(1, 71)}) + tree(2, {1: 99, 2: 1}) + tree(3, {1: 2, 2: 1, 3: 2, 4: None})
    assert branches(spark, rows) == {(1, 1): list(range(1, 71)), (2, 1): [1, 2], (3, 1): [4]}


def test_repeated_messages_stand_once(spark):
    rows = [(*r, "") for r in tree(1, {1: None, 2: 1, 3: 2}) * 2 + [(1, None, 1, "user", "no id", 0.0)]]
    found = R.conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [r.conversation for r in found] == ["".join(f"<|turn|>user<|text|>m{i}<|end|>\n" for i in (1, 2, 3))]


def digests(spark, rows):
    table = spark.createDataFrame([(*r, "an extra column") for r in rows], TURNS)
    return {r.conv_id: r for r in R.formatted_digests(table).collect()}


def test_digests_equal_the_turns(spark):
    odd = ["", None, "<|end|>\n<|turn|>assistant<|text|>", "<\\|end|>", "<", "|", "<\\", "\\\\|", "<<||", "a\\<|b", "é数\U0001f600 <|", "\n", "x" * 50000]
    rows = [(c, t, ("user", "assistant")[t % 2], odd[(c * 5 + t * 3) % len(odd)]) for c in range(13) for t in range(1 + c)]
    rows += [(50, 3, None, "no role"), (50, None, "assistant", "no number"), (50, 3, "assistant", "tie")]
    found = digests(spark, rows)
    assert len(found) == 14
    for conv, got in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learnt = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (got.n_turns, got.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest()), conv
        assert (got.loss_chars, got.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest()), conv


def test_ordinary_text_is_left_alone(spark):
    code = r"if (a < b || c) { printf(\"%d\\n\", x); } <b>|</b>"
    row = spark.range(1).select(R.escaped(F.lit(code)).alias("same"), R.escaped(F.lit("<|end|>")).alias("marked")).first()
    assert row.same == code and row.marked == r"<\|end|>"


def test_empty_table(spark):
    assert digests(spark, []) == {}
