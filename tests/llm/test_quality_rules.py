"""Quality ledger against a direct count in Python, on rows made up for the test."""

import re
from collections import Counter

from meteolake.llm import quality_rules as Q

SCHEMA = "doc_id long, text string, failed string"
TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "a b c a b c a b",
    "x x x x x x",
    "line one\nline one\n \n\nline two\nline one",
    "über\x0bstraße\x0c# $5 <b> no-break",
    " ".join(f"word{i}" for i in range(80)),
    " ".join(f"word{i}" for i in range(80)) + " Stupid!",
    " ".join(f"WORD{i}" for i in range(80)),
    "again and again " * 5000,
    " ".join(str(i % 997) for i in range(30000)),
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_match_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r.doc_id: r for r in Q.ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text), text
        base = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert base == bool(r.failed & Q.policy_mask("base"))


def test_policies_keep_clean_rows_whole(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(8, TEXTS[8], "again")], SCHEMA)
    kept = Q.apply_policy(docs, "v2")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.failed) for r in kept.collect()) == [(8, "again"), (8, "x")]
    assert Q.apply_policy(docs.limit(0)).count() == 0


def test_newest_policy_keeps_short_texts_and_languages_without_spaces(spark):
    kept = {
        "chinese": "".join(f"第{i}天的早晨,孩子们在河边读书。老师说,今年的雨水比去年多,iPhone {i} 也要防水!" for i in range(60)),
        "japanese": "彼は毎朝コーヒーを飲みながら、新聞を読んでいます。" * 40,
        "thai": "วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวนสาธารณะ" * 30,
        "short": "See you at the station at nine.",
        "symbols": "价格是$5,很便宜。" + "大家都说这家店的东西又好又便宜。" * 9,
    }
    gone = {"none": None, "blank": " \n", "endless": "x" * 500, "symbol clutter": "# $ % a b c", "repeats": "buy now and " * 30}
    docs = spark.createDataFrame([*kept.items(), *gone.items()], "doc_id string, text string")
    assert {r.doc_id for r in Q.apply_policy(docs).collect()} == set(kept)
    assert all(r.base_failed <= (not r.kept) for r in Q.ledger(docs).select((~Q.passes("base")).alias("base_failed"), (Q.passes("base") & Q.passes("v3")).alias("kept")).collect())


def test_insults_are_judged_by_their_density(spark):
    prose = [f"word{i}" for i in range(20000)]
    texts = [" ".join([*prose, "trash"]), " ".join(prose[:250] + ["trash"]), " ".join(prose[:10000] + ["trash", "clown"] * 20)]
    got = Q.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter(Q.passes("v2"))
    assert [r.doc_id for r in got.collect()] == [0]


def test_ablation_counts_sole_rejections(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    rows = Q.ledger(docs).collect()
    for r in Q.ablations(Q.ledger(docs), "v2").collect():
        bit = Q.policy_mask("v2") & next(1 << x.bit for x in Q.RULES if x.name == r.rule)
        assert r.failed == sum(1 for x in rows if x.failed & bit)
        assert r.rejected_alone == sum(1 for x in rows if x.failed & Q.policy_mask("v2") == bit)
