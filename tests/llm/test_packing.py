"""Packing: every id in exactly one piece, windows gapless, and little padding."""

import random
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from meteolake.llm.byte_bpe import vocabulary_file
from meteolake.llm.packing import END_ID, pack, packing_stage


def check(spark, rows, window):
    path = vocabulary_file("byte_bpe_50k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = pack(docs, path, window).collect()
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [END_ID] for i, t, _ in rows}
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append(p)
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        assert p.doc_tokens == len(ids[p.doc_id])
    copies = defaultdict(int)
    for i, _, _ in rows:
        copies[i] += 1
    for i, own in copies.items():
        assert sum(p.length for p in by_doc[i]) == own * len(ids[i])
        if own == 1:
            at = 0
            for p in sorted(by_doc[i], key=lambda p: p.start):
                assert p.start == at
                at += p.length
    for inside in by_window.values():
        at = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= window
    total = sum(p.length for p in pieces)
    assert len(by_window) == -(-total // window)


def test_small_windows_and_odd_rows(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choice(["rain", "wind", "x1", "Straße"]) for _ in range(pick.choice([3, 7, 12, 40, 200]))), "x") for i in range(300)]
    rows += [(1000, None, None), (1001, "", "y"), (1002, "rain " * 4000, "z"), (1003, "same text", "a"), (1003, "same text", "a")]
    check(spark, rows, 64)


def test_one_length_that_no_combination_fills(spark):
    check(spark, [(i, "rain " * 40, "x") for i in range(50)], 64)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, vocabulary_file("byte_bpe_50k.json")).count() == 0


def test_stage_keeps_missing_ids_apart_from_large_ones(spark):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "a"), (None, "b"), (None, "c")], "doc_id long, text string").coalesce(1)
    assert sorted(str(r.doc_id) for r in packing_stage(spark, docs, "").collect()) == [str(big), "None", "None"]
