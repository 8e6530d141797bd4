"""Token counts and ids against the tokenizers library."""

import os
import random

from tokenizers import Tokenizer

from meteolake.llm.byte_bpe import token_counter, token_ids, vocabulary_file
from meteolake.llm.token_counts import with_token_counts

TEXTS = [
    "", " ", "  ", "   a", "a   b ", "a \n b", "a\n \nb", "a\n\n  b\n", "\r\n \t x", "don't  stop", "I'll we've 'sup'",
    "x <|endoftext|> y", "<|endoftext|>", "a\n <|endoftext|>\n b", "naïve Straße 北京 ２３ ½ ²  x \x85   y \x1c z \x1f\x1e q",
    "🙂🙂 👩‍👩‍👧 é", "\x00\x01 \x7f", "a" * 3000, "ab" * 2000 + " !!!" * 500, "1234567890 " * 50, "　　x", "﻿ ​ z",
]


def made_up(seed):
    """Random mixtures of white space, letters and marks, made up for the test."""
    pick = random.Random(seed)
    return "".join(pick.choice(["a", "the", "ing", " ", " ", "\n", "\t", "'s", "é", "9", "-", "!", " ", "Ab"]) for _ in range(pick.randrange(60)))


def test_counts_and_ids_match_the_library():
    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    content = open(path, "rb").read()
    for text in TEXTS + [made_up(i) for i in range(4000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert token_counter(content).count(text) == len(ids), repr(text)
        assert token_ids(content).ids(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)


def test_null_texts_repeated_rows_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 8), (2, "two words", None), (2, "two words", None)], "doc_id long, text string, n_bytes int")
    counted = with_token_counts(docs, vocabulary_file("byte_bpe_50k.json"))
    assert counted.columns == [*docs.columns, "n_tokens"]
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2, 2]
    assert with_token_counts(docs.limit(0), vocabulary_file("byte_bpe_50k.json")).count() == 0
    assert os.path.isabs(vocabulary_file("x", "/y"))
