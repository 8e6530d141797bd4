"""SentencePiece encoding against the library, and exact round trips."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from meteolake.llm import sentencepiece_viterbi as V
from meteolake.llm.byte_bpe import vocabulary_file
from meteolake.llm.sentencepiece_viterbi import model, with_decoded, with_pieces

TEXTS = ["", " ", "   ", "a", " a", "a  b   c ", "Hello world!", "line\nline\t\r\n x", "naïve Straße 北京 ２３ ½", "🙂🙂 \x00 \x7f", "a" * 300, "abab" * 60, "▁ mark", "1234567890" * 9]


def made_up(seed):
    pick = random.Random(seed)
    parts = ["a", "the", "ing", "tion", " ", "  ", "\n", "é", "9", "-", "ss", "er", "x", "Th", "ou", "eau", "ß", "漢"]
    return "".join(pick.choice(parts) for _ in range(pick.randrange(40)))


@pytest.fixture(scope="module")
def path():
    return vocabulary_file("piece_bpe_32k.model")


def test_pieces_match_the_library(path):
    texts = TEXTS + [made_up(i) for i in range(3000)]
    library, own = SentencePieceProcessor(model_file=path), model(open(path, "rb").read())
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text), repr(text)
        assert own.decode(ids) == text.replace("▁", " "), repr(text)


def test_documents_round_trip(spark, small, path):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    library = SentencePieceProcessor(model_file=path)
    for r in with_decoded(with_pieces(docs, path), path).collect():
        assert r.decoded == r.text and r.pieces == library.encode(r.text)


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "a b", None), (3, "a b", None)], "doc_id long, text string, decoded int")
    out = with_pieces(docs, path)
    assert out.columns == [*docs.columns, "pieces"]
    assert sorted(len(r.pieces) for r in out.collect()) == [0, 0, 2, 2]
    assert with_decoded(with_pieces(docs.limit(0), path), path).count() == 0


def test_forgotten_words_are_encoded_alike(path, monkeypatch):
    texts = [made_up(i) for i in range(400)]
    want = [ids.tolist() for ids in model(open(path, "rb").read()).encode(texts)]
    monkeypatch.setattr(V, "RECENT", 5)
    own = V.Model(open(path, "rb").read())
    assert [own.encode([t])[0].tolist() for t in texts] == want


def test_models_with_probabilities_are_refused(path, monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "get_score", lambda self, i: -i / 7)
    with pytest.raises(ValueError, match="not a BPE model"):
        V.Model(open(path, "rb").read())


def test_words_of_all_lengths_advance_together(path, monkeypatch):
    # One pass per length took most of the time on texts with many different words.
    own, steps = V.Model(open(path, "rb").read()), []
    fit = own.fit
    monkeypatch.setattr(own, "fit", lambda before, after: steps.append(len(before)) or fit(before, after))
    words = ["ab" * (i % 20 + 1) + "cdefghijklmnopqrst"[i // 20] for i in range(300)]
    own.encode([" ".join(words)])
    assert len(steps) < 42 * own.longest and max(steps) == len(words)
