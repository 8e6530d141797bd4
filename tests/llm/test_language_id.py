"""Language identification: phrases against a plain search, and accuracy on held-out texts."""

from pyspark.sql import functions as F

from meteolake.llm import language_id as I


def greedy(text, sample):
    count, at = 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at : at + n + 1] in sample:
            n += 1
        at, count = at + n, count + 1
    return count


def test_phrases_match_a_plain_search():
    samples = {"a": "the rain and the wind and the river ran", "b": "der regen und der wind und der fluss"}
    parser = I.Parser(samples)
    texts = ["the wind and the rain", "und der regen", "zzz", "the end of der fluss", "a"]
    assert parser.phrases(texts).tolist() == [[greedy(t, samples["a"]), greedy(t, samples["b"])] for t in texts]


def test_held_out_accuracy(spark, data_root):
    got = I.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    right = got.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", None), (3, "½ ² 10 Ⅷ - !", "en"), (4, "the rain " * 3000, "en"), (5, "the rain", None), (5, "the rain", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted((r.doc_id, r.language.name) for r in I.identify(docs, F.lit(False)).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "en"), (5, "en")]
    named = sorted((r.doc_id, r.language.name) for r in I.identify(docs.withColumn("lang", F.lit("en")), F.lit(False)).collect())
    assert named == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "en"), (5, "en")]
    assert I.identify(docs.limit(0), F.lit(False)).count() == 0


def test_long_texts_teach_their_language_beside_short_ones(spark):
    german = "der regen und der wind und der fluss "
    rows = [(1, "12 - " * 9000 + german * 3000, "de"), (2, "the rain and the wind and the river", "en"), (3, german, None), (4, "the wind", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted((r.doc_id, r.language.name) for r in I.identify(docs, F.lit(False)).collect()) == [(1, "de"), (2, "en"), (3, "de"), (4, "en")]
    shared = I.even_sample(["a" * 90_000, "b" * 10, "c" * 90_000])
    assert len(shared) <= I.SAMPLE_CHARS and shared.count("b") == 10 and abs(shared.count("a") - shared.count("c")) <= 1


def test_copies_of_a_text_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(I, "Parser", dict)
    texts = ["rain", "wind", "river"]
    docs = spark.createDataFrame([(t, "en") for t in texts for _ in range(I.SAMPLE_DOCS)], "text string, lang string")
    assert sorted(I.learn(docs)["en"].split()) == sorted(texts)
