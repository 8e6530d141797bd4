"""Language of whole texts by cross-parsing against labelled text.

For each language, a suffix automaton holds every substring of a bounded sample of
its texts. A text is cut greedily into the longest phrases that the automaton knows.
The language that needs the fewest bits for its phrases wins.

The sample is SAMPLE_DOCS texts per language and SAMPLE_CHARS characters. Each text
gives an equal share of them, and what short texts leave over goes to longer ones, so
no long text crowds out the others. Every text is then parsed whole. Parsing runs in strips of STRIP characters side by side,
so a phrase ends at a strip's end.

Null texts and texts without a letter are ``und``, and so is every text when no label
is known. Repeated rows are judged one by one; extra columns pass through.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.sources.tables import read_table

SAMPLE_DOCS = 100
SAMPLE_CHARS = 20_000
SYMBOLS = 96  # the most frequent letters; rarer ones share a symbol
STRIP = 512
BATCH_CHARS = 1 << 20

LETTER = regex.compile(r"\p{L}")
NO_LETTERS = re.compile(r"[\W\d_]+")


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions (state by symbol, 0 for none) of the smallest automaton of all substrings; state 1 is the start."""
    step, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for c in symbols:
        new = len(step)
        step.append({})
        link.append(1)
        length.append(length[last] + 1)
        p = last
        while p and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
        last = new
    table = np.zeros((len(step), width), np.int32)
    for state, after in enumerate(step):
        for c, to in after.items():
            table[state, c] = to
    return table


class Parser:
    """All languages' automata in one table, and the parsing of many strips at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        if not samples:
            return
        cleaned = {k: NO_LETTERS.sub(" ", samples[k].lower())[:SAMPLE_CHARS] for k in self.languages}
        letters, counts = np.unique(list("".join(cleaned.values())), return_counts=True)
        self.symbol = np.zeros(0x110000, np.uint8)
        for i, c in enumerate(letters[np.argsort(-counts, kind="stable")][: SYMBOLS - 1]):
            self.symbol[ord(c)] = i + 1
        tables, self.starts, base = [], [], 0
        for text in cleaned.values():
            table = suffix_automaton(self.symbols(text).tolist(), SYMBOLS)
            tables.append(np.where(table, table + base, 0))
            self.starts.append(base + 1)
            base += len(table)
        self.table = np.concatenate(tables).astype(np.int32)
        self.bits = np.log2([max(2, len(t)) for t in cleaned.values()])

    def symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text (cleaned, not empty) needs in each language."""
        coded = [self.symbols(t) for t in texts]
        strips = [(i, s[k : k + STRIP]) for i, s in enumerate(coded) for k in range(0, len(s), STRIP)]
        strips.sort(key=lambda x: -len(x[1]))
        lengths = np.array([len(s) for _, s in strips])
        grid = np.zeros((STRIP, len(strips)), np.uint8)
        for j, (_, s) in enumerate(strips):
            grid[: len(s), j] = s
        start = np.array(self.starts, np.int32)[:, None]
        state, found = np.repeat(start, len(strips), axis=1), np.zeros((len(start), len(strips)), np.int32)
        for t in range(lengths[0]):
            m = np.searchsorted(-lengths, -t, side="left")  # strips longer than t
            c = grid[t, :m]
            after = self.table[state[:, :m], c]
            ended, fresh = after == 0, self.table[start, c]
            # A letter that the language lacks is a phrase of its own.
            found[:, :m] += ended * ((state[:, :m] != start) + (fresh == 0).astype(np.int32))
            state[:, :m] = np.where(ended, np.where(fresh, fresh, start), after)
        found += state != start
        total = np.zeros((len(texts), len(start)))
        np.add.at(total, [i for i, _ in strips], found.T)
        return total

    def predict(self, texts) -> list[tuple[str, float]]:
        out, held, size = [("und", 0.0)] * len(texts), [], 0

        def settle():
            cost = self.phrases([t for _, t in held]) * self.bits
            for (i, _), row in zip(held, cost):
                best = int(row.argmin())
                other = np.delete(row, best).min(initial=np.inf)
                out[i] = self.languages[best], float(1 - row[best] / other)

        for i, text in enumerate(texts):
            if text and self.languages and LETTER.search(text):
                held.append((i, NO_LETTERS.sub(" ", text.lower())))
                size += len(text)
                if size > BATCH_CHARS:
                    settle()
                    held, size = [], 0
        if held:
            settle()
        return out


def even_sample(texts: list[str]) -> str:
    """SAMPLE_CHARS characters of the texts, or all if they have fewer, in equal shares as far as their lengths allow."""
    shares, left = {}, SAMPLE_CHARS - len(texts)
    for k, i in enumerate(sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        shares[i] = min(len(texts[i]), left // (len(texts) - k))
        left -= shares[i]
    return " ".join(text[: shares[i]] for i, text in enumerate(texts))


def learn(labelled: DataFrame) -> Parser:
    """A parser from labelled rows (text, lang); the sample is the same whatever order the rows come in."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    places = usable.select("lang", "hash").distinct().withColumn("place", order).filter(F.col("place") <= SAMPLE_DOCS)
    # Runs without letters count as one space, so they use up no one's share.
    cut = F.substring(F.regexp_replace("text", "\\P{L}+", " "), 1, SAMPLE_CHARS)
    # SAMPLE_DOCS places per language are few enough for every task, and no text has to travel to find its own.
    chosen = usable.join(F.broadcast(places), ["lang", "hash"]).select("lang", "place", cut.alias("text"))
    sample = chosen.dropDuplicates(["lang", "place"])  # copies of a text share its place
    texts: dict[str, list[str]] = {}
    for r in sample.orderBy("lang", "place").collect():
        texts.setdefault(r.lang, []).append(r.text)
    return Parser({k: even_sample(v) for k, v in texts.items()})


def with_language(docs: DataFrame, parser: Parser) -> DataFrame:
    """The documents with ``language``: its name and how much shorter it codes the text than the next best, from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(parser)

    @F.pandas_udf("name string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.predict(texts.tolist()), columns=["name", "score"])

    return docs.withColumn("language", predict("text"))


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict every document's language, learning from the labels of those not held out."""
    return with_language(docs, learn(docs.filter(~held_out)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum of the id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    named = identify(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), held_out)
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))
