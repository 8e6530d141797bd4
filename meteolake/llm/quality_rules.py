"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule; a policy is a named set of rules, applied later by
masking the bits, so changing a policy never reads a text again.

Words are runs of characters other than space and \\t to \\r. Chinese, Japanese, Thai and
others write without spaces, so newer rules count two of their characters as a word
(``n_unspaced``). Null and empty texts have no words and fail ``no_words``. Repeated rows are judged one by one.
Extra columns of the input pass through ``apply_policy`` untouched; columns named
like the ledger's are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
WINDOW = 3
MIN_WORDS = 50

# Insults of the English corpus; whole words, any case. Most are everyday words too, so the rule judges how dense they are.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_insults", "n_unspaced")

# Thai to Burmese, Khmer, kana, Chinese characters and their full-width marks.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF"


@dataclass(frozen=True)
class Rule:
    """A rule that fails where ``fails`` (SQL over the measurements) is true; ``bit`` never changes once used."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("too_few_words", 0, f"n_words < {MIN_WORDS}"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("symbol_noise", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "2 * n_dup_lines > n_lines"),
    Rule("shouting", 4, "10 * n_capitals > 3 * word_chars"),
    Rule("odd_word_length", 5, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("insults", 6, "500 * n_insults > n_words"),
    Rule("no_words", 7, "n_words = 0"),
    Rule("symbol_clutter", 8, "10 * n_symbols > n_words + n_unspaced / 2"),
    Rule("endless_words", 9, "word_chars < 2 * n_words OR word_chars > 15 * (n_words + n_unspaced / 2)"),
)

# Policies by version. ``base`` is the least that any corpus asks for.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbol_noise", "repeated_lines", "shouting", "odd_word_length"),
    "v2": ("too_few_words", "repeated_passages", "symbol_noise", "repeated_lines", "shouting", "odd_word_length", "insults"),
    # Keeps short texts and languages without spaces.
    "v3": ("no_words", "repeated_passages", "symbol_clutter", "repeated_lines", "shouting", "endless_words", "insults"),
}
NEWEST = "v3"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def _covered(starts: Column) -> Column:
    """Words covered by windows at these ascending starts."""
    steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeat_words(words: Column) -> Column:
    """Words inside word windows that occur twice or more in the text, the first occurrence included.

    Equal windows become neighbours when (hash, position) pairs are sorted, so the
    work grows with n log n however repetitive the text is.
    """
    def repeated(ordered: Column) -> Column:
        same = lambda e, i, step: F.coalesce(F.get(ordered, i + step)["h"] == e["h"], F.lit(False))
        marked = F.transform(ordered, lambda e, i: F.when(same(e, i, -1) | same(e, i, 1), e["p"]))
        return bind(F.sort_array(F.filter(marked, lambda p: p.isNotNull())), _covered)

    def over(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(F.sort_array(pairs), repeated))

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return bind(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(bind(windows(w), over)))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of its whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    insult = rf"(?i)(?<!\p{{L}})(?:{'|'.join(INSULTS)})(?!\p{{L}})"
    split = docs.select("doc_id", text.alias("text"), _words(text).alias("words"), lines.alias("lines"))
    text = F.col("text")
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
        only("A-Z").cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(insult)).cast("long").alias("n_insults"),
        # Texts in ASCII need no search.
        F.when(F.octet_length(text) - F.length(text) < 2, 0).otherwise(only(UNSPACED)).cast("long").alias("n_unspaced"),
    )


def ledger(docs: DataFrame, rules=RULES) -> DataFrame:
    """Measurements plus ``failed``, the bits of the rules that a document fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed)


def policy_mask(policy: str, rules=RULES) -> int:
    """The bits of a policy's rules."""
    named = {r.name: 1 << r.bit for r in rules}
    return sum(named[name] for name in POLICIES[policy])


def passes(policy: str, rules=RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(entries: DataFrame, policy: str, rules=RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Ledger rows are first counted by their bits, so at most 2^rules rows are left
    before the rules are compared.
    """
    mask = policy_mask(policy, rules)
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    named = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if mask >> r.bit & 1]
    hit = lambda test: F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0))
    return (
        counts.select("bits", "count", F.explode(F.array(*named)).alias("r"))
        .groupBy("r.rule")
        .agg(hit(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"), hit(F.col("bits") == F.col("r.bit")).alias("rejected_alone"))
    )


def apply_policy(docs: DataFrame, policy: str = NEWEST) -> DataFrame:
    """The documents that pass, with all their columns; texts are read once, and nothing is shuffled."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # The row travels inside the key, so no join is needed to get it back.
    judged = ledger(docs.select(whole.alias("doc_id"), "text"))
    return judged.filter(passes(policy)).select("doc_id.*")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the newest policy."""
    judged = ledger(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(NEWEST)).alias("kept"),
        "n_lines", "n_capitals", "n_insults", "failed",
    )


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: drop the documents that the newest policy rejects."""
    return apply_policy(docs)
