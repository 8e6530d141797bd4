"""Personal data in texts, found by weak supervision with Spark functions alone.

Finders propose spans: strict formats (e-mail and IP addresses, card and phone
numbers) and looser ones (spelled-out addresses, numbers without a country code,
keys and tokens). Four labelers vote on every proposal: its format, a gazetteer,
the words before it, and its surroundings. Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is, without any labelled text.
The resulting soft labels train a naive Bayes classifier of spans, which decides
about the loose proposals. Spans in a strict format always stay.

Votes and features take few values, so what reaches the driver is at most one count
for each of their combinations, however large the corpus is.

Null and empty texts hold no spans. Repeated rows are searched one by one. Texts are
searched whole; all patterns run in time linear in the text's length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.quality_rules import bind
from meteolake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
CONTEXT = 32  # characters before a span that labelers read
LABELERS = 4
ROUNDS = 40

# Gazetteers: top-level domains, and words that announce each kind of data.
DOMAINS = "com|org|net|edu|gov|io|de|fr|es|uk|eu|info"
CUES = {
    "email": "mail|contact|write|correo|courriel",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon",
    "secret": "token|key|secret|password|passwd|auth",
}
COUNTER_CUES = "isbn|version|order|invoice|page|sha|commit|figure|table"

LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

digits = lambda match: F.length(F.regexp_replace(match, "[^0-9]+", ""))


@dataclass(frozen=True)
class Finder:
    """A pattern, what makes its matches proposals, and what makes a proposal certain (None: nothing)."""

    kind: str
    pattern: str
    proposes: Callable[[Column], Column]
    certain: Callable[[Column], Column] | None = None


# Possessive quantifiers and look-behinds keep searches linear; they change no match.
FINDERS = (
    Finder("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), lambda m: F.lit(True)),
    Finder("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: F.lit(True), lambda m: m.rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z")),
    Finder(
        "card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: digits(m).between(13, 19),
        lambda m: digits(m).between(13, 19) & F.call_function("luhn_check", F.regexp_replace(m, "[^0-9]+", "")),
    ),
    Finder("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: digits(m).between(9, 15), lambda m: digits(m).between(9, 15)),
    Finder("email", rf"(?<![{LOCAL}])[{LOCAL}]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Finder("phone", r"(?<![0-9A-Za-z(+.-])(?<![0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9A-Za-z.-])", lambda m: F.lit(True)),
    Finder("secret", r"(?<![A-Za-z0-9+/_=.@-])[A-Za-z0-9+/_-]{24,}+", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]")),
)


def running_total(numbers: Column) -> Column:
    """Prefix sums of an array in about log2(n) passes."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    shift = lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0)))
    return F.aggregate(steps, numbers, shift)


def _vote(yes: Column, no: Column | None = None) -> Column:
    vote = F.when(yes, "+")
    return (vote if no is None else vote.when(no, "-")).otherwise("0")


def _signature(finder: int, match: Column, before: Column) -> Column:
    """Kind, votes of the labelers and features of a proposal, as one short text."""
    f, near = FINDERS[finder], F.lower(F.right(before, F.lit(CONTEXT)))
    known = {
        "email": _vote(match.rlike(rf"(?i)(?:{DOMAINS})\z")), "ip": _vote(~match.rlike(r"\A(?:0|10|127|192\.168)\."), match.rlike(r"\A0")),
        "card": _vote(match.rlike(r"\A[3-6]"), match.rlike(r"\A[0179]")), "phone": _vote(match.rlike(r"\A\+[1-9]"), match.rlike(r"\A\(?[01]")),
        "secret": _vote(match.rlike(r"\A(?:sk|pk|gh[pousr]|AKIA|xox[bp])[_A-Z0-9-]"), match.rlike("[/_-][a-z]+[/_-]")),
    }[f.kind]
    form = _vote(match.rlike(r"\A(?:[0-9a-f]+|[0-9A-F]+)\z")) if f.kind == "secret" else _vote(f.certain(match), ~f.certain(match)) if f.certain else F.lit("0")
    cue = _vote(near.rlike(rf"\b(?:{CUES[f.kind]})"), near.rlike(rf"\b(?:{COUNTER_CUES})\b"))
    around = _vote(near.rlike(r"[=:]\s*[\"']?\z"), near.rlike(r"[#/$€]\z"))
    length = F.least(F.length(match) / 8, F.lit(9)).cast("int").cast("string")
    return F.concat(F.lit(f"{f.kind}:{finder}:"), form, known, cue, around, F.lit(":"), length)


def _proposals(finder: int, text: Column, body) -> Column:
    """``body(matches, pieces)`` for a text with matches, else null; piece i is the text between match i-1 and match i."""
    pattern = FINDERS[finder].pattern
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(found, lambda m: F.when(F.size(m) > 0, bind(F.split(text, pattern, -1), lambda p: body(m, p))))


def _spans(finder: int, text: Column) -> Column:
    """Proposals with start and end in code points, whether they are certain, and their signature."""
    f = FINDERS[finder]

    def body(matches, pieces):
        lengths = F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(pieces, i)))
        span = lambda ends: F.transform(matches, lambda m, i: F.when(f.proposes(m) | (f.certain(m) if f.certain else F.lit(False)), F.struct(
            F.lit(KINDS.index(f.kind)).alias("kind"), (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"),
            (f.certain(m) if f.certain else F.lit(False)).alias("certain"), _signature(finder, m, F.get(pieces, i)).alias("signature"))))
        return F.filter(bind(running_total(lengths), span), lambda s: s.isNotNull())

    return _proposals(finder, text, body)


def proposals(docs: DataFrame) -> DataFrame:
    """The documents with ``spans``: all proposals by kind, then start."""
    text = F.coalesce(F.col("text"), F.lit(""))
    each = [F.coalesce(_spans(i, text), F.array().cast("array<struct<kind:int,start:int,end:int,certain:boolean,signature:string>>")) for i in range(len(FINDERS))]
    return docs.withColumn("spans", F.sort_array(F.concat(*each)))


def label_probabilities(counts: dict[tuple[str, str], float]) -> dict[tuple[str, str], float]:
    """Probability that a (kind, votes) pattern is personal data, by expectation-maximisation.

    Each labeler has, per kind, its own chance of every vote on true and on false
    spans. The start is the balance of votes, and without any a span is more likely
    false. Three made-up spans per kind and truth,
    on which labelers are mostly right, keep chances above zero and settle rare kinds.
    """
    prior = {("+", 1): 1.6, ("-", 0): 1.6, ("+", 0): 0.4, ("-", 1): 0.4}
    belief = {key: 1 / (1 + math.exp(1 - 1.5 * (key[1].count("+") - key[1].count("-")))) for key in counts}
    for _ in range(ROUNDS):
        seen: dict[tuple, float] = defaultdict(float)
        for (kind, votes), n in counts.items():
            for truth, p in ((1, belief[kind, votes]), (0, 1 - belief[kind, votes])):
                seen[kind, truth] += n * p
                for labeler, vote in enumerate(votes):
                    seen[kind, truth, labeler, vote] += n * p
        for kind, votes in counts:
            odds = math.log((seen[kind, 1] + 3) / (seen[kind, 0] + 3))
            for labeler, vote in enumerate(votes):
                chance = lambda truth: (seen[kind, truth, labeler, vote] + prior.get((vote, truth), 1.0)) / (seen[kind, truth] + 3)
                odds += math.log(chance(1) / chance(0))
            belief[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train(found: DataFrame) -> list[str]:
    """Signatures that the span classifier accepts."""
    rows = found.select(F.explode("spans.signature").alias("s")).groupBy("s").count().collect()
    split = {r.s: (r.s.split(":"), r["count"]) for r in rows}
    patterns: dict[tuple[str, str], float] = defaultdict(float)
    for (kind, _, votes, _), n in split.values():
        patterns[kind, votes] += n
    belief = label_probabilities(patterns)
    mass = defaultdict(lambda: 0.5)
    features = lambda finder, votes, length: [("finder", finder), ("length", length), *enumerate(votes)]
    for (kind, finder, votes, length), n in split.values():
        for truth, p in ((1, belief[kind, votes]), (0, 1 - belief[kind, votes])):
            mass[kind, truth] += n * p
            for feature in features(finder, votes, length):
                mass[kind, truth, feature] += n * p
    accepted = []
    for signature, ((kind, finder, votes, length), _) in split.items():
        odds = math.log(mass[kind, 1] / mass[kind, 0])
        odds += sum(math.log(mass[kind, 1, x] / mass[kind, 1] * mass[kind, 0] / mass[kind, 0, x]) for x in features(finder, votes, length))
        if odds > 0:
            accepted.append(signature)
    return sorted(accepted)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with ``spans`` of personal data; ``certain`` marks those in a strict format."""
    found = proposals(docs)
    accepted = train(found)
    keep = lambda s: s["certain"] | (s["signature"].isin(accepted) if accepted else F.lit(False))
    return found.withColumn("spans", F.filter("spans", keep))


def redact(docs: DataFrame, accepted: list[str]) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets."""
    def hidden(finder: int, text: Column) -> Column:
        f = FINDERS[finder]

        def body(matches, pieces):
            def shown(m, i):
                drop = f.certain(m) if f.certain else F.lit(False)
                if accepted:
                    drop = drop | (f.proposes(m) & _signature(finder, m, F.get(pieces, i)).isin(accepted))
                return F.concat(F.get(pieces, i), F.when(drop, f"[{f.kind.upper()}]").otherwise(m))

            return F.concat(F.array_join(F.transform(matches, shown), ""), F.element_at(pieces, -1))

        return F.coalesce(_proposals(finder, text, body), text)

    for finder in range(len(FINDERS)):
        docs = docs.withColumn("text", hidden(finder, F.col("text")))
    return docs


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the strict formats, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    name = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda k: F.filter(certain, lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redaction_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: blank out personal data in what the earlier stages kept."""
    return redact(docs, train(proposals(docs.select("text"))))
