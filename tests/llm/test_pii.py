"""Personal data: strict formats against Python's regular expressions, and what the classifier adds.

All addresses, numbers and keys here are made up for the test.
"""

import hashlib
import random
import re

from meteolake.llm import pii

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "é🙂 a.b@mail.example.com, c@d", "a@b.com_x@c.org@d.net", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 1234", "+1 (555) 010-7788. +49 30 1 +12345", "x" * 20000 + " a@b.co " + "1" * 20000,
    "9 " * 3000, 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "me@x.org " * 700,
]


def luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(number) <= 19 and luhn(number)):
                continue
            if kind == "phone" and not 9 <= len(number) <= 15:
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def made_up(seed):
    pick = random.Random(seed)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "23", "255", "4111111111111111", "(", ")", "é", "x.com", "\n"]
    return "".join(pick.choice(parts) for _ in range(40))


def test_strict_formats_match_and_secrets_are_added(spark, tmp_path):
    texts = TEXTS + [made_up(i) for i in range(200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = expected(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), repr(text)[:200]
        assert [got[i][f"n_{k}"] for k in STRICT] == [sum(s.startswith(k) for s in spans) for k in STRICT]
        assert set(spans) <= set(got[i].spans.split(",")) | {""}
    assert got[9].spans == "secret:9:49"


def test_redaction_keeps_the_rest_of_each_row(spark):
    rows = [(1, "mail a.b@example.com or +1 (555) 010-7788 now", 5), (2, None, 6), (3, "clean text 12", 7), (3, "clean text 12", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = pii.redact(docs, pii.train(pii.proposals(docs.select("text"))))
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "mail [EMAIL] or [PHONE] now", 5), *rows[1:]]
    assert pii.redact(docs.limit(0), []).count() == 0
