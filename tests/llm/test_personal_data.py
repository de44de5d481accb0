"""Personal data in texts; all names and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest

from shopflow.llm.personal_data import (KINDS, find_personal_data, rule_spans, summarize_spans,
                                        train_personal_data_model)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub(r"\D", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(k, *m.span()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text)
            if valid(kind, m.group())]


def card(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def value(kind, rng):
    n = rng.randrange
    return {"email": f"{rng.choice(['ana', 'bo', 'cy'])}.{n(99)}@mail{n(9)}.example.com",
            "ip": f"{n(256)}.{n(256)}.{n(256)}.{n(256)}", "card": card(rng),
            "phone": f"+{1 + n(98)} ({n(1000):03}) 555-{n(10000):04}"}[kind]


def filler(rng, n):
    return " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_rules_match_plain_patterns():
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choice("@@..ab1239 -+()é%") for _ in range(rng.randrange(40)))
        assert rule_spans(text) == plain_spans(text), text
    for _ in range(500):
        text = " ".join(value(rng.choice(KINDS), rng) for _ in range(4))
        assert rule_spans(text) == plain_spans(text), text


def test_rules_take_linear_time():
    for text in ("1" * 10 ** 6, "a" * 10 ** 6, "@" * 10 ** 6, "a@" * 500_000, "1." * 500_000, "+1 " * 300_000):
        rule_spans(text)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = [f"{filler(rng, 30)} {value(KINDS[i % 4], rng)} {filler(rng, 20)}" for i in range(400)]
    texts += [f"{filler(rng, 10)} version {rng.randrange(9)}.{rng.randrange(9)}, {filler(rng, 9)}" for _ in range(100)]
    texts += [None, "", "no number", texts[0], "7" * 5000, filler(rng, 60_000) + " " + value("email", rng)]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[1], "x", 1)],
                                 "doc_id long, text string, spans string, kind int").repartition(4)


def test_learned_spans(spark, documents):
    model = train_personal_data_model(documents)
    rows = {r.doc_id: r for r in documents.collect()}
    for row in find_personal_data(documents, model).collect():
        text = rows[row.doc_id].text or ""
        assert [(KINDS.index(s.kind), s.start, s.end) for s in row.spans if s.by_rule] == plain_spans(text)
        assert row.doc_id is None or row.doc_id not in range(400, 500) or not row.spans

    # Notations that no rule knows, with values and words that were not learned from.
    rng = random.Random(2)
    unusual, expected = [], []
    for i in range(200):
        written = [value("email", rng).replace("@", " @ "), value("ip", rng).replace(".", " . "),
                   value("phone", rng)[1:]][i % 3]
        before = filler(rng, 20)
        unusual.append(f"{before} {written} {filler(rng, 20)}")
        expected.append((len(before) + 1, len(before) + 1 + len(written)))
    found = find_personal_data(spark.createDataFrame(list(enumerate(unusual)), "doc_id long, text string"), model)
    hits = sum(any(s.start < expected[r.doc_id][1] and s.end > expected[r.doc_id][0] for s in r.spans)
               for r in found.collect())
    assert hits >= 120


def test_summary(spark, documents):
    text = "é ana.1@mail2.example.com, 10.0.0.7"
    one = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = summarize_spans(find_personal_data(one, None)).first()
    assert tuple(row) == (1, 1, 1, 0, 0, hashlib.sha256(b"email:2:25,ip:27:35").hexdigest(), "email:2:25,ip:27:35")
    nothing = documents.limit(0)
    assert train_personal_data_model(nothing) is None
    assert find_personal_data(nothing, None).count() == 0
