"""Personal data that patterns alone miss. All numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from playerpulse.llm.personal_data import KINDS, Selector, find_personal_data, train_selector

# Accepts every format, so that rules and overlaps decide.
BY_RULE = Selector([(1.0, 0.0)], {}, {"card": 0.0, "phone": 0.0})
CASES = {
    "pay 7536784127813050 4845168114407329 now": {"card": ["7536784127813050", "4845168114407329"]},
    "call +1 (826) 555-4081 190.137.223.204 now": {"ip": ["190.137.223.204"], "phone": ["+1 (826) 555-4081"]},
    "write to ann.lee [at] mail (dot) example.com today": {"email": ["ann.lee [at] mail (dot) example.com"]},
    "write to ann at example dot com": {"email": ["ann at example dot com"]},
    "look at example.com (at noon). Then go": {},
    "from 10[.]20[.]30[.]40 or 300[.]1[.]1[.]1": {"ip": ["10[.]20[.]30[.]40"]},
    "from 2001:db8::1 at 12:30:45 by std::vector": {"ip": ["2001:db8::1"]},
    "ann@example.com 10.20.30.40": {"email": ["ann@example.com"], "ip": ["10.20.30.40"]},
    "": {},
}


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")
    return {r["doc_id"]: r for r in find_personal_data(docs, BY_RULE).collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_spans(found, number):
    text, expected = list(CASES.items())[number]
    row = found[number]
    spans = {kind: sorted(row[kind] + row[f"added_{kind}"]) for kind in KINDS}
    assert {kind: [s["value"] for s in of_kind] for kind, of_kind in spans.items() if of_kind} == expected
    assert all(text[s["start"]:s["end"]] == s["value"] for of_kind in spans.values() for s in of_kind)


def _base(text):
    """Base spans by the plain rules: email, IP address, card and phone, valid matches only."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])] for kind, (pattern, valid) in rules.items()}


def test_base_spans_equal_the_plain_rules(spark):
    rng = random.Random(12)
    pieces = ["4539 1488 0343 6467", "+1 (826) 555-4081", "10.0.0.300", "1.2.3.4", "a.b@c-d.e", "@x.y", "12", "-", " ", ".", "+", "(", "é", "card", "7"]
    texts = [None, ""] + ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, card int")
    rows = find_personal_data(docs, BY_RULE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert {kind: [(s["start"], s["end"]) for s in r[kind]] for kind in KINDS} == _base(texts[r["doc_id"]])
        every = sorted((s["start"], s["end"]) for kind in ("card", "phone") for s in r[f"added_{kind}"])
        assert all(a[1] <= b[0] for a, b in zip(every, every[1:]))
    assert find_personal_data(docs.limit(0), BY_RULE).collect() == []


def test_a_hundred_thousand_numbers_in_one_text(spark):
    rng = random.Random(3)
    number = lambda: str(rng.randrange(10, 100))
    texts = [" ".join(number() for _ in range(100_000)), " and ".join(f"+1 (826) 555-{rng.randrange(1000, 10000)}" for _ in range(25_000))]
    began = time.monotonic()
    rows = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), BY_RULE).collect()}
    assert time.monotonic() - began < 90
    assert len(rows[1]["phone"]) == 25_000 and not rows[1]["added_phone"]
    assert {kind: [(s["start"], s["end"]) for s in rows[0][kind]] for kind in KINDS} == _base(texts[0])


def test_every_text_is_learnt_from(spark):
    # Only texts with a high hash of their id hold numbers, and there are over 20,000 without.
    key = F.xxhash64("doc_id")
    number = F.when(key % 2 == 0, "card 4539 1488 0343 6467").otherwise("call +1 (826) 555-4081")
    docs = spark.range(44_000).withColumnRenamed("id", "doc_id").select("doc_id", F.when(key > 0, number).alias("text"))
    selector = train_selector(docs)
    assert set(selector.thresholds) == set(selector.with_rule) == {"card", "phone"}
