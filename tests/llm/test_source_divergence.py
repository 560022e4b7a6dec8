"""Divergence of sources against counts made word by word."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from playerpulse.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(docs, least):
    times, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        times[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    out = set()
    for lang in {g[0] for g in times}:
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        own = {source: shares(counts) for (of, source), counts in times.items() if of == lang}
        whole = shares(sum((c for (of, _), c in times.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum(far(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source)
            terms = sorted((-far(p[t], whole[t]), t.encode()) for t in kept if times[lang, source][t] and p[t] > whole[t])[:10]
            for part, items in (("pair", pairs), ("term", terms)):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_equals_counts_word_by_word(spark):
    rng = random.Random(8)
    words = ["The", "the", "naïve", "ÉTÉ", "été", "日本", "a", "internationalization", "internationalizations", "internationalisation",
             "eightlet", "eightlets", "x" * 40, "x" * 41, "\x00", "[b]", "don't", "e-mail"] + [f"{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    docs = [(rng.choice(["en", "fr", None]), rng.choice(["web", "web", "books", "", None, "çode"]),
             rng.choice(["", " "]).join(rng.choice(words) + rng.choice([" ", ",", "\n"]) for _ in range(rng.randrange(60)))) for _ in range(400)]
    docs += [("en", "silent", None), ("en", "empty", ""), ("de", "one", "rare"), ("de", "two", None), ("xx", "only", "abc")] + [("en", "web", "same text")] * 30
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, value int, term string")
    expected = _expected(docs, 10)
    rows = [tuple(r) for r in source_divergence.compare_sources(table).collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert source_divergence.compare_sources(table.limit(0)).collect() == []


def test_small_slices_change_nothing():
    texts = ["Zebra apple", "apple", "", "apple zebra " * 2000, "überlang" * 3, "a"]
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "source": "s", "text": t} for t in texts])

    def total():
        counts = Counter()
        for out in source_divergence._count_terms([batch]):
            for r in out.to_pylist():
                counts[r["term"], "times"] += r["times"]
                counts[r["term"], "docs"] += r["docs"]
        return counts

    once, size = total(), source_divergence.SLICE_BYTES
    source_divergence.SLICE_BYTES = 10
    try:
        assert total() == once and once["apple", "docs"] == 3 and once["zebra", "times"] == 2001
    finally:
        source_divergence.SLICE_BYTES = size


def test_pointers_are_sorted_by_whole_terms():
    rng = random.Random(2)
    terms = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 30))).encode() for _ in range(3000)]
    data = np.frombuffer(b" ".join(terms) + bytes(8), np.uint8)
    lengths = np.array([len(t) for t in terms])
    starts = np.cumsum(lengths + 1) - lengths - 1
    order, run = source_divergence.sort_terms(data, starts, lengths)
    found = [terms[i] for i in order]
    assert found == sorted(terms)
    assert [a == b for a, b in zip(found, found[1:])] == (np.diff(run) == 0).tolist()
