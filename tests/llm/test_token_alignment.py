"""Token alignment against whole texts encoded at once and links found by comparing byte ranges."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from playerpulse.llm import perfect_hash, token_alignment

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _ranges(ids, table):
    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends[:-1]], ends))


def _expected(texts, files):
    both = token_alignment.Tokenizers(*files)
    found, totals = {}, Counter()
    for doc_id, text in texts:
        a = both.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        if text and not b"".join(both.a_bytes[i] for i in a) == b"".join(both.b_bytes[i] for i in b) == (" " + text).encode():
            a = b = []
        a, b = _ranges(a, both.a_bytes), _ranges(b, both.b_bytes)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        totals.update(links)
        found[doc_id] = len(a), len(b), links, groups
    highest = Counter()
    for (_, b), n in totals.items():
        highest[b] = max(highest[b], n)
    return {i: (n_a, n_b, len(groups), len(links), sum(totals[x] == highest[x[1]] for x in links), sum(totals[x] for x in links), ";".join(groups))
            for i, (n_a, n_b, links, groups) in found.items()}


def _texts():
    rng = random.Random(5)
    pieces = ["word", "Straße", "naïve", "日本語", "🙂", "don't", "x=1;", "\r", "\n", "\t", " ", "  ", " ", "▁", "　", "é",
              "<|endoftext|>", "<0x41>", "<s>", "ﬁ", "12345", "__init__", "\x00", "a\r\n", ";\r", "}"]
    odd = [None, "", " ", "   ", "\n", " a", "a ", "a \n", "same text here", "same text here", "▁", "long" * 5000, "many words " * 3000]
    return list(enumerate(odd + ["".join(rng.choice([" ", ""]) + rng.choice(pieces) for _ in range(rng.randrange(1, 40))) for _ in range(300)]))


def test_equals_whole_texts_aligned_one_by_one(spark, files):
    texts = [(i, t if t is None or len(t) < 3000 else t[:3000]) for i, t in _texts()]
    docs = spark.createDataFrame([(i, t, 7, 0) for i, t in texts], "doc_id long, text string, groups int, n_a int").repartition(3)
    expected = _expected(texts, files)
    for most in (token_alignment.MOST_PAIRS, 0):
        rows = token_alignment.align_tokens(docs, *files, most_pairs=most).select(COLUMNS).collect()
        assert {r[0]: tuple(r[1:]) for r in rows} == expected and len(rows) == len(texts)


def test_long_texts_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "many words " * 50_000), (None, "unbroken" * 20_000)], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *files).where("n_a > 20000 AND n_best > 0").count() == 2
    assert token_alignment.align_tokens(docs.limit(0), *files).collect() == []


def test_perfect_hash_numbers_every_key_once(spark):
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 250_000))
    built = perfect_hash.build(spark.createDataFrame([(int(k),) for k in keys], "key long"), len(keys))
    assert sorted(built.numbers(keys.view(np.uint64))) == list(range(len(keys)))
    others = np.random.default_rng(2).integers(0, 2**62, 1000)
    assert (built.numbers(others.view(np.uint64)) >= 0).sum() == np.isin(others, keys).sum()
