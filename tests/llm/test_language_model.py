"""The language model against plain word counts, numeric gradients and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playerpulse.llm import gated_network, language_model


def _tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"]


def _sentences(rng, count):
    # Every word settles the next, apart from a name that differs each time.
    return [" ".join(f"The quick fox meets name{rng.randrange(10**6)} and Runs home ." for _ in range(rng.randrange(1, 6))) for _ in range(count)]


@pytest.fixture
def all_words_by_table(monkeypatch):
    """So few words at hand that most counts come from the table."""
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 12)


def test_counts_and_held_out_texts(spark, all_words_by_table):
    rng = random.Random(4)
    learnt = _sentences(rng, 1500) + [None, "", "ÉTÉ été x", "a\x0bb\x1cc"]
    unseen = _sentences(rng, 40) + [None, "", "never seen here", "été THE"]
    model = language_model.train(spark.createDataFrame([(t, 1) for t in learnt], "text string, times int"))
    rows = language_model.score(spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(unseen)], "doc_id int, text string, score double"), model).collect()
    counts = Counter(t for text in learnt for t in _tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts)) and len(rows) == len(unseen)
    for r in rows:
        tokens = _tokens(unseen[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
    assert sum(r["score"] for r in rows if r["doc_id"] < 40) > 0.8 * sum(r["base_score"] for r in rows if r["doc_id"] < 40)


def test_the_network_learns_from_every_text(spark):
    # Each text has words of its own, which always follow each other in the same order.
    texts = [" ".join(f"{a}{i}" for _ in range(40) for a in "pqrs") for i in range(12)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts * 120], "text string"))
    rows = language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()
    assert len(rows) == 12 and all(r["score"] > 0.8 * r["base_score"] for r in rows), [r["score"] / r["base_score"] for r in rows]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train(nothing)
    assert language_model.score(nothing, model).collect() == []
    row = language_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)


def test_chances_do_not_depend_on_the_other_documents_and_add_up_to_one():
    rng = np.random.default_rng(1)
    flat = gated_network.initial(np.ones(gated_network.VOCABULARY)) + rng.normal(0, 0.2, gated_network.SIZE).astype(np.float32)
    documents = [np.append(rng.integers(2, 900, n), gated_network.END) for n in (0, 3, 700, 40, 64, 63, 128)]
    together = gated_network.log_chances(flat, documents)
    assert together == pytest.approx([gated_network.log_chances(flat, [d])[0] for d in documents], rel=1e-4)
    start = documents[3][:10]
    every = np.array([gated_network.log_chances(flat, [np.append(start, w)])[0] for w in range(gated_network.VOCABULARY)])
    assert np.exp(every - gated_network.log_chances(flat, [start])[0]).sum() == pytest.approx(1, rel=1e-3)


def test_steps_follow_the_numeric_gradient(monkeypatch):
    # With a huge squared gradient on record, every step is the gradient times a constant.
    rng = np.random.default_rng(2)
    flat = gated_network.initial(np.ones(gated_network.VOCABULARY)) + rng.normal(0, 0.3, gated_network.SIZE).astype(np.float32)
    documents = [np.append(rng.integers(2, 60, n), gated_network.END) for n in (7, 12, 3)]
    after = flat.copy()
    gated_network.train(after, documents, np.full(gated_network.SIZE, 1e6, np.float32))
    steps, net, moved = gated_network.parts(flat - after), gated_network.parts(flat), sum(map(len, documents))
    for name in gated_network.SHAPES:
        place = np.unravel_index(np.abs(steps[name]).argmax(), steps[name].shape)
        old, found = net[name][place], []
        for change in (0.01, -0.01):
            net[name][place] = old + change
            found.append(-gated_network.log_chances(flat, documents).sum() / moved)
        net[name][place] = old
        numeric = (found[0] - found[1]) / 0.02
        assert steps[name][place] == pytest.approx(numeric * gated_network.LEARNING_RATE / 1e3, rel=0.1), name
