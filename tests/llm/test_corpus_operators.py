"""The corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import pytest

from playerpulse.llm import exact_dedup, mixing, near_dedup, repeated_passages, secrets

WORDS = [f"w{i}" for i in range(60)]
BASE = " ".join(WORDS)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, BASE, "a"), (2, BASE.replace(" ", "\n"), "a"), (3, BASE.replace("w59", "x"), None),
            (4, None, "b"), (5, "", "b"), (6, "one two", "b"), (7, "other words that stand alone here", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_exact_copies_ignore_white_space(docs):
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.find_exact_copies(docs).collect()}
    assert found[1] == (1, 2, True) and found[2] == (1, 2, False)
    assert found[3] == (3, 1, True)
    assert found[4] == (5, 2, False) or found[4] == (4, 2, True)
    assert sorted(r["doc_id"] for r in exact_dedup.drop_exact_copies(docs).collect()) == [1, 3, 4, 6, 7]


def test_near_copies_share_a_component(docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.find_near_copies(docs).collect()}
    assert found == {1: (56, 1), 2: (56, 1), 3: (56, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (2, 7)}


def test_mix_meets_bounds(docs):
    for r in mixing.report_mix(docs).collect():
        assert 0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]


def test_repeated_passages_go(spark):
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))[:450]
    rows = spark.createDataFrame([(1, "start " + passage), (2, passage + " end"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeated_passages(rows).collect()}
    assert found == {1: b"start ", 2: b" end", 3: b""}


def test_secret_spans():
    # Credentials made up for the test.
    assert secrets.find_spans('password = "abc123" and token=x') == [(0, 18, "assign")]
    assert secrets.find_spans("") == []
