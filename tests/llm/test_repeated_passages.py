"""Removal of repeated passages against a brute-force version, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from playerpulse.llm import repeated_passages
from playerpulse.llm.repeated_passages import remove_repeated_passages


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, bytes]]:
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out[k] = len(gone), bytes(b for i, b in enumerate(d) if i not in gone)
    return out


@pytest.mark.parametrize("length", [40, 400])
def test_same_as_brute_force(spark, length):
    draw = random.Random(length)
    noise = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    shared = [noise(length + extra) for extra in (-1, 0, 1, 3 * length)]
    texts = {i: "".join(draw.choice([noise(draw.randrange(2 * length)), draw.choice(shared)]) for _ in range(5)) for i in range(60)}
    # Copies, a near copy, one repeating text, and odd ones.
    texts |= {100 + i: texts[0] for i in range(5)}
    texts |= {200: texts[1][:900] + "!" + texts[1][900:], 201: "ab" * length, 202: "x" * (length + 1), 203: None, 204: "", 205: "é" * length}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in remove_repeated_passages(rows, length).collect()}
    assert found == brute_force(texts, length)


def test_file_splits_may_change_between_steps(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    shared = noise(60)
    texts = {i: noise(draw.randrange(50, 400)) + shared * (i % 3 == 0) + noise(30) for i in range(64)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(16).write.parquet(str(tmp_path / "docs"))
    materialize, setting = repeated_passages.materialize, "spark.sql.files.maxPartitionBytes"

    def then_split_anew(df):
        written = materialize(df)
        spark.conf.set(setting, "4300000")
        return written

    monkeypatch.setattr(repeated_passages, "materialize", then_split_anew)
    try:
        found = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")), 40).collect()
    finally:
        spark.conf.unset(setting)
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == brute_force(texts, 40)
