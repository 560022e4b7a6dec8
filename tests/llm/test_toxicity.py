"""The toxicity classifier on texts that it was not trained on."""

import random

from pyspark.sql import functions as F

from playerpulse.llm import toxicity


def _texts(rng, count):
    # Made-up insults: toxic texts hold one of a few word stems somewhere.
    plain = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiou" for c in "nrst"]
    out = []
    for i in range(count):
        words = [rng.choice(plain) for _ in range(rng.randrange(10, 80))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zwurgo", "Fribbex", "quolpit"]) + rng.choice(["", "s", "ing"])
        out.append((" ".join(words), int(i % 3 == 0)))
    return out


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(6)
    model = toxicity.train(spark.createDataFrame(_texts(rng, 900), "text string, label int"))
    unseen = _texts(rng, 300) + [(None, 0), ("", 0), ("bat " * 100_000 + "quolpits", 1)]
    rows = spark.createDataFrame([(*t, 7.0) for t in unseen], "text string, label int, score double").select(
        "*", toxicity.chance("text", model).alias("chance")).collect()
    assert len(rows) == len(unseen) and {r["score"] for r in rows} == {7.0}
    assert sum((r["chance"] >= 0.5) == (r["label"] == 1) for r in rows) >= 0.95 * len(rows)
    assert all(r["chance"] < 0.5 for r in rows if not r["text"])


def test_without_both_classes_nothing_is_toxic(spark):
    table = spark.createDataFrame([("a b c", 0)], "text string, label int")
    assert toxicity.train(table) is None and toxicity.train(table.limit(0)) is None
    assert table.where(toxicity.chance("text", None) < 0.5).count() == 1
    assert table.limit(0).where(toxicity.chance("text", None) < F.lit(0.5)).count() == 0
