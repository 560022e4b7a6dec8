"""Every stage of the corpus pipeline, and all in turn, on documents made here."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    words = [f"{a}{b}{c}{d}" for a in "bdgklm" for b in "aeiou" for c in "nrst" for d in ("", "a", "o")]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(400)]
    texts = [t + " quolpit" * 3 if i % 4 == 0 else t for i, t in enumerate(texts)]  # a made-up insult
    copy = texts[1]
    texts += [f" {copy}  ", copy + " end", None, "", "short"]
    rows = [(i, t, None if i % 50 == 0 else "en", [None, "web", "web", "books"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name, ids in (("toxicity", range(0, 400, 4)), ("exact_dedup", [1]), ("near_dedup", [401])):
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = spark.createDataFrame(stages[name](spark, docs, folder).collect(), SCHEMA)
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        gone = before - kept[name]
        if name == "near_dedup":
            assert len(gone & {400, 401}) == 1
        else:
            assert gone >= set(ids)
        assert len(gone - set(range(0, 400, 4)) - {1, 400, 401}) <= 2
    mixed = stages["mix_sources"](spark, docs, folder)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= kept["near_dedup"]


def test_whole_run_and_empty_tables(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("n_tokens > 0").count() > 100
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).collect() == [], name
