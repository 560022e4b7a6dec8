"""From raw documents to tokens: the corpus preparation pipeline.

Each stage takes the documents its predecessor kept and returns the ones it
keeps; the last returns their tokens. Results are written between stages to
the shared checkpoint folder, so a lost executor or a failed stage never
costs the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playerpulse.llm import byte_bpe, exact_dedup, jobs, mixing, near_dedup, toxicity
from playerpulse.session import limit_batches, work_dir

# Documents can be long; so many of them take little memory on either side of a Python worker.
BATCH_ROWS = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier calls toxic go; a document without text stays."""
    limit_batches(spark, BATCH_ROWS)
    return docs.where(toxicity.chance("text", jobs.toxicity_model(spark, sf_dir)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    limit_batches(spark, BATCH_ROWS)
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its target share of words."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids."""
    limit_batches(spark, BATCH_ROWS)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the tokens."""
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
