"""Corpus jobs over the tables in a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import (byte_bpe, exact_dedup, language, language_model, mixing, near_dedup, personal_data, repeated_passages, secrets,
                             source_divergence, token_alignment, toxicity, vector_search)
from playerpulse.llm.tables import corpus_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _span_text(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies apart from white space, and which one of each group stays."""
    return exact_dedup.find_exact_copies(corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    return mixing.report_mix(corpus_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of those found by pattern alone."""
    found = secrets.find_secrets(corpus_table(spark, folder, "documents"))
    counts = [_count_kind("spans", kind) for kind in secrets.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text("spans").alias("spans"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode_documents(corpus_table(spark, folder, "documents"), ranks, with_decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> Column:
    """A fifth of all ids, chosen by checksum, whose labels never train a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model | None:
    """A classifier trained on the labelled documents that are not held out."""
    labels = corpus_table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(toxicity.training_sample(corpus_table(spark, folder, "documents"), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    score = toxicity.chance("text", toxicity_model(spark, folder))
    scored = corpus_table(spark, folder, "documents").select("doc_id", score.alias("score"))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of the spans found by pattern alone."""
    docs = corpus_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_selector(docs))

    def joined(*columns: str):
        def named(kind: str):
            spans = F.array_sort(F.concat(*[c.format(kind) for c in columns]))
            return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
        return F.array_join(F.concat(*map(named, personal_data.KINDS)), ",")

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(joined("{}"), 256).alias("base_sha256"), joined("{}", "added_{}").alias("spans"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-copy component of every document."""
    return near_dedup.find_near_copies(corpus_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, markup, address suffix and host."""
    return language.identify_languages(corpus_table(spark, folder, "pages"), language.train_text_model(corpus_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = corpus_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that long repeated passages cover, and a digest of what is left."""
    found = repeated_passages.remove_repeated_passages(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document go together, with a digest of the aligned groups."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_dir, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(tokenizer_dir, PIECE_FILE), "rb") as b:
        aligned = token_alignment.align_tokens(corpus_table(spark, folder, "documents"), a.read(), b.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds every document, learnt from six sevenths of them by a checksum of their id."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of every source differ from those of the other sources of its language."""
    return source_divergence.compare_sources(corpus_table(spark, folder, "documents"))
