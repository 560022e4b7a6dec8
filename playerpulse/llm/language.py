"""Language identification of web pages by Bayesian evidence fusion.

Four pieces of evidence meet in one posterior per page: how likely its visible
text is in each language (byte trigrams), the language its markup declares,
its address suffix, and its host. How far a declaration can be trusted is
learnt from the pages themselves, as is each host's prior: the host's own pages
are smoothed by those of its suffix, and these by all pages, so a small host
leans on its suffix and a large one speaks for itself. All counts are grouped
aggregations over every page; the text model is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

TEXTS_PER_LANGUAGE = 1000
GRAM_BITS = 16
# Neighbouring trigrams repeat each other's evidence; each counts as this part of an independent one.
GRAM_WEIGHT = 0.03
HOST_SMOOTHING = 5.0
SUFFIX_SMOOTHING = 20.0
DECLARED_SMOOTHING = 1.0


@dataclass(frozen=True)
class TextModel:
    languages: list[str]
    log_likelihood: np.ndarray  # one row per trigram slot, one column per language


def _grams(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    mixed = (data[:-2] * np.uint32(65_599) + data[1:-1]) * np.uint32(65_599) + data[2:]
    return ((mixed * np.uint32(2_654_435_769)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            grams = np.bincount(_grams(text), minlength=1 << GRAM_BITS)
            counts[language] = counts.get(language, 0) + grams
    for language, grams in counts.items():
        seen = np.flatnonzero(grams)
        yield pd.DataFrame({"lang": language, "gram": seen, "n": grams[seen]})


def train_text_model(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> TextModel:
    """Trigram likelihoods from at most ``texts_per_language`` texts of each language, chosen by a hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang").withColumn(
        "turn", F.row_number().over(order)).where(F.col("turn") <= texts_per_language).select("doc_id")
    sample = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL").join(chosen, "doc_id", "left_semi").select("lang", "text")
    counts = sample.repartition(8).mapInPandas(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    table[counts["gram"], counts["lang"].map({name: i for i, name in enumerate(languages)})] += counts["n"]
    return TextModel(languages, np.log(table / table.sum(axis=0)))


def visible_text(html: str) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
    return F.regexp_replace(F.regexp_replace(F.coalesce(F.col(html), F.lit("")), hidden, " "), r"<[^>]*+>", " ")


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """page_id, lang and probability, with text_lang and declared_lang to compare.

    One row per input row. A page without text, declaration or address rests on
    what is left, in the end on the share of each language among all pages.
    Without a trained language ``lang`` is null.
    """
    names = model.languages
    if not names:
        return pages.select("page_id", *[F.lit(None).cast("string").alias(c) for c in ("lang", "text_lang", "declared_lang")],
                            F.lit(None).cast("double").alias("probability"))
    shared = pages.sparkSession.sparkContext.broadcast(model.log_likelihood)

    def likelihoods(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for text in texts:
                total = shared.value[_grams(text)].sum(axis=0) * GRAM_WEIGHT
                share = np.exp(total - total.max())
                rows.append(share / share.sum())
            yield pd.Series(rows)

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    read = materialize(pages.select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
        F.pandas_udf(likelihoods, "array<double>")(visible_text("html")).alias("text"))
        .withColumn("suffix", F.substring_index("host", ".", -1)))

    def counts(key: str) -> DataFrame:
        return read.groupBy(key).agg(F.array(*[F.sum(F.col("text")[i]) for i in range(len(names))]).alias(f"by_{key}"))

    every = materialize(read.agg(F.array(*[F.coalesce(F.sum(F.col("text")[i]), F.lit(0.0)) for i in range(len(names))]).alias("n"))).first()["n"]
    total = sum(every) or 1.0
    base = F.array(*[F.lit((n + 1) / (total + len(names))) for n in every])
    known = read.join(counts("suffix"), "suffix").join(counts("host"), "host").join(counts("declared"), "declared")
    add = lambda values: reduce(lambda a, b: a + b, [F.col(values)[i] for i in range(len(names))])

    def posterior(i: int) -> Column:
        suffix = (F.col("by_suffix")[i] + SUFFIX_SMOOTHING * base[i]) / (add("by_suffix") + SUFFIX_SMOOTHING)
        prior = (F.col("by_host")[i] + HOST_SMOOTHING * suffix) / (add("by_host") + HOST_SMOOTHING)
        # How often pages of this language carry this declaration.
        declares = (F.col("by_declared")[i] + DECLARED_SMOOTHING) / (F.lit(every[i]) + DECLARED_SMOOTHING * (len(names) + 1))
        return F.col("text")[i] * prior * declares

    weighed = known.withColumn("weights", F.array(*[posterior(i) for i in range(len(names))]))
    language = F.array(*[F.lit(name) for name in names])
    top = lambda values: F.element_at(language, F.array_position(F.col(values), F.array_max(values)).cast("int"))
    return weighed.select("page_id", top("weights").alias("lang"), (F.array_max("weights") / add("weights")).alias("probability"),
                          top("text").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang"))
