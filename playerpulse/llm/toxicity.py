"""Toxicity scores from character n-grams.

A linear classifier over the presence of character n-grams, each scaled by
its naive Bayes log-count ratio: how much more often toxic texts hold the
n-gram than clean ones. Ratios and weights are fitted on a bounded sample of
labelled texts; scoring reads every whole text.

Only the n-grams with the most telling ratios enter the model, so rare toxic
words are not outvoted by the thousands of ordinary n-grams of a long text.
N-grams are compared by 64-bit hash; a small table of hash prefixes rules
almost all of them out before the exact lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.session import materialize

SIZES = (3, 4, 5)
TRAINING_TEXTS_PER_CLASS = 3000
TRAINING_PARTITIONS = 32
FEATURES = 4096
LEAST_TEXTS = 5
REGULARISATION = 0.01
PIECE_CHARS = 200_000
TEXTS_PER_COUNT = 50
PREFIX_BITS = 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Model:
    """Hashes of the model's n-grams in rising order, their weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(owner, character) arrays of about PIECE_CHARS; long texts are cut with enough overlap to keep every n-gram."""
    owners, parts, chars = [], [], 0
    for number, text in enumerate(texts):
        text = (text or "").lower().replace("\0", " ")
        for at in range(0, max(len(text) - max(SIZES) + 1, 1), PIECE_CHARS):
            part = text[at:at + PIECE_CHARS + max(SIZES) - 1] + "\0"
            owners.append((number, len(part)))
            parts.append(part)
            chars += len(part)
            if chars >= PIECE_CHARS:
                yield _joined(owners, parts)
                owners, parts, chars = [], [], 0
    if parts:
        yield _joined(owners, parts)


def _joined(owners, parts):
    numbers, lengths = zip(*owners)
    return np.repeat(numbers, lengths), np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, n-gram hash, whether it lies inside one text) arrays, with repeats."""
    for owner, chars in _pieces(texts):
        codes = (chars.astype(np.uint64) + np.uint64(1)) * _MIX
        codes ^= codes >> np.uint64(29)
        ends = chars == 0
        hashes, crossing = codes.copy(), ends.copy()
        for size in range(2, max(SIZES) + 1):
            hashes = hashes[:-1] * _STEP + codes[size - 1:]
            crossing = crossing[:-1] | ends[size - 1:]
            if size in SIZES:
                mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX
                inside = ~crossing
                yield owner[:len(mixed)], mixed, inside


def _presence(texts: list[str | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, index into ``wanted``) once per n-gram present; ``wanted`` is sorted."""
    shift = np.uint64(64 - PREFIX_BITS)
    prefixes = np.zeros(1 << PREFIX_BITS, bool)
    prefixes[(wanted >> shift).astype(np.int64)] = True
    pairs = []
    for owner, hashes, inside in _grams(texts):
        hit = np.flatnonzero(prefixes[(hashes >> shift).view(np.int64)] & inside)
        place = np.minimum(np.searchsorted(wanted, hashes[hit]), len(wanted) - 1)
        exact = wanted[place] == hashes[hit]
        pairs.append(np.unique(owner[hit][exact] * len(wanted) + place[exact]))
    both = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return both // len(wanted), both % len(wanted)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per n-gram the number of toxic and clean texts that hold it, summed within the task."""
    totals = None
    for batch in batches:
        label = batch["label"].to_numpy(np.int64)
        for at in range(0, len(batch), TEXTS_PER_COUNT):
            texts = batch["text"].iloc[at:at + TEXTS_PER_COUNT].tolist()
            seen = pd.DataFrame(np.concatenate([np.stack([owner[ok], hashes[ok].view(np.int64)], 1)
                                                for owner, hashes, ok in _grams(texts)]), columns=["text", "gram"]).drop_duplicates()
            toxic = label[at + seen["text"].to_numpy()]
            counts = pd.DataFrame({"gram": seen["gram"], "toxic": toxic, "clean": 1 - toxic}).groupby("gram").sum()
            totals = counts if totals is None else totals.add(counts, fill_value=0)
    if totals is not None:
        yield totals.astype(np.int64).reset_index()


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS_PER_CLASS) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of their id."""
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(per_class).unionByName(
        known.where("label = 0").orderBy(*order).limit(per_class))
    # Bounded by the sample size, hence safe to broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def train(sample: DataFrame, features: int = FEATURES) -> Model | None:
    """Fit the classifier on a table of text and label (0 or 1); None unless both classes occur."""
    sample = materialize(sample.repartition(TRAINING_PARTITIONS))
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    counts = sample.mapInPandas(_count_grams, "gram long, toxic long, clean long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    in_toxic = (F.col("toxic") + 1) / (sizes[1] + 2)
    in_clean = (F.col("clean") + 1) / (sizes[0] + 2)
    ratio = F.log(in_toxic / in_clean)
    # How surely the ratio differs from 0: its size over its standard error.
    surety = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS).select("gram", ratio.alias("ratio"), surety.alias("surety")) \
        .orderBy(F.desc("surety"), "gram").limit(features).toPandas()
    if not len(best):
        return None
    hashes = best["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    wanted, ratios = hashes[order], best["ratio"].to_numpy()[order]

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, place = _presence(batch["text"].tolist(), wanted)
            cuts = np.searchsorted(text, np.arange(len(batch) + 1))
            yield pd.DataFrame({"label": batch["label"].astype(float), "places": [place[a:b] for a, b in zip(cuts, cuts[1:])]})

    vector = F.udf(lambda places: SparseVector(len(wanted), places, ratios[places]), VectorUDT())
    # Written in between, so that a task never holds two Python workers.
    rows = materialize(sample.mapInPandas(present, "label double, places array<int>")).select("label", vector("places").alias("features"))
    fitted = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=50).fit(materialize(rows))
    return Model(wanted, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def chance(text: str, model: Model | None) -> Column:
    """The chance from 0 to 1 that the whole text in a column is toxic.

    Null and empty texts hold no n-gram and get the chance of the intercept;
    repeated texts get the same. Without a model every chance is 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(model)

    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            found, place = _presence(texts.tolist(), known.grams)
            total = np.bincount(found, known.weights[place], len(texts)) + known.intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return F.pandas_udf(chances, "double")(text)
