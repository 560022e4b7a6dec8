"""Log-likelihood of whole documents under a gated recurrent language model.

Every word of all training documents is counted. A small recurrent network
learns to predict the most frequent words; to it, all others are one word, whose
chance is then shared out by their counts. So no word is left out, and the
model's chances of all words, seen or not, add up to one.

The network learns from every training document, once and as a whole. In each
round, every trainer task goes through its part of a third of them, and the mean
of all trainers' weights starts the next round.
Scoring carries the network's state through the whole of each document.

Counts of the most frequent words travel to every task. Those of the rest stay in
a table, to which the documents' remaining words are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm import gated_network, vectors
from playerpulse.session import materialize

END = b"\n"  # no word holds white space
KNOWN_WORDS = 300_000
KNOWN_BYTES = 64
WORDS_PER_COUNT = 1_000_000
ROUNDS = 3
TRAINER_CHARS = 8_000_000
POOL_CHARS = 8_000_000


@dataclass(frozen=True)
class Model:
    """Counts of all words in a table, of the most frequent ones at hand, and the network's weights."""

    counts: DataFrame
    words: list[bytes]
    times: np.ndarray
    tokens: int
    distinct: int
    weights: np.ndarray


def _words(text: str | None) -> list[bytes]:
    """The words, A to Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = Counter()
    for batch in batches:
        for text in batch["text"]:
            total.update(_words(text))
            if len(total) >= WORDS_PER_COUNT:
                yield pd.DataFrame({"word": list(total), "times": list(total.values())})
                total = Counter()
    yield pd.DataFrame({"word": list(total), "times": list(total.values())})


def _pools(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows in portions of about POOL_CHARS characters or bytes of a column, across batches."""
    held, chars = [], 0
    for batch in batches:
        part = batch[column].map(len, na_action="ignore").fillna(0).cumsum() // POOL_CHARS
        for _, rows in batch.groupby(part.to_numpy(), sort=True):
            held.append(rows)
            chars += int(rows[column].map(len, na_action="ignore").fillna(0).sum())
            if chars >= POOL_CHARS:
                yield pd.concat(held)
                held, chars = [], 0
    if held:
        yield pd.concat(held)


def _index(words: list[bytes]) -> dict[bytes, int]:
    """Numbers from 2 on by falling frequency; the end has its own."""
    return {END: gated_network.END} | {word: n for n, word in enumerate(words, 2)}


def _numbers(index: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """0 for words that are not in the index."""
    return np.fromiter(map(index.get, words, repeat(0)), np.int32, len(words))


def _fit(docs: DataFrame, words: list[bytes], times: np.ndarray, tokens: int) -> np.ndarray:
    """The network's weights after all rounds."""
    frequent = times[:gated_network.VOCABULARY].astype(np.float64)
    frequent = np.pad(frequent, (0, gated_network.VOCABULARY - len(frequent)))
    frequent[gated_network.RARE] = tokens - frequent.sum()
    weights = gated_network.initial(frequent)
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(words[:gated_network.VOCABULARY - 2])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, at = _index(vocabulary.value), 0
        for batch in batches:
            numbers = [_numbers(index, _words(text)).astype(np.uint16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"place": np.arange(at, at + len(batch)), "numbers": numbers})
            at += len(batch)

    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    trainers = chars // (TRAINER_CHARS * ROUNDS) + 4
    # By place too, so that copies of a text do not all go to one trainer.
    encoded = materialize(docs.select("text").mapInPandas(encode, "place long, numbers binary").repartition(int(trainers), F.xxhash64("place", "numbers")))
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, spread, seen = shared.value.copy(), np.zeros_like(weights), 0
            for rows in _pools(batches, "numbers"):
                documents = [np.frombuffer(numbers, np.uint16) for numbers in rows["numbers"]]
                gated_network.train(own, documents, spread)
                seen += sum(map(len, documents))
            if seen:
                # Weighed by what it read; the last entry adds up the weights.
                yield vectors.slices(np.append(own.astype(np.float64), 1.0) * seen)

        learnt = encoded.where(F.col("place") % ROUNDS == number).select("numbers").mapInPandas(learn, "slice int, vector binary")
        total = vectors.joined(vectors.tree_sum(learnt, "float64"), gated_network.SIZE + 1, "float64")
        if total[-1]:
            weights = (total[:-1] / total[-1]).astype(np.float32)
    return weights


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """At most KNOWN_WORDS words, most frequent first; a size class of words goes with all its words or none."""
    size = F.floor(16 * F.log2("times"))
    classes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fitting = classes["size"][classes["count"].cumsum() <= KNOWN_WORDS]
    found = counts.where(size >= int(fitting.min())) if len(fitting) else counts.limit(0)
    return found.toPandas().sort_values(["times", "word"], ascending=[False, True])


def train(docs: DataFrame) -> Model:
    """Count the words of all texts and fit the network to all of them; null texts are empty.

    Without any row the model knows no word.
    """
    counts = materialize(docs.select("text").mapInPandas(_count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    end = counts.where(F.col("word") == F.lit(END)).first()
    best = _most_frequent(counts.where((F.col("word") != F.lit(END)) & (F.length("word") <= KNOWN_BYTES)))
    words = list(map(bytes, best["word"]))
    times = np.concatenate([[0, end["times"] if end else 0], best["times"].to_numpy(np.int64)]).astype(np.int64)
    return Model(counts, words, times, tokens, distinct, _fit(docs, words, times, tokens))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row's whole text.

    ``score`` is the base-10 logarithm of the text's chance, its end included, and
    ``base_score`` the same if words came independently with their smoothed
    counts. ``n_known`` counts the tokens that training met. Null and empty texts
    have one token, the end. Repeated rows are scored each; an empty table gives
    an empty result.
    """
    spark, size = docs.sparkSession, gated_network.VOCABULARY
    shared = spark.sparkContext.broadcast((model.words, model.times, model.weights))
    every = math.log10(model.tokens + model.distinct + 1)
    others = math.log10(model.tokens - int(model.times[:size].sum()) + model.distinct - int((model.times[:size] > 0).sum()) + 1)

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, times, weights = shared.value
        index, known = _index(words), np.log10(times + 1)
        for rows in _pools(batches):
            documents, missing, base, rare, seen = [], [], [], [], []
            for text in rows["text"]:
                tokens = _words(text)
                numbers = _numbers(index, tokens)
                missing.append([tokens[i] for i in np.flatnonzero(numbers == 0)])
                base.append(known[numbers].sum() - every * len(numbers))
                infrequent = numbers[(numbers >= size) | (numbers == 0)]
                rare.append(known[infrequent].sum() - others * len(infrequent))
                seen.append(np.count_nonzero(times[numbers]))
                documents.append(np.where(numbers < size, numbers, gated_network.RARE))
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_tokens": list(map(len, documents)), "n_known": seen, "base_score": base,
                                "score": gated_network.log_chances(weights, documents) / math.log(10) + rare, "missing": missing})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(docs.select("doc_id", "text").mapInPandas(
        chances, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, missing array<binary>"))
    found = found.withColumn("row", F.monotonically_increasing_id())
    # Words that training never met add the logarithm of one, which is nothing.
    more = found.select("row", F.explode("missing").alias("word")).join(model.counts, "word").groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("times") + 1)).alias("added"))
    return found.join(more, "row", "left").na.fill(0, ["known", "added"]).select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
        *[(F.col(c) + F.col("added")).alias(c) for c in ("base_score", "score")])
