"""Removal of passages that repeat anywhere in the corpus, found at the positions of a difference cover.

Comparing the passages at every byte would shuffle many times the corpus. A difference
cover samples few positions, yet guarantees that two equal passages of
``length`` bytes contain sampled positions at the same distance from their
starts. So only strings at sampled positions are named and grouped; equal names
show where repeats can lie. Around those places alone, the ``length`` bytes at
every start are named and compared. No order of suffixes is built, since only
equality counts.

Most of these places are copies of each other, so passages are first compared
in runs. A run holds successive starts whose passages have the same key; equal
passages have equal keys. Runs with the same names are copies as a whole. Only
where runs of one key differ does one run of each kind go on, first to shorter
runs by a finer key and at last to single passages, grouped by name.

Strings are named by 64-bit hashes of their bytes. Documents are
numbered in the order in which Spark reads them. That order can change from one
read to the next, so the numbers are written once, together with the compressed
texts, and every step reads what was written.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

PASSAGE_BYTES = 400
COVER_PRIMES = (17, 13, 11, 7, 5, 3, 2)
PIECE_BYTES = 2_000_000
STARTS_PER_BATCH = 500_000
ANCHOR_BYTES = 16
FINE_STEP = 32

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(9).integers(0, 2**64, 256, np.uint64)


@lru_cache
def difference_cover(prime: int) -> tuple[int, tuple[int, ...]]:
    """(period, residues): every difference modulo the period occurs between two residues.

    For a prime q the zeros of a suitable linear recurrence modulo q form such a
    set of q + 1 residues with period q² + q + 1.
    """
    period = prime * prime + prime + 1
    for a, b, c in product(range(prime), range(prime), range(1, prime)):
        x, y, z, zeros = 0, 0, 1, []
        for i in range(period):
            if x == 0:
                zeros.append(i)
            x, y, z = y, z, (a * z + b * y + c * x) % prime
        if len(zeros) == prime + 1 and len({(i - j) % period for i in zeros for j in zeros}) == period:
            return period, tuple(zeros)
    raise ValueError(f"no cover for {prime}")


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    inverse = pow(_BASE, -1, 2**64)
    return np.cumprod(np.full(size, np.uint64(_BASE))), np.cumprod(np.full(size, np.uint64(inverse)))


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _names(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` bytes at each of the rising starts."""
    out = np.zeros(len(starts), np.uint64)
    powers, inverses = _powers(PIECE_BYTES + length)
    for at in range(0, len(data), PIECE_BYTES):
        low, high = np.searchsorted(starts, [at, at + PIECE_BYTES])
        if low == high:
            continue
        chars = np.frombuffer(data[at:at + PIECE_BYTES + length], np.uint8)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[chars] * powers[:len(chars)])])
        own = starts[low:high] - at
        out[low:high] = _mixed((sums[own + length] - sums[own]) * inverses[own])
    return out


def _sampled(size: int, cover: tuple[int, tuple[int, ...]], room: int) -> np.ndarray:
    period, residues = cover
    every = (np.arange(0, size + period, period)[:, None] + np.array(residues)).ravel()
    return every[every <= size - room]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    count, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:count], values[width - reach:width - reach + count])


def _coarse_keys(data: bytes, length: int) -> np.ndarray:
    """Per start of a passage, the smallest hash of a few successive bytes in it: long runs."""
    short = min(ANCHOR_BYTES, length)
    return _smallest(_names(data, np.arange(len(data) - short + 1), short), length - short + 1)


def _fine_keys(data: bytes, length: int) -> np.ndarray:
    """Per start of a passage, the sum of some hashes of longer strings in it: short runs that most edits tell apart."""
    wide = max(length // 6, 1)
    hashes = _names(data, np.arange(len(data) - wide + 1), wide)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(hashes % np.uint64(FINE_STEP) == 0, _mixed(hashes), np.uint64(0)))])
    return sums[length - wide + 1:] - sums[:len(data) - length + 1]


def _starts(size: int, begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Every start of a whole passage that lies in one of the ranges."""
    count = max(size - length + 1, 0)
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.clip(begins, 0, count), 1)
    np.add.at(edges, np.clip(ends, 0, count), -1)
    return np.flatnonzero(np.cumsum(edges)[:count])


def _runs(data: bytes, starts: np.ndarray, keys: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of successive starts with one key: bounds, key, combined names, and whether a name occurs twice in the text."""
    keys = keys[starts]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > 1) | (keys[1:] != keys[:-1])]))
    names = _names(data, starts, length)
    _, place, count = np.unique(names, return_inverse=True, return_counts=True)
    last = np.append(first[1:], len(starts)) - 1
    return {"begin": starts[first].astype(np.int32), "end": (starts[last] + 1).astype(np.int32), "key": keys[first].view(np.int64),
            "names": np.add.reduceat(_mixed(names), first).view(np.int64), "twice": np.logical_or.reduceat(count[place] > 1, first)}


def _stacked(parts: Iterator[tuple[int, dict[str, np.ndarray]]]) -> Iterator[pd.DataFrame]:
    """The columns found for each row, stacked into tables of bounded size."""
    rows, found, total = [], [], 0
    for row, columns in parts:
        size = len(next(iter(columns.values())))
        rows.append(np.full(size, row))
        found.append(columns)
        total += size
        if total >= STARTS_PER_BATCH:
            yield pd.DataFrame({"row": np.concatenate(rows)} | {c: np.concatenate([f[c] for f in found]) for c in columns})
            rows, found, total = [], [], 0
    if found:
        yield pd.DataFrame({"row": np.concatenate(rows)} | {c: np.concatenate([f[c] for f in found]) for c in found[0]})


def _numbered(docs: DataFrame) -> DataFrame:
    """row, doc_id and data (the compressed text) of every document, written once so that the numbers stay."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(data=[zlib.compress(data, 1) for data in batch["data"]])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return materialize(texts.mapInPandas(pack, f"row long, doc_id {id_type}, data binary"))


def _texts(batch: pd.DataFrame) -> Iterator[bytes]:
    return map(zlib.decompress, batch["data"])


def _repeated(named: DataFrame) -> DataFrame:
    """row and start of every name that occurs again."""
    order = Window.partitionBy("name").orderBy("name")
    both = named.withColumn("before", F.lag("row").over(order)).withColumn("after", F.lead("row").over(order))
    return both.where("before IS NOT NULL OR after IS NOT NULL").select("row", "start")


def _ranges(found: DataFrame) -> DataFrame:
    """All ranges of starts of each row."""
    return found.groupBy("row").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))


def _compared(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that are copies as a whole, and those to compare more closely: one of each kind where kinds share a key."""
    kinds = materialize(runs.groupBy("key", "names").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "begin", "end")).alias("one"), F.max("twice").alias("twice")))
    copied = runs.join(kinds.where("copies > 1").select("key", "names"), ["key", "names"], "left_semi").select("row", "begin", "end")
    shared = kinds.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("shared"))
    return copied, kinds.join(shared, "key", "left").where("shared OR (twice AND copies = 1)").select("one.*")


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every row's whole text.

    A byte goes when a passage of ``length`` bytes over it also starts anywhere
    else, in the same document too; overlaps count. Null and short texts stay.
    """
    cover = next(difference_cover(q) for q in COVER_PRIMES if q * q + q + 1 <= max(length * 4 // 5, 7))
    period = cover[0]
    sample_length = length - period + 1
    if sample_length < 1:
        raise ValueError(f"passages of {length} bytes are too short")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = _numbered(docs)

    def named(batch: pd.DataFrame, chosen: Callable[..., np.ndarray], width: int, *columns: str) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        for row, data, *ranges in zip(batch["row"], _texts(batch), *[batch[c] for c in columns]):
            starts = chosen(data, *ranges)
            yield row, {"start": starts.astype(np.int32), "name": _names(data, starts, width).view(np.int64)}

    def name_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _stacked(named(batch, lambda data: _sampled(len(data), cover, sample_length), sample_length))

    def chosen(data: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _starts(len(data), begins, ends, length)

    def runs_by(keys_of: Callable[[bytes, int], np.ndarray]):
        def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield from _stacked((row, _runs(data, starts, keys_of(data, length), length))
                                    for row, data, begins, ends in zip(batch["row"], _texts(batch), batch["begins"], batch["ends"])
                                    if len(starts := chosen(data, begins, ends)))
        return find_runs

    def name_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _stacked(named(batch, chosen, length, "begins", "ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data, begins, ends in zip(_texts(batch), batch["begins"], batch["ends"]):
                edges = np.zeros(len(data) + 1, np.int64)
                if begins is not None:
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, np.asarray(ends) + length - 1, -1)
                gone = np.cumsum(edges)[:len(data)] > 0
                spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((len(data), int(gone.sum()), int(spans), kept))
            n_bytes, removed, spans, kept = zip(*out) if out else ((),) * 4
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_removed": removed, "n_spans": spans, "kept": kept})

    schema = "row long, start int, name long"
    samples = _repeated(rows.mapInPandas(name_samples, schema))
    # A passage may start up to a period before a repeated sample.
    near = samples.select("row", (F.col("start") - period + 1).alias("begin"), (F.col("start") + 1).alias("end"))
    repeated = []
    for keys_of in (_coarse_keys, _fine_keys):
        runs = materialize(rows.join(_ranges(near), "row").mapInPandas(
            runs_by(keys_of), "row long, begin int, end int, key long, names long, twice boolean"))
        copied, near = _compared(runs)
        repeated.append(copied)
    single = _repeated(rows.join(_ranges(near), "row").mapInPandas(name_starts, schema))
    repeated.append(single.select("row", F.col("start").alias("begin"), (F.col("start") + 1).alias("end")))
    passages = materialize(_ranges(reduce(DataFrame.unionByName, repeated)))
    return rows.join(passages, "row", "left").mapInPandas(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
