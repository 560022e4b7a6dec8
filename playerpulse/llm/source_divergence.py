"""How the vocabulary of each source differs from the others of its language.

Each task works on the Arrow buffers that hold its texts, without making a
string of any word. It points to the start of every term and sorts the pointers
by multikey quicksort, eight bytes being one character of the key: only pointers
that are still tied and have bytes left are sorted by the next eight. Equal
terms then lie in runs, which give their number of occurrences and of documents
per source. Spark adds these up over all tasks.

Divergences are computed by portions of the vocabulary, so no task ever holds
the terms of a whole language. All arithmetic is in whole numbers, and
results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE_STEPS = 3  # of a thousand each
SLICE_BYTES = 8_000_000
PORTION_CELLS = 1_000_000

# Letters and all bytes of characters beyond ASCII belong to terms; only A to Z change case.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _key(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Eight bytes of every term from ``depth`` on, as numbers that sort like them; zeros follow a term's end."""
    left = lengths - depth
    beyond = np.clip(8 - left, 0, 7).astype(np.uint64) * np.uint64(8)
    return np.where(left > 0, words[starts + depth].astype(np.uint64) >> beyond << beyond, np.uint64(0))


def sort_terms(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pointers in the order of their terms, run of each: equal terms share one). ``data`` ends with eight spare bytes."""
    words = np.ndarray(len(data) - 7, ">u8", data.data, strides=(1,))
    key = _key(words, starts, lengths, 0)
    order = np.argsort(key)
    key = key[order]
    run = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
    tied = np.flatnonzero(lengths[order] >= 8)
    depth = 8
    while len(tied):
        pointers = order[tied]
        key = _key(words, starts[pointers], lengths[pointers], depth)
        inner = np.lexsort((key, run[tied]))
        # A term that ends before this depth is never in a run with longer ones, so the sorted pointers fill the places they had.
        pointers, key, old = pointers[inner], key[inner], run[tied][inner]
        order[tied] = pointers
        new = (np.diff(old, prepend=old[:1]) == 0) & (np.diff(key, prepend=key[:1]) != 0)
        steps = np.zeros(len(order), np.int64)
        steps[tied[new]] = 1
        run = run + np.cumsum(steps)
        tied = tied[lengths[pointers] >= depth + 8]
        depth += 8
    return order, run


def _terms(text: pa.Array, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-cased bytes, start, length and row of every term) of some rows of a column."""
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset + low:text.offset + high + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = _LOWER[np.frombuffer(text.buffers()[2], np.uint8, size, int(offsets[0]))]
    inside, edge = _TERM[data], np.zeros(len(data) + 1, bool)
    edge[offsets - offsets[0]] = True
    edge = edge[:len(data)]
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return data, starts, ends - starts, np.searchsorted(offsets - offsets[0], starts, "right") - 1


def _count_slice(text: pa.Array, low: int, high: int, group: np.ndarray, groups: int) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """(group, term, occurrences, documents) of some rows."""
    data, starts, lengths, row = _terms(text, low, high)
    order, run = sort_terms(data, starts, lengths)
    first = np.flatnonzero(np.diff(run, prepend=-1))
    names = [data[s:e].tobytes() for s, e in zip(starts[order[first]].tolist(), (starts + lengths)[order[first]].tolist())]
    number = np.cumsum(np.diff(run, prepend=-1) != 0) - 1
    in_row, times = np.unique(number * (high - low) + row[order], return_counts=True)
    keys, place, docs = np.unique(in_row // (high - low) * groups + group[low + in_row % (high - low)], return_inverse=True, return_counts=True)
    return keys % groups, [names[i] for i in (keys // groups).tolist()], np.bincount(place, times, len(keys)).astype(np.int64), docs


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        pairs, group = np.unique(langs.indices.to_numpy() * np.int64(len(sources.dictionary) or 1) + sources.indices.to_numpy(), return_inverse=True)
        text = batch["text"].cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(batch):
            # A document is never cut, so that it counts once for each of its terms.
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + SLICE_BYTES)))
            key, terms, times, docs = _count_slice(text, low, min(high, len(batch)), group, len(pairs))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs[key] // (len(sources.dictionary) or 1))), sources.dictionary.take(pa.array(pairs[key] % (len(sources.dictionary) or 1))),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times), pa.array(docs)], ["lang", "source", "term", "times", "docs"])
            low = high


def _shares(times: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (times + 2) / (total + 2 terms)), a thousand at a time so that no product overflows."""
    rest, divisor, share = times + 2, total + 2 * terms, np.zeros_like(times)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        share, rest = share * 1000 + rest // divisor, rest % divisor
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(rows: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Within one portion of a language's vocabulary: divergence between all its sources, and each source's most telling terms."""
    groups = groups.sort_values("source")
    sources, (terms,) = groups["source"].to_numpy(), groups["terms"].unique()
    names, term = np.unique(rows["term"].to_numpy(object), return_inverse=True)
    times = np.zeros((len(sources), len(names)), np.int64)
    np.add.at(times, (np.searchsorted(sources, rows["source"].to_numpy(object)), term), rows["times"].to_numpy(np.int64))
    totals = groups["total"].to_numpy(np.int64)
    # The first step would overflow only from 9 * 10^15 occurrences on.
    own = _shares(times, totals[:, None], terms) if terms else times
    whole = _shares(times.sum(0), totals.sum(), terms) if terms else times.sum(0)
    out = []
    for i, source in enumerate(sources):
        others = np.arange(len(sources)) != i
        out.append(pd.DataFrame({"source": source, "part": "pair", "item": sources[others], "value": _divergence(own[i], own[others]).sum(1)}))
        more = np.flatnonzero((times[i] > 0) & (own[i] > whole))
        value = _divergence(own[i, more], whole[more])
        best = np.argsort(-value, kind="stable")[:TOP_TERMS]
        out.append(pd.DataFrame({"source": source, "part": "term", "item": names[more[best]], "value": value[best]}))
    return pd.concat(out).assign(lang=groups["lang"].iloc[0])[["lang", "source", "part", "item", "value"]]


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language.

    A term is a run of letters and characters beyond ASCII, A to Z in lower case.
    A language keeps the terms found in at least ``least_documents`` of its
    documents. Part ``pair`` ranks the other sources by how far their shares of
    all kept terms differ from the source's own; part ``term`` ranks the ten
    terms that set the source most apart from its language as a whole.

    Null texts, languages and sources count as empty ones. A source without
    terms is compared like any other. Repeated rows count each; equal values are
    ranked by name. An empty table gives an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, times long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    # One entry per source that has the term.
    kept = materialize(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("sources")).where(F.col("docs") >= least_documents))
    rows = kept.select("lang", "term", F.inline("sources"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = materialize(texts.select("lang", "source").distinct()
                         .join(rows.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
                         .join(sizes, "lang", "left").na.fill(0, ["total", "terms"]))
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    portions = cells // PORTION_CELLS + 1
    portion = F.pmod(F.xxhash64("term"), F.lit(portions)).cast("int").alias("portion")
    everywhere = groups.withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(int(portions) - 1))))
    found = rows.select("*", portion).groupBy("lang", "portion").cogroup(everywhere.groupBy("lang", "portion")).applyInPandas(
        _compare, "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
