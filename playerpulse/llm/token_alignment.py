"""How two tokenizers cut the same texts, and which of their tokens go together.

Both tokenizers encode every whole text: a byte-level BPE (A) and a
sentence-piece model (B). Places where tokens of both end cut a text into
groups; tokens of A and B whose bytes overlap are linked. The links of all
texts show which tokens of A stand for a token of B.

Two passes over the texts do it. The first counts the linked pairs within each
task. A minimal perfect hash numbers the distinct pairs, so that the counts of
a task are a dense vector, and a tree of tasks sums the vectors. The second
pass aligns the texts again and looks the corpus-wide counts up by the same
hash, comparing the stored key. Should there be more than ``MOST_PAIRS``
distinct pairs, too many to hand every task, counts are summed and joined as
tables instead.

Neither tokenizer joins a visible character to a space after it, so texts are
cut there, and each distinct unit is aligned once a task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playerpulse.llm import perfect_hash, vectors
from playerpulse.llm.byte_bpe import SPACE, SPLIT_PATTERN
from playerpulse.session import materialize

# Visible characters, with white space before them, up to a space that follows; white space at the end belongs to the last unit.
OTHER_SPACE = SPACE.replace(r"\t-\r ", r"\t-\r")
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]+)*(?:[{SPACE}]+\\Z)?|[{SPACE}]+")
# Characters that every library sorts alike into letters, digits, white space and others; the unit ends in a visible one.
PLAIN = re.compile(r"(?s) [\t\n\r -~\xa1-\u024f]*[!-~\xa1-\u024f]")
WHOLE = re.compile(r"(?s).+")
MOST_PAIRS = 4_000_000
BLOCK_CHARS = 4_000_000
UNITS_HELD = 400_000
UNITS_PER_CALL = 2000
SUMS = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_table() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        table = _byte_table()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(table[c] for c in token) if all(c in table for c in token) else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.unit = WHOLE if any(re.search("[^▁]▁", p) for p in names) else UNIT
        self.quick = self._by_rank(json.loads(byte_level))
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))

    def _by_rank(self, file: dict) -> tiktoken.Encoding | None:
        """The same encoder in a faster library, if A merges in the order of its ids and splits by the usual pattern."""
        model, split = file["model"], file["pre_tokenizer"] or {}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids) or not ids or file["normalizer"] or (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) != ("ByteLevel", True, False):
            return None
        special = {t["id"] for t in file["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in special}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_a(self, plain: list[str], others: list[str]) -> tuple[list[int], bool]:
        """Ids of the units one after the other, and whether they stand for exactly their bytes."""
        ids = self.quick.encode_ordinary("".join(plain)) if plain else []
        ids.extend(chain.from_iterable(e.ids for e in self.a.encode_batch_fast(others, add_special_tokens=False)))
        return ids, b"".join(map(self.a_bytes.__getitem__, ids)) == "".join(plain + others).encode()


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are also in another rising array that ends no earlier."""
    return among[np.searchsorted(among, values)] == values if len(among) else np.zeros(len(values), bool)


def _link_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def align_units(tokenizers: Tokenizers, units: list[str], with_groups: bool = True) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
    """(whether each unit can be aligned, its SUMS, its groups as text, owner of every link, pair of every link)."""
    b_ids = tokenizers.b.encode([u[1:] for u in units], num_threads=1)
    data = [u.encode() for u in units]
    good = np.array([b"".join(map(tokenizers.b_bytes.__getitem__, ids)) == own for ids, own in zip(b_ids, data)], bool)
    # Plain units can be encoded as one text, since each starts with a space after a visible character.
    plain = np.array([tokenizers.quick is not None and PLAIN.fullmatch(u) is not None for u in units], bool)
    kept = np.concatenate([np.flatnonzero(good & plain), np.flatnonzero(good & ~plain)])
    split = np.count_nonzero(good & plain)
    a_ids, exact = tokenizers.encode_a([units[i] for i in kept[:split]], [units[i] for i in kept[split:]])
    if not exact:
        each = [tokenizers.encode_a([], [units[i]]) for i in kept]
        good[kept] = [ok for _, ok in each]
        a_ids = list(chain.from_iterable(ids for ids, ok in each if ok))
        kept = kept[good[kept]]
    a, b = np.array(a_ids, np.int64), np.array(list(chain.from_iterable(b_ids[i] for i in kept)), np.int64)
    a, b = a[tokenizers.a_sizes[a] > 0], b[tokenizers.b_sizes[b] > 0]
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    unit_ends = np.cumsum([len(data[i]) for i in kept]).astype(np.int64)
    a_common, b_common = _found(a_ends, b_ends), _found(b_ends, a_ends)
    both = a_ends[a_common]
    # Between two successive ends lies one piece of one token of either side, so every such piece is a link.
    edges = np.sort(np.concatenate([a_ends, b_ends[~b_common]]), kind="stable")
    links = _link_keys(a[np.searchsorted(a_ends, edges)], b[np.searchsorted(b_ends, edges)])
    sums = np.zeros((len(units), len(SUMS)), np.int64)
    for column, ends in enumerate((a_ends, b_ends, both, edges)):
        sums[kept, column] = np.diff(np.searchsorted(ends, unit_ends, "right"), prepend=0)

    texts, at = [""] * len(units), 0
    owners = kept[np.searchsorted(unit_ends, edges)] if len(kept) else kept
    if not with_groups:
        return good, sums, texts, owners, links

    # The ids as text in the order group, side, place; each is followed by its separator.
    group = np.concatenate([np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)])
    ends = np.concatenate([a_common, b_common])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(group * 2 + side, kind="stable")
    marks = np.where(ends, np.where(side == 0, "|", ";"), ",")[order].tolist()
    parts = [f"{i}{mark}" for i, mark in zip(np.concatenate([a, b])[order].tolist(), marks)]
    for i, n in zip(kept.tolist(), (sums[kept, 0] + sums[kept, 1]).tolist()):
        texts[i] = "".join(parts[at:at + n])
        at += n
    return good, sums, texts, owners, links


class Units:
    """Distinct units that a task has met: their sums, groups and links."""

    def __init__(self, tokenizers: Tokenizers, looked_up: Callable[[np.ndarray], np.ndarray] | None = None, with_groups: bool = True):
        self.tokenizers, self.looked_up, self.with_groups = tokenizers, looked_up, with_groups
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.texts: list[str] = []
        self.good, self.sums = np.zeros(0, bool), np.zeros((0, len(SUMS) + 2), np.int64)
        self.owners, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, text: str | None) -> np.ndarray:
        """The number of every unit of a text; new units get the next ones."""
        index, units = self.index, self.tokenizers.unit.findall(f" {text}") if text else []
        places = np.fromiter(map(index.get, units, repeat(-1)), np.int64, len(units))
        new = np.flatnonzero(places < 0)
        places[new] = [index.setdefault(units[i], len(index)) for i in new.tolist()]
        return places

    def align_new(self) -> None:
        """Align the units met since the last call."""
        new = list(self.index)[len(self.texts):] if len(self.index) > len(self.texts) else []
        found = [align_units(self.tokenizers, new[at:at + UNITS_PER_CALL], self.with_groups) for at in range(0, len(new), UNITS_PER_CALL)]
        if not found:
            return
        first = len(self.texts) + np.arange(len(found)) * UNITS_PER_CALL
        owners, links = np.concatenate([f[3] + at for f, at in zip(found, first)]), np.concatenate([f[4] for f in found])
        sums = np.zeros((len(new), len(SUMS) + 2), np.int64)
        sums[:, :len(SUMS)] = np.concatenate([f[1] for f in found])
        if self.looked_up:
            for column, values in enumerate(self.looked_up(links), len(SUMS)):
                np.add.at(sums[:, column], owners - len(self.texts), values)
        else:
            self.owners, self.links = np.concatenate([self.owners, owners]), np.concatenate([self.links, links])
        self.good, self.sums = np.concatenate([self.good, *[f[0] for f in found]]), np.concatenate([self.sums, sums])
        self.texts.extend(chain.from_iterable(f[2] for f in found))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in portions of about BLOCK_CHARS characters."""
    for batch in batches:
        part = batch["text"].map(len, na_action="ignore").fillna(0).cumsum() // BLOCK_CHARS
        yield from (rows for _, rows in batch.groupby(part.to_numpy(), sort=True))


def _pair_counts(units: Units, times: np.ndarray) -> pd.DataFrame:
    key, place = np.unique(units.links, return_inverse=True)
    count = np.bincount(place, times[units.owners], len(key)).astype(np.int64)
    return pd.DataFrame({"key": key, "links": count})[count > 0]


def _counted(docs: DataFrame, files) -> DataFrame:
    """(key, links): linked pairs with their number in a task, a few times a task at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, times = Units(Tokenizers(*files.value), with_groups=False), np.zeros(0, np.int64)
        for rows in _blocks(batches):
            places = [units.places(text) for text in rows["text"]]
            units.align_new()
            whole = [p for p in places if units.good[p].all()]
            new = np.bincount(np.concatenate([np.zeros(0, np.int64), *whole]), minlength=len(units.index))
            new[:len(times)] += times
            times = new
            if len(units.index) > UNITS_HELD:
                yield _pair_counts(units, times)
                units.clear()
                times = np.zeros(0, np.int64)
        yield _pair_counts(units, times)

    return docs.select("text").mapInPandas(count, "key long, links long")


def _corpus_counts(counted: DataFrame, pairs: int) -> tuple[perfect_hash.PerfectHash, np.ndarray, np.ndarray]:
    """(hash of all pairs, their counts by number, whether no pair with the same B token has more)."""
    numbered = perfect_hash.build(counted.select("key").distinct(), pairs)
    shared = counted.sparkSession.sparkContext.broadcast(numbered)

    def dense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            np.add.at(total, shared.value.numbers(batch["key"].to_numpy(np.int64).view(np.uint64)), batch["links"].to_numpy(np.int64))
        yield vectors.slices(total)

    counts = vectors.joined(vectors.tree_sum(counted.mapInPandas(dense, "slice int, vector binary"), "int64"), pairs, "int64")
    b = (numbered.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return numbered, counts, counts == highest[b]


def _aligned(docs: DataFrame, files, looked_up, with_pairs: bool) -> DataFrame:
    """Every row's sums and groups; ``with_pairs`` adds its distinct linked pairs and their numbers."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = Units(Tokenizers(*files.value), looked_up)
        for rows in _blocks(batches):
            places = [units.places(text) for text in rows["text"]]
            units.align_new()
            places = [p if units.good[p].all() else p[:0] for p in places]
            sums = np.array([units.sums[p].sum(0) for p in places], np.int64)
            out = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()} | dict(zip([*SUMS, "n_best", "count_sum"], sums.T)))
            out["groups"] = ["".join(map(units.texts.__getitem__, p.tolist()))[:-1] for p in places]
            if with_pairs:
                order = np.argsort(units.owners, kind="stable")
                cuts = np.searchsorted(units.owners[order], np.arange(len(units.index) + 1))
                found = [np.unique(np.concatenate([units.links[:0], *[units.links[order[cuts[u]:cuts[u + 1]]] for u in p]]), return_counts=True)
                         for p in places]
                out["pairs"], out["times"] = [f[0] for f in found], [f[1] for f in found]
            yield out
            if len(units.index) > UNITS_HELD:
                units.clear()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(align, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in [*SUMS, "n_best", "count_sum"])
                                                     + ", groups string" + ", pairs array<long>, times array<long>" * with_pairs)


def _joined_counts(docs: DataFrame, files, counted: DataFrame) -> DataFrame:
    """The same result where the pairs are too many for one vector: counts stay a table, joined to every row's distinct pairs."""
    totals = counted.groupBy("key").agg(F.sum("links").alias("links")).withColumn("b", F.col("key").bitwiseAND(0xFFFFFFFF))
    counts = materialize(totals)
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    counts = counts.join(highest, "b").select("key", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))
    rows = materialize(_aligned(docs, files, None, with_pairs=True)).withColumn("row", F.monotonically_increasing_id())
    pairs = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("pair")).select("row", F.col("pair.pairs").alias("key"), "pair.times")
    sums = pairs.join(counts, "key").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    return rows.drop("n_best", "count_sum", "pairs", "times").join(sums, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups of every row's whole text.

    ``byte_level`` is the JSON text of A, ``pieces`` the model file of B. A is
    given each text after a space, as B adds one itself. ``count_sum`` adds, over
    the text's links, how often the corpus links that pair; ``n_best`` counts the
    links than which no other links the same token of B more often. ``groups``
    lists the ids as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and empty groups, and they add nothing to the counts. Repeated rows
    count each, and give a row each. An empty table gives an empty result.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    counted = materialize(_counted(docs, files))
    pairs = counted.select("key").distinct().count()
    if pairs > most_pairs:
        return _joined_counts(docs, files, counted)
    shared = docs.sparkSession.sparkContext.broadcast(_corpus_counts(counted, pairs))

    def looked_up(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbered, counts, best = shared.value
        at = numbered.numbers(links.view(np.uint64))
        # Texts that add nothing to the counts may hold pairs that no other text has.
        known = at >= 0
        return np.where(known, best[at], False), np.where(known, counts[at], 0)

    return _aligned(docs, files, looked_up, with_pairs=False)
