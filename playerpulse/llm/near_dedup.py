"""Near-duplicate detection as an exact similarity join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. Such sets must share one of their rarest
shingles, so each document is looked up only by a prefix of its set in
rare-first order. Candidates that meet at a shingle pass a length filter and a
positional filter (enough shingles must remain after the meeting point), then
a suffix filter that bounds the overlap from a bitmap of each set, and are
verified once by intersecting the whole sets.

Groups of similar documents would give all pairs if each prefix list were
expanded. Only connected components matter, so lists are worked off in rounds:
the first documents of a list, its hubs, are compared with the others; then
lists whose documents are all connected are done, and the next round takes
16 times as many hubs. Short lists are compared in full at once. A list is finished when every document has been a hub
or all are connected, so no link between components is lost.

Documents with equal sets are one node. Shingles and nodes are named by 64-bit
hashes. The rare-first order comes from counters shared by many shingles;
any fixed order gives right results, and this one moves frequent passages last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

SHINGLE_WORDS = 5
COUNTER_BITS = 18
COUNTER_SLICES = 64
PIECE_BYTES = 1_000_000
BITMAP_BITS = 2048
HUB_GROWTH = 16
# Lists up to this length are compared in full in the first round.
SHORT_LIST = 8
# Up to this many ids are sent to every task; more are joined by shuffling the documents.
BROADCAST_IDS = 1_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWER = np.uint64(_BASE)
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word in lower-cased bytes."""
    chars = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_WHITE[chars], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(chars), _POWER))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[chars] * powers)])
    # Dividing by the power at the start makes a word's hash independent of its place.
    inverses = np.cumprod(np.full(len(chars), _INVERSE))
    return starts, _mixed((sums[ends] - sums[starts]) * inverses[starts])


def _pieces(data: bytes) -> Iterator[bytes]:
    """Long texts in pieces that end before white space."""
    at = 0
    while len(data) - at > 2 * PIECE_BYTES:
        cut = at + PIECE_BYTES
        while cut < len(data) and not _WHITE[data[cut]]:
            cut += 1
        yield data[at:cut]
        at = cut
    yield data[at:]


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if len(data) > PIECE_BYTES:
            yield from _sets_of(group)
            group, size = [], 0
            yield _set(np.concatenate([_word_hashes(piece)[1] for piece in _pieces(data)]))
            continue
        group.append(data)
        size += len(data)
        if size >= PIECE_BYTES:
            yield from _sets_of(group)
            group, size = [], 0
    yield from _sets_of(group)


def _sets_of(group: list[bytes]) -> Iterator[np.ndarray]:
    if group:
        starts, words = _word_hashes(b" ".join(group))
        bounds = np.cumsum([0] + [len(data) + 1 for data in group])
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts, cuts[1:]):
            yield _set(words[a:b])


def _set(words: np.ndarray) -> np.ndarray:
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        total = total * _POWER + words[k:len(words) - width + 1 + k]
    return np.unique(_mixed(total))


def _count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for shingles in shingle_sets(batch["text"].tolist()):
            np.add.at(counts, (shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64), 1)
    yield pd.DataFrame({"slice": range(COUNTER_SLICES), "counts": [c.tobytes() for c in np.split(counts, COUNTER_SLICES)]})


def _add_counts(slices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in slices:
        for number, counts in zip(batch["slice"], batch["counts"]):
            totals[number] = totals.get(number, 0) + np.frombuffer(counts, np.int64)
    yield pd.DataFrame({"slice": list(totals), "counts": [c.tobytes() for c in totals.values()]})


def shingle_counters(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall on each of a fixed number of counters."""
    schema = "slice int, counts binary"
    rows = docs.select("text").mapInPandas(_count_shingles, schema).repartition("slice").mapInPandas(_add_counts, schema).collect()
    parts = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    empty = np.zeros((1 << COUNTER_BITS) // COUNTER_SLICES, np.int64)
    return np.concatenate([parts.get(i, empty) for i in range(COUNTER_SLICES)])


def _node(shingles: np.ndarray) -> int:
    return int(_mixed(np.array([_mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for every hash value, modulo the number of bits, that the set holds."""
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(shingles % np.uint64(BITMAP_BITS)).view(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _may_link(pairs: DataFrame) -> DataFrame:
    """The pairs whose bitmaps leave room for enough common shingles.

    Each bit that only one set has stands for a shingle that the other lacks.
    """
    def shared_at_most(own: str, other: str):
        lacking = F.zip_with(f"{own}_bitmap", f"{other}_bitmap", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.col(f"{own}_size") - F.aggregate(lacking, F.lit(0), lambda total, n: total + n)

    return pairs.where(9 * F.least(shared_at_most("a", "b"), shared_at_most("b", "a")) >= 4 * (F.col("a_size") + F.col("b_size")))


def _prefixes(docs: DataFrame) -> DataFrame:
    """doc_id, set size and node (null without words); once per task and node also its prefix and bitmap."""
    counters = docs.sparkSession.sparkContext.broadcast(shingle_counters(docs))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = counters.value, set()
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"].tolist()):
                size, prefix, bitmap = len(shingles), None, None
                node = _node(shingles) if size else None
                if size and node not in seen:
                    seen.add(node)
                    rarity = counts[(shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64)]
                    length = size - (4 * size + 4) // 5 + 1
                    # Stable, so shingles of equal rarity keep the order of their hashes.
                    prefix = shingles[np.argsort(rarity, kind="stable")[:length]].view(np.int64)
                    bitmap = _bitmap(shingles)
                rows.append((size, node, prefix, bitmap))
            size, node, prefix, bitmap = zip(*rows) if rows else ((), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": size, "node": pd.array(node, "Int64"), "prefix": prefix, "bitmap": bitmap})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(look_up, f"doc_id {id_type}, size int, node long, prefix array<long>, bitmap array<long>")


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """node and its whole set, for the given documents."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [s for s in shingle_sets(batch["text"].iloc[at:at + 500].tolist()) if len(s)]
                yield pd.DataFrame({"node": [_node(s) for s in found], "shingles": [s.view(np.int64) for s in found]})

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text").mapInPandas(sets, "node long, shingles array<long>")


def _bitmaps_of(placed: DataFrame, pairs: DataFrame) -> DataFrame:
    """node, size and bitmap of every node in ``pairs``, once each; other documents' bitmaps are not shuffled while the nodes are few."""
    met = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    few = met.count() <= BROADCAST_IDS
    return placed.where("bitmap IS NOT NULL").select("node", "size", "bitmap").join(
        F.broadcast(met) if few else met, "node", "left_semi").dropDuplicates(["node"])


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node, by alternating large and small stars.

    Each step connects neighbours to the smallest node around, with
    aggregations and joins only; the number of steps grows with the logarithm
    of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = materialize(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        near = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = materialize(near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            near.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        # Done when every node points to one centre and no centre points elsewhere.
        centres = edges.select(F.col("b").alias("a")).distinct()
        if edges.select("a").unionByName(centres).groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                centres.select(F.col("a").alias("node"), F.col("a").alias("component")))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable through links, the
    document's own included. Null texts and texts without words have no
    shingles and are linked with nothing. Repeated rows share a component.
    """
    placed = materialize(_prefixes(docs))
    meeting = Window.partitionBy("token").orderBy("size", "node")
    entries = placed.where("prefix IS NOT NULL").select("node", "size", F.posexplode("prefix").alias("pos", "token"))
    lists = materialize(entries.select("*", F.lag("node").over(meeting).alias("before"), F.lead("node").over(meeting).alias("after"),
                                       F.lag("size").over(meeting).alias("shorter"), F.lead("size").over(meeting).alias("longer"),
                                       F.dense_rank().over(meeting).alias("rank"), F.count("*").over(Window.partitionBy("token")).alias("length"))
                        # Alone in its list, or too far in size from both neighbours: no link can start here.
                        .where("(5 * shorter >= 4 * size OR 5 * size >= 4 * longer) AND NOT before <=> node")
                        .drop("before", "after", "shorter", "longer"))
    longest = lists.agg(F.max("rank")).first()[0] or 0
    components, links, checked = None, None, None
    low, high = 0, 1
    while low < longest:
        if components is None:
            live = lists.withColumn("component", F.col("node"))
        else:
            live = lists.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
            apart = live.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("token")
            live = live.join(apart, "token", "left_semi")
        is_hub = F.col("rank").between(low + 1, high)
        hubs = live.where(is_hub | (F.col("length") <= SHORT_LIST) if low == 0 else is_hub).alias("x")
        left = F.least(F.col("x.size") - F.col("x.pos"), F.col("y.size") - F.col("y.pos"))
        pairs = hubs.join(live.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.rank") < F.col("y.rank"))).where(
            (F.col("x.component") != F.col("y.component")) & (5 * F.col("x.size") >= 4 * F.col("y.size"))
            & (9 * left >= 4 * (F.col("x.size") + F.col("y.size")))).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = materialize(pairs)
        bitmaps = _bitmaps_of(placed, pairs)
        bitmap_of = lambda side: bitmaps.select(*[F.col(c).alias(f"{side}_{c}") for c in ("size", "bitmap")], F.col("node").alias(side))
        pairs = materialize(_may_link(pairs.join(bitmap_of("a"), "a").join(bitmap_of("b"), "b")).select("a", "b"))
        if not pairs.isEmpty():
            met = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            members = materialize(placed.join(met, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
            few = members.count() <= BROADCAST_IDS
            sets = materialize(_shingles_of(docs, F.broadcast(members) if few else members))
            whole = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set"))
            overlap = F.size(F.array_intersect("a_set", "b_set"))
            found = pairs.join(whole("b"), "b").join(whole("a"), "a").where(
                9 * overlap >= 4 * (F.size("a_set") + F.size("b_set"))).select("a", "b").distinct()
            links = materialize(found if links is None else links.unionByName(found))
            checked = pairs if checked is None else checked.unionByName(pairs)
            components = materialize(connected(links))
        if low == 0:
            lists = materialize(lists.where(F.col("length") > SHORT_LIST))
        low, high = high, high * HUB_GROWTH
    rows = placed.drop("prefix", "bitmap")
    rows = rows.withColumn("component", F.col("node")) if components is None else rows.join(
        components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The input without near copies: of each component the document with the smallest id stays."""
    extra = find_near_copies(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
