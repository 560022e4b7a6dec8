"""Approximate nearest neighbours by robust-pruned graphs.

Vectors are dealt into shards of bounded size. Each shard links its vectors in
a directed graph: a greedy search from the entry point proposes neighbours for
every vector, and relaxed distance pruning keeps only those that no kept
neighbour already covers, so that edges stay few and diverse. A query walks
every shard's graph with a beam of the best vectors so far; the best of all
shards are its neighbours.

Vectors that are exactly equal enter a graph once, with their smallest ids, so
a frequent vector neither fills a shard nor cuts its graph apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.session import materialize

SHARD_VECTORS = 4096
QUERIES_PER_BLOCK = 4096
DEGREE = 24
BEAM = 64
RELAXATION = 1.2
BATCH = 512


def _search(unit: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Per query the ``beam`` nearest vectors met by a greedy walk; -1 where fewer were met."""
    count = len(queries)
    found = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, np.float32)
    found[:, 0], near[:, 0] = entry, queries @ unit[entry]
    open_ = np.zeros((count, beam), bool)
    open_[:, 0] = True
    seen = np.zeros((count, len(unit)), bool)
    seen[:, entry] = True
    active = np.arange(count)
    while len(active):
        # The nearest vector whose edges are still to be followed; the beam is sorted.
        pick = open_[active].argmax(axis=1)
        open_[active, pick] = False
        new = graph[found[active, pick]]
        rows = active[:, None]
        fresh = (new >= 0) & ~seen[rows, new]
        seen[rows, np.where(fresh, new, found[active, pick][:, None])] = True
        score = np.where(fresh, np.einsum("qd,qnd->qn", queries[active], unit[new]), -np.inf)
        every = np.concatenate([near[active], score], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(every, best, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, new, -1)], axis=1), best, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), best, 1)
        active = active[open_[active].any(axis=1)]
    return found


def _prune(unit: np.ndarray, node: int, proposed: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Neighbours from near to far, without those much nearer to a kept neighbour than to the node."""
    proposed = np.unique(proposed[(proposed >= 0) & (proposed != node)])
    own = 1 - unit[proposed] @ unit[node]
    order = np.argsort(own, kind="stable")
    proposed, own = proposed[order], own[order]
    between = 1 - unit[proposed] @ unit[proposed].T
    kept, free = [], np.ones(len(proposed), bool)
    for i in range(len(proposed)):
        if free[i]:
            kept.append(proposed[i])
            if len(kept) == degree:
                break
            free &= relaxation * between[i] > own
    return np.array(kept, int)


def build_graph(unit: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """(edges per vector, padded with -1; entry point) over unit vectors."""
    count = len(unit)
    random = np.random.default_rng(11)
    entry = int(np.argmax(unit @ unit.mean(axis=0)))
    graph = np.full((count, degree), -1)
    graph[:, :min(degree, 8)] = random.integers(0, count, (count, min(degree, 8)))
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(count)
        for at in range(0, count, BATCH):
            nodes = order[at:at + BATCH]
            met = _search(unit, graph, entry, unit[nodes], beam)
            back: dict[int, list[int]] = {}
            for node, proposed in zip(nodes.tolist(), met):
                kept = _prune(unit, node, np.concatenate([proposed, graph[node]]), degree, relaxation)
                graph[node], graph[node, :len(kept)] = -1, kept
                for neighbour in kept.tolist():
                    back.setdefault(neighbour, []).append(node)
            for node, sources in back.items():
                edges = np.union1d(graph[node][graph[node] >= 0], sources)
                if len(edges) > degree:
                    edges = _prune(unit, node, edges, degree, relaxation)
                graph[node], graph[node, :len(edges)] = -1, edges
    return graph, entry


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    unit = _units(np.stack(shard["vector"].to_numpy())).astype(np.float32)
    graph, entry = build_graph(unit)
    return pd.DataFrame({"width": shard["width"].iloc[:1], "shard": shard["shard"].iloc[:1], "entry": [entry],
                         "edges": [graph.astype("<i4").tobytes()], "vectors": [np.stack(shard["vector"].to_numpy()).astype("<f8").tobytes()],
                         "vector_ids": [shard["vector_id"].to_numpy("<i8").tobytes()]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query never finds its own id. Ties
    go to the smaller id. Vectors that are null or zero, or hold a null or a
    non-finite component, take no part, and only vectors of equal length are compared.
    """
    def usable(table: DataFrame) -> DataFrame:
        rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(fine & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))

    alike = Window.partitionBy("vector").orderBy("vec_id")
    # A query can use no more than k copies of a vector besides itself.
    copies = usable(vectors).withColumn("turn", F.row_number().over(alike)).where(F.col("turn") <= k + 1)
    groups = materialize(copies.groupBy("vector", "width").agg(F.min("vec_id").alias("vector_id"), F.collect_list("vec_id").alias("vec_ids")))
    shards = max(1, -(-groups.count() // SHARD_VECTORS))
    dealt = groups.withColumn("shard", F.pmod(F.xxhash64("vector_id"), F.lit(shards)).cast("int"))
    index = materialize(dealt.select("width", "shard", "vector_id", "vector").groupBy("width", "shard").applyInPandas(
        _index, "width int, shard int, entry int, edges binary, vectors binary, vector_ids binary"))
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    sent = asked.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    ready = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def walk(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(index):
            return pd.DataFrame({"query_id": [], "vector_id": [], "score": []})
        row, width = index.iloc[0], int(index["width"].iloc[0])
        exact = _units(np.frombuffer(row["vectors"], "<f8").reshape(-1, width))
        ids = np.frombuffer(row["vector_ids"], "<i8")
        graph = np.frombuffer(row["edges"], "<i4").reshape(len(ids), -1)
        wanted = _units(np.stack(asked["vector"].to_numpy()))
        out = []
        for at in range(0, len(wanted), BATCH):
            part = wanted[at:at + BATCH]
            met = _search(exact.astype(np.float32), graph, int(row["entry"]), part.astype(np.float32), BEAM)
            query, place = np.nonzero(met >= 0)
            node = met[query, place]
            score = np.einsum("nd,nd->n", part[query], exact[node])
            found = pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[at + query], "vector_id": ids[node], "score": score})
            # One more than asked for, since one may be the query itself.
            out.append(found.sort_values(["query_id", "score", "vector_id"], ascending=[True, False, True]).groupby("query_id").head(2 * k))
        return pd.concat(out)

    keys = ["width", "shard", "block"]
    met = sent.groupBy(*keys).cogroup(ready.groupBy(*keys)).applyInPandas(walk, "query_id long, vector_id long, score double")
    each = met.join(groups.select("vector_id", "vec_ids"), "vector_id").select("query_id", "score", F.explode("vec_ids").alias("vec_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
