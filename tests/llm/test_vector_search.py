"""Recall of the vector search against a comparison with every vector, over several shards."""

import numpy as np

from playerpulse.llm import vector_search


def test_recall_over_several_shards_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 9000)] + 0.6 * rng.normal(size=(9000, 24))
    vectors[10] = vectors[100]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None, 1.0])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*o, "x") for o in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    assert len(rows) > 2 * vector_search.SHARD_VECTORS
    found = vector_search.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 9000, 100):
        near = unit @ unit[query]
        near[query] = -2
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], near[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.argsort(-near, kind="stable")[:5]))
    assert hits >= 0.9 * 5 * 90
    assert set(found["query_id"]) == set(range(0, 9000, 100))
    assert vector_search.nearest(table.limit(0), table).collect() == []
