"""Near-copy detection against a comparison of all pairs."""

import random

from playerpulse.llm import near_dedup


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets = {i: _shingles(text) for i, text in texts.items()}
    lowest = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((lowest[a], lowest[b]))
                lowest = {i: x if low == y else low for i, low in lowest.items()}
    return {i: (len(sets[i]), lowest[i]) for i in texts}


def test_links_around_the_threshold_match_all_pairs(spark):
    # Made-up words: chains of edited copies, some just over and some just under the threshold.
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: "one two", 3: "One  two"}
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(6):
            texts[len(texts)] = " ".join(words)
            for _ in range(max(1, len(words) // 45)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(500)}"
    found = near_dedup.find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == _components(texts)


def test_only_compared_documents_give_bitmaps(spark):
    # Made-up sets: three documents, one of them placed by two tasks; only two are compared.
    placed = spark.createDataFrame([(1, 5, [1]), (2, 6, [2]), (2, 6, [2]), (3, 7, [3]), (2, 6, None)], "node long, size int, bitmap array<long>")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    found = near_dedup._bitmaps_of(placed, pairs).orderBy("node").collect()
    assert [tuple(r) for r in found] == [(1, 5, [1]), (2, 6, [2])]
