import numpy as np

from reviewlens.llm import topk_search

VECTOR = "vec_id long, embedding array<float>"


def searched(vectors, k=5):
    return [tuple(row) for row in topk_search.search_top(vectors, "vec_id % 50 = 0", k).orderBy("query_id", "rank").collect()]


def by_brute_force(rows, k=5):
    whole = {i: np.floor(np.asarray(v, np.float32).astype(float) * 256).astype(int) for i, v in rows}
    found = []
    for query in sorted(i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ other), i) for i, other in whole.items() if i != query)[:k]
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return found


def test_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 12))
    rows = [(i, (centres[i % 20] + 0.2 * rng.normal(size=12)).tolist()) for i in range(2000)]
    rows += [(2000 + i, [0.5] * 12) for i in range(900)]  # ties in number
    assert searched(topk_search.integer_vectors(spark.createDataFrame(rows, VECTOR))) == by_brute_force(rows)


def test_unusable_vectors_take_no_part(spark):
    good = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 2.0])]
    odd = [(3, None), (50, [None, 1.0]), (4, [float("nan"), 1.0]), (100, [float("inf"), 1.0]), (None, [9.0, 9.0])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(good + odd, VECTOR))
    assert searched(vectors) == by_brute_force(good)
    assert searched(vectors.limit(0)) == []
