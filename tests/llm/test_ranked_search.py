import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import ranked_search

TERM = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    all_terms = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        ranked = []
        for doc_id, count in counts:
            length = 100 - 50 + 50 * sum(count.values()) * n_docs // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (1_000_000_000 * count[term] // (1000 * count[term] + 20 * length))
                for term in set(terms(text)) if count[term]
            )
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, rank, None if unnamed else doc_id, -score) for rank, (score, unnamed, doc_id) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([3, 20, 80, 300])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [docs[3], (None, docs[5][1]), (2000, None), (2001, ""), (2002, "W1, W2! w1")]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(25)] + [(3, "w1"), (90, "nowhere"), (91, None), (92, docs[7][1])]
    return docs, items


def ranked(spark, docs, items, top):
    docs = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int")
    return sorted((tuple(row) for row in ranked_search.rank_documents(docs, items, top).collect()), key=str)


@pytest.mark.parametrize("top", [5, 50])
def test_equals_brute_force(spark, corpus, top):
    assert ranked(spark, *corpus, top) == by_brute_force(*corpus, top)


def test_many_queries_take_several_passes(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search.query_sets, "__defaults__", (150,))
    assert len(list(ranked_search.query_sets(spark.createDataFrame(corpus[1], "item_id long, text string")))) > 1
    assert ranked(spark, *corpus, 7) == by_brute_force(*corpus, 7)


def test_empty_tables(spark, corpus):
    assert ranked(spark, [], corpus[1], 5) == []
    assert ranked(spark, corpus[0], [], 5) == []


def test_blocks_below_the_kth_score_are_skipped():
    rng = np.random.default_rng(1)
    impacts = (rng.random((6000, 60)) < 0.02).astype(np.float32) * rng.integers(1, 1000, (6000, 60))
    impacts[:100, :5] += 5000
    best = ranked_search.BestDocuments(1, 10)
    weights = np.ones(60)
    scored = ranked_search.search_shard(impacts, np.arange(6000), weights, [np.arange(5)], best)
    assert best.ids[0].tolist() == np.lexsort((np.arange(6000), -impacts[:, :5].sum(axis=1)))[:10].tolist()
    assert scored < 0.9 * (impacts[:, :5].sum(axis=1) > 0).sum()
