"""Graph jobs against brute-force versions computed in plain Python."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from reviewlens.operators import graph
from reviewlens.plans import jobs


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return jobs.load_reviews(spark, f"{data_root}/sf0.01").cache()


def _edges(reviews):
    rows = reviews.select("user_id", "product_id").collect()
    products = sorted({r.product_id for r in rows})
    edges = {(r.user_id, r.product_id) for r in rows if r.user_id is not None}
    return products, edges


def _small_reviews(spark):
    # Made-up reviews: a chain u1-p5-u2-p4-u3-p3-u4-p2 whose smallest product sits at
    # the far end, a product reviewed only anonymously, and a user with repeats.
    rows = [
        ("u1", "p5"), ("u2", "p5"), ("u2", "p4"), ("u3", "p4"), ("u3", "p3"),
        ("u4", "p3"), ("u4", "p2"), ("u4", "p2"), (None, "p9"), ("u5", "p7"),
        ("u5", "p8"), ("u6", "p7"), ("u6", "p8"), ("u6", "p2"), ("u7", "p1"), ("u1", "p1"),
    ]
    return spark.createDataFrame(rows, "user_id string, product_id string")


def _components_brute(products, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in products:
        find(("p", p))
    for u, p in edges:
        ru, rp = find(("u", u)), find(("p", p))
        if ru != rp:
            parent[ru] = rp
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    result = {}
    for nodes in members.values():
        smallest = min(n[1] for n in nodes if n[0] == "p")
        for kind, name in nodes:
            result[("product" if kind == "p" else "user", name)] = smallest
    return result


@pytest.mark.parametrize("source", ["small", "sf0.01"])
def test_components_match_union_find(spark, reviews, source):
    df = _small_reviews(spark) if source == "small" else reviews
    products, edges = _edges(df)
    expected = _components_brute(products, edges)
    got = {(r.node_type, r.node_id): r.component for r in graph.co_review_components(df).collect()}
    assert got == expected


def _rank_brute(products, edges, damping=0.85):
    index = {p: i for i, p in enumerate(products)}
    users = defaultdict(set)
    for u, p in edges:
        users[u].add(p)
    n = len(products)
    w = np.zeros((n, n))
    for items in users.values():
        for a, b in combinations(sorted(items), 2):
            w[index[a], index[b]] += 1
            w[index[b], index[a]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        dangling = rank[out == 0].sum()
        new = (1 - damping) / n + damping * (w.T @ share + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    return dict(zip(products, rank))


def _connected_reviews(spark):
    # Made-up reviews: one connected group with a one-product user, and a product
    # reviewed only anonymously, which has no out-weight and spreads its rank evenly.
    rows = [
        ("u1", "p1"), ("u1", "p2"), ("u1", "p3"), ("u2", "p2"), ("u2", "p4"), ("u3", "p3"),
        ("u3", "p4"), ("u3", "p5"), ("u4", "p5"), ("u4", "p1"), ("u5", "p6"), ("u5", "p2"),
        ("u6", "p6"), (None, "p9"), ("u1", "p1"),
    ]
    return spark.createDataFrame(rows, "user_id string, product_id string")


@pytest.mark.parametrize("source", ["small", "sf0.01"])
def test_product_rank_matches_dense_power_iteration(spark, reviews, source):
    df = _connected_reviews(spark) if source == "small" else reviews
    products, edges = _edges(df)
    expected = _rank_brute(products, edges)
    got = {r.product_id: r.page_rank for r in graph.product_rank(df).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for p, value in expected.items():
        assert got[p] == pytest.approx(value, rel=1e-6)
        assert got[p] > 0


def _pairs_brute(edges, min_shared=2):
    users = defaultdict(set)
    for u, p in edges:
        users[u].add(p)
    shared = defaultdict(int)
    for items in users.values():
        for a, b in combinations(sorted(items), 2):
            shared[(a, b)] += 1
    return {k: v for k, v in shared.items() if v >= min_shared}


@pytest.mark.parametrize("source", ["small", "sf0.01"])
@pytest.mark.parametrize("degree_limit", [1000, 2, 1])
def test_co_review_pairs_exact_with_and_without_heavy_users(spark, reviews, source, degree_limit):
    df = _small_reviews(spark) if source == "small" else reviews
    _, edges = _edges(df)
    expected = _pairs_brute(edges)
    rows = graph.product_co_review_pairs(df, degree_limit=degree_limit).collect()
    got = {(r.product_a, r.product_b): r.shared_users for r in rows}
    assert len(rows) == len(got)
    assert got == expected


@pytest.mark.parametrize("job", [graph.product_rank, graph.co_review_components])
def test_rounds_send_no_node_table_through_the_driver(spark, monkeypatch, job):
    joins = []
    real = graph._lookup_join

    def watched(*args):
        joins.append(real(*args))
        return joins[-1]

    monkeypatch.setattr(graph, "_lookup_join", watched)
    job(_connected_reviews(spark))
    plans = [joined._jdf.queryExecution().executedPlan().toString() for joined in joins[:2]]
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)
