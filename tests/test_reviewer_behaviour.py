"""Retention, influence of earlier scores, word scores, adjusted scores and the dense core, on small made-up reviews."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from reviewlens.operators import adjustment, behaviour, cores

SCHEMA = "source_file string, line_no long, category string, user_id string, product_id string, score double, review_time long, text string"


def reviews_of(spark, rows):
    """Reviews from (user, product, score, time, text, category), later fields optional."""
    full = [(f"f{i % 3}", i, *_filled(row)) for i, row in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def _filled(row):
    user, product, score, time, text, category = (*row, *[None] * (6 - len(row)))
    return category or "BOOK", user, product, score, time, text


def seconds(year, month, day):
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp())


def test_retention_with_gaps_and_repeated_months(spark):
    rows = [
        ("a", "p", 1.0, seconds(2010, 12, 31)), ("a", "p", 1.0, seconds(2010, 12, 1)), ("a", "q", 2.0, seconds(2011, 3, 1)),
        ("b", "p", 1.0, seconds(2010, 12, 5)), ("c", "p", None, seconds(2011, 1, 1)), (None, "p", 1.0, seconds(2009, 1, 1)),
        ("c", "p", 1.0, None), ("d", "p", 1.0, -5), ("e", "p", 1.0, seconds(2010, 12, 31) + 86399),
    ]
    found = {tuple(row) for row in behaviour.reviewer_retention(reviews_of(spark, rows)).collect()}
    december, january = dt.date(2010, 12, 1), dt.date(2011, 1, 1)
    assert found == {(december, 0, 3, 3, 100.0), (december, 3, 3, 1, 1 / 3 * 100), (january, 0, 1, 1, 100.0)}


def test_influence_with_equal_times_and_single_reviews(spark):
    rows = [("u", "p", 5.0, 10), ("u", "p", 3.0, 10), ("u", "p", 4.0, 20, None, "MUSI"), ("u", "p", 1.0, 30, None, "MUSI"), ("u", "single", 2.0, 5), ("u", "p", None, 1)]
    found = {row["tag"]: row for row in behaviour.earlier_score_influence(reviews_of(spark, rows)).collect()}
    # All reviews of p: mean 3.25, variance 2.1875; before the third stand 5 and 3, before the last 5, 3 and 4.
    whole = found["ALL"]
    assert whole["reviews"] == 2
    assert whole["observed"] == pytest.approx(((4 - 3.25) * (4 - 3.25) + (1 - 3.25) * (4 - 3.25)) / 2)
    assert whole["expected"] == pytest.approx(-2.1875 / 3)
    assert whole["influence"] == pytest.approx(whole["observed"] - whole["expected"])
    # In music alone p has the scores 4 and 1.
    assert tuple(found["MUSI"])[1:] == pytest.approx((1, -2.25, -2.25, 0.0))


def test_words_count_once_per_review(spark):
    rows = [
        ("u", "p", 5.0, 1, "Great, GREAT café! 2nd &quot;x&quot;", "MUSI"), ("u", "p", 2.0, 1, "great"),
        ("u", "p", None, 1, "unscored"), ("u", "p", 1.0, 1, None), ("u", "p", 1.0, 1, "12 !?"),
    ]
    found = {tuple(row) for row in behaviour.word_score_lexicon(reviews_of(spark, rows)).collect()}
    once = {(tag, word, 1, 5.0) for tag in ("ALL", "MUSI") for word in ("café", "nd", "quot", "x")}
    assert found == once | {("ALL", "great", 2, 3.5), ("MUSI", "great", 1, 5.0)}


def made_up_scores(seed, users, products, n):
    rng = random.Random(seed)
    return [(f"u{min(int(rng.expovariate(0.2)), users)}", f"p{min(int(rng.expovariate(0.3)), products)}", float(rng.randint(1, 5))) for _ in range(n)]


def test_adjusted_scores_equal_a_direct_solution(spark):
    rows = made_up_scores(1, 25, 15, 300) + [("lone", "only", 5.0), (None, "p1", 1.0), ("u1", "p2", None)]
    found = {row["product_id"]: row for row in adjustment.adjusted_product_scores(reviews_of(spark, rows)).collect()}
    known = [(u, p, s) for u, p, s in rows if u is not None and s is not None]
    names = sorted({("u", u) for u, _, _ in known} | {("p", p) for _, p, _ in known})
    design = np.zeros((len(known), len(names)))
    for i, (u, p, _) in enumerate(known):
        design[i, names.index(("u", u))] = design[i, names.index(("p", p))] = 1
    scores = np.array([s for _, _, s in known])
    offsets = np.linalg.solve(design.T @ design + 5 * np.eye(len(names)), design.T @ (scores - scores.mean()))
    assert set(found) == {p for _, p, _ in known}
    for product, row in found.items():
        own = [s for _, p, s in known if p == product]
        assert (row["reviews"], row["avg_score"]) == (len(own), pytest.approx(np.mean(own)))
        assert row["adjusted_score"] == pytest.approx(scores.mean() + offsets[names.index(("p", product))], abs=1e-9)


def test_adjusted_scores_without_variation_or_reviews(spark):
    same = adjustment.adjusted_product_scores(reviews_of(spark, [("u", "p", 4.0), ("v", "q", 4.0)])).collect()
    assert {tuple(row) for row in same} == {("p", 1, 4.0, 4.0), ("q", 1, 4.0, 4.0)}
    assert adjustment.adjusted_product_scores(reviews_of(spark, [(None, "p", 4.0)])).collect() == []


def core_by_brute_force(pairs, k):
    while True:
        users, products = Counter(u for u, _ in pairs), Counter(p for _, p in pairs)
        left = {(u, p) for u, p in pairs if users[u] >= k and products[p] >= k}
        if left == pairs:
            return left
        pairs = left


def test_core_equals_brute_force_and_keeps_repeats(spark):
    rows = made_up_scores(2, 30, 30, 250) + [(None, "p1", 3.0)]
    for k in (3, 5):
        core = core_by_brute_force({(u, p) for u, p, _ in rows if u is not None}, k)
        expected = sorted(i for i, (u, p, _) in enumerate(rows) if (u, p) in core)
        assert expected
        assert sorted(row["line_no"] for row in cores.dense_review_core(reviews_of(spark, rows), k).collect()) == expected


def test_a_chain_peels_to_an_empty_core(spark):
    chain = [(f"u{i:02}", f"p{i + step:02}", 3.0) for i in range(8) for step in (0, 1)]
    assert cores.dense_review_core(reviews_of(spark, chain), 2).count() == 0
    ring = [*chain, ("u99", "p08", 3.0), ("u99", "p00", 3.0)]
    assert cores.dense_review_core(reviews_of(spark, ring), 2).count() == len(ring)
