"""Coordinated reviewers and recommendations against brute force, on small made-up reviews."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reviewlens.operators import coordination, recommendations

SCHEMA = "user_id string, product_id string, score double, review_time long"
DAY = 86400


def groups_by_brute_force(rows, min_products, max_days):
    times = defaultdict(lambda: defaultdict(list))
    for user, product, _, time in rows:
        if user is not None and time is not None and time >= 0:
            times[user][product].append(time)
    links = defaultdict(set)
    for one, two in combinations(times, 2):
        shared = times[one].keys() & times[two].keys()
        if sum(any(abs(a - b) <= max_days * DAY for a in times[one][p] for b in times[two][p]) for p in shared) >= min_products:
            links[one].add(two)
            links[two].add(one)
    found = set()
    for user in links:
        group, waiting = {user}, [user]
        while waiting:
            new = links[waiting.pop()] - group
            group |= new
            waiting.extend(new)
        found.add((user, min(group), len(group), len(links[user])))
    return found


@pytest.mark.parametrize("min_products,max_days", [(1, 0.5), (2, 2), (3, 7), (4, 30)])
def test_coordinated_groups_equal_brute_force(spark, min_products, max_days):
    rng = random.Random(min_products)
    # Product p0 is reviewed by nearly everybody.
    rows = [(f"u{i}", "p0", 3.0, rng.randint(0, 5 * DAY)) for i in range(60)]
    rows += [(f"u{rng.randint(0, 70)}", f"p{min(int(rng.expovariate(0.1)), 40)}", 3.0, rng.randint(0, 90) * DAY // 2) for _ in range(500)]
    rows += [(None, "p1", 3.0, 5), ("u1", "p1", 3.0, None), ("u2", "p1", 3.0, -4), rows[0]]
    expected = groups_by_brute_force(rows, min_products, max_days)
    assert expected
    found = coordination.coordinated_reviewers(spark.createDataFrame(rows, SCHEMA), min_products, max_days).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_the_time_limit_is_inclusive_and_links_chain(spark):
    products = ("p", "q", "r")
    rows = [(user, p, 1.0, start * DAY) for user, start in (("c", 0), ("b", 7), ("a", 14)) for p in products]
    rows += [("late", p, 1.0, 21 * DAY + 1) for p in products] + [("two", p, 1.0, 0) for p in products[:2]]
    found = coordination.coordinated_reviewers(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(row) for row in found.collect()} == {("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)}


def test_no_reviews_give_no_groups_and_no_recommendations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert coordination.coordinated_reviewers(none).collect() == []
    assert recommendations.recommend_products(none).collect() == []


def recommended_by_brute_force(rows, k, n):
    scores = defaultdict(list)
    for user, product, score, _ in rows:
        if user is not None:
            scores[user, product].append(score)
    likes = defaultdict(set)
    for (user, product), given in scores.items():
        known = [s for s in given if s is not None]
        if known and sum(known) / len(known) >= 4:
            likes[user].add(product)
    fans = Counter(p for liked in likes.values() for p in liked)
    shared = Counter(pair for liked in likes.values() for a, b in combinations(liked, 2) for pair in ((a, b), (b, a)))
    near = defaultdict(list)
    for (a, b), users in shared.items():
        if users >= 2:
            near[a].append((-round(users / (fans[a] * fans[b]) ** 0.5, 12), b))
    found = {}
    for user, liked in likes.items():
        strength = Counter()
        for product in liked:
            for similarity, other in sorted(near[product])[:k]:
                if (user, other) not in scores:
                    strength[other] -= similarity
        best = sorted((-round(s, 11), p) for p, s in strength.items())[:n]
        found |= {(user, i): (p, -s) for i, (s, p) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("k,n", [(20, 10), (3, 2)])
def test_recommendations_equal_brute_force(spark, k, n):
    rng = random.Random(k)
    rows = [(f"u{rng.randint(0, 40)}", f"p{min(int(rng.expovariate(0.1)), 30)}", rng.choice([2.0, 4.0, 5.0, 5.0, None]), 1) for _ in range(400)]
    rows += [(None, "p1", 5.0, 1)]
    expected = recommended_by_brute_force(rows, k, n)
    assert expected
    found = recommendations.recommend_products(spark.createDataFrame(rows, SCHEMA), k, n).collect()
    assert {(r["user_id"], r["rank_no"]): r["product_id"] for r in found} == {key: p for key, (p, _) in expected.items()}
    assert all(r["strength"] == pytest.approx(expected[r["user_id"], r["rank_no"]][1]) for r in found)
