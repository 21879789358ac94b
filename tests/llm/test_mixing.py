import random
from collections import Counter, defaultdict

import pytest

from reviewlens.llm import mixing

ITEM = "source string, doc_id long, size long"


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {source: weights[i % 3] for i, source in enumerate(order)}
    targets, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= full
    return targets


def test_targets_with_full_sources(spark):
    sizes = {"a": 10, "b": 500, "c": 3000, "d": 40, "é": 700, "Z": 90, None: 5}
    rows = mixing.source_targets(spark.createDataFrame([(s, i, n) for i, (s, n) in enumerate(sizes.items())], ITEM)).collect()
    wanted = expected_targets(sizes)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(wanted)
    assert {row["source"]: row["source_size"] for row in rows} == sizes


def test_each_source_meets_its_target_and_reruns_agree(spark):
    rng = random.Random(3)
    items = [(rng.choice(["a", "a", "a", "b", "c", None]), i, rng.randint(0, 400)) for i in range(6000)]
    items[:2] = [("b", 0, 20_000), ("c", 1, 9000)]
    frame = spark.createDataFrame(items, ITEM)
    rows = mixing.plan_mix(frame).collect()
    assert len(rows) == len(items) and max(row["copies"] for row in rows) <= 3
    taken, target = Counter(), {}
    for row in rows:
        taken[row["source"]] += row["copies"] * row["size"]
        target[row["source"]] = row["target"]
    for source, words in target.items():
        assert abs(taken[source] - words) <= 0.01 * words
    again = mixing.plan_mix(frame.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_documents_come_as_often_as_planned(documents):
    texts = [f"{i} " * (i % 30) for i in range(500)] + [None, "", "a b"]
    docs = documents(texts).withColumnsRenamed({"lang": "copies"})  # a name that the plan uses too
    sizes = {row["doc_id"]: row for row in mixing.mix_sizes(docs).collect()}
    copies = defaultdict(int)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        copies[row["doc_id"]] += 1
        assert row["text"] == texts[row["doc_id"]]
    for i, text in enumerate(texts):
        assert sizes[i]["size"] == len((text or "").split())
        assert sizes[i]["taken"] == copies[i] * sizes[i]["size"] <= 3 * sizes[i]["size"]


def test_no_rows_and_no_words(documents):
    assert mixing.mix_sizes(documents([])).count() == 0
    assert {row["taken"] for row in mixing.mix_sizes(documents([None, "", " "])).collect()} == {0}
