import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from reviewlens.llm import simhash


def plain_fingerprint(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints, distance):
    """Smallest doc_id reachable over all pairs of fingerprints within the distance."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_fingerprints_and_groups_equal_brute_force(documents, odd_texts):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [t if t is None or len(t) < 50_000 else t[:5000] for t in odd_texts]
    for _ in range(12):
        base = rng.choices(words, k=150)
        for _ in range(6):
            texts.append(" ".join(base))
            base = [*base]
            base[rng.randrange(150)] = rng.choice(words)
    rows = simhash.near_duplicate_groups(documents(texts)).collect()
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    assert {row["doc_id"]: row["fingerprint"] % (1 << 64) for row in rows} == prints
    assert {row["doc_id"]: row["component_id"] for row in rows} == groups_by_brute_force(prints, 4)


def test_links_connect_everything_within_the_distance_also_in_cut_shards(spark):
    rng = np.random.default_rng(4)
    values = [0]
    for _ in range(400):  # chains of near values, most of which share long runs of equal bits
        value = int(rng.choice(values))
        for bit in rng.choice(64, rng.integers(1, 9), replace=False):
            value ^= 1 << int(bit)
        values.append(value)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame(pd.DataFrame({"fingerprint": signed}))
    for tree_size in (4096, 20):
        links = [(row["a"] % (1 << 64), row["b"] % (1 << 64)) for row in simhash.near_links(prints, 4, tree_size=tree_size).collect()]
        found = groups_by_links(values, links)
        wanted = groups_by_links(values, [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 4])
        assert found == wanted


def groups_by_links(values, links):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_long_chain_and_no_rows(spark, documents):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)], "a long, b long")
    found = {row["member"]: row["root"] for row in simhash.connected_groups(links).collect()}
    assert found == dict.fromkeys(range(1, 201), 0)
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_repeated_and_null_ids(spark):
    rows = [(3, "same words in this text here"), (3, "same words in this text here"), (None, "same words in this text here"), (None, "a wholly different one, alone")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(row["doc_id"]), str(row["component_id"])) for row in found) == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]


def test_one_row_of_each_group_stays(spark):
    one, two, three = "same words in this text here", "a wholly different one, alone", "nothing that the others say"
    rows = [(3, one), (3, one), (None, one), (None, two), (None, two), (5, three), (4, three), (3, three)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["text"], row["doc_id"]) for row in kept) == [(two, None), (three, 3), (one, 3)]


def test_rows_of_one_large_group_are_spread_over_tasks(spark):
    """One item has two thirds of all links, and its rows still meet in several tasks."""
    links = spark.range(1, 3001).selectExpr("id as a", "if(id <= 2000, 0, 2001) as b")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = simhash.with_least(links, "b", "a").select("a", "b", "least", F.spark_partition_id().alias("task")).collect()
        found = {row["member"]: row["root"] for row in simhash.connected_groups(links).collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted((row["a"], row["least"]) for row in rows) == [(i, 1 if i <= 2000 else 2001) for i in range(1, 3001)]
    assert len({row["task"] for row in rows if row["b"] == 0}) > 1
    assert found == dict.fromkeys(range(1, 2001), 0) | dict.fromkeys(range(2002, 3001), 2001)
