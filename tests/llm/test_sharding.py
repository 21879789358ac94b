import zlib
from collections import Counter, defaultdict

import numpy as np

from reviewlens.llm import sharding


def placed(docs, shards):
    return [row.asDict() for row in sharding.shard_documents(docs, shards).collect()]


def test_shards_are_even_complete_and_keep_copies_together(documents):
    rng = np.random.default_rng(1)
    texts = ["w" * int(n) + str(i % 1500) for i, n in enumerate(rng.integers(0, 400, 3000))] + ["copy of a page"] * 40
    rows = placed(documents(texts), 8)
    assert Counter(row["doc_id"] for row in rows) == Counter(range(len(texts)))
    bytes_of, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        text = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        assert row["law"] == "bytes" and row["grown_shard"] is None
        bytes_of[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        shards_of[text].add(row["shard"])
    assert max(bytes_of.values()) < 1.02 * min(bytes_of.values()) and set(bytes_of) == set(range(8))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in shards_of.values())


def test_a_text_with_a_third_of_all_rows_is_spread(documents):
    rows = placed(documents(["hot" * 30] * 700 + [f"{i} " * 25 for i in range(1400)]), 8)
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert len(rows) == 2100 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_odd_rows_and_no_rows(documents, odd_texts):
    rows = placed(documents([*odd_texts, *odd_texts]), 4)
    assert sorted(row["doc_id"] for row in rows) == list(range(2 * len(odd_texts)))
    assert {(row["size"], row["text_crc32"]) for row in rows if row["doc_id"] in (0, 1)} == {(8, 0)}
    assert placed(documents([]), 4) == []


def test_reruns_agree(documents):
    docs = documents([f"text {i % 50}" for i in range(300)])
    assert sorted(map(str, placed(docs, 5))) == sorted(map(str, placed(docs.repartition(3), 5)))
