import random
import re

import numpy as np

from reviewlens.llm import decontamination, word_arrays

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text, items, span):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(span, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), sorted(hit), sorted(found)


def check(spark, documents, texts, items, span):
    docs = documents(texts).selectExpr("*", "1 AS n_words", "2 AS row", "3 AS marks")
    table = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.shared_passages(docs, table, span).collect():
        hit = [i for first, stop in row["spans"] for i in range(first, stop)]
        assert (row["n_words"], hit, row["item_ids"]) == by_brute_force(texts[row["doc_id"]], items, span), row["doc_id"]


def test_equals_brute_force_on_texts_of_few_different_words(spark, documents, odd_texts):
    rng = random.Random(3)
    vocabulary = ["ab", "cd", "Ef", "gh2", "ñu"]

    def text(n):
        return "".join(word + rng.choice([" ", ", ", "\n", "  "]) for word in rng.choices(vocabulary, k=n))

    items = [(i, text(rng.choice([1, 3, 5, 9, 10, 11, 14, 30]))) for i in range(12)] + [(50, None), (51, ""), (5, text(12)), (52, "a b a b a b a b a b a")]
    texts = [*odd_texts, *[text(rng.randint(0, 120)) for _ in range(60)], *[item for _, item in items], items[4][1] + " zz " + items[7][1]]
    check(spark, documents, texts, items, 10)
    check(spark, documents, texts, items[4:8], 7)


def test_long_passages_in_long_texts(spark, documents, monkeypatch):
    rng = random.Random(4)
    made_up = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(5000)]
    item = " ".join(made_up[:40])
    plain = " ".join(rng.choices(made_up, k=60_000))
    texts = [plain, plain[:200_000] + " " + item + " " + plain[200_000:], " ".join(made_up[5:14]), " ".join(made_up[5:15])]
    check(spark, documents, texts, [(7, item), (8, item)], 10)


def test_no_items_and_no_documents(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    rows = decontamination.shared_passages(documents(["one two", None]), items).collect()
    assert sorted((row["doc_id"], row["n_words"], row["spans"], row["item_ids"]) for row in rows) == [(0, 2, [], []), (1, 0, [], [])]
    assert decontamination.shared_passages(documents([]), items).count() == 0


def test_word_hashes_do_not_depend_on_the_place():
    filler = "x" * (word_arrays.HASH_BLOCK - 3)
    laid = word_arrays.word_arrays([f"word other {filler} word", "word", f"{filler}{filler} word"], word_arrays.LETTERS_AND_DIGITS)
    same = laid.hashes[np.array([word == b"word" for word in laid.words])]
    assert len(same) == 4 and len(set(same.tolist())) == 1
    assert len(set(laid.hashes.tolist())) == len(set(laid.words))
