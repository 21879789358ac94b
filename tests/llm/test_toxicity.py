import random

import numpy as np
import pytest

from reviewlens.llm import toxicity

PLAIN = "river boat market garden window letter morning bridge story winter teacher village music paper mountain".split()
# Stand-ins for abusive words, made up for the test.
ABUSE = "grolvik snarfted blortish fleemgut drabnosed".split()


def text_of(seed, toxic):
    rng = random.Random(seed)
    words = rng.choices(PLAIN, k=rng.randint(60, 200))
    for _ in range(len(words) // 8 if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(ABUSE)
    return " ".join(words)


@pytest.fixture
def labelled(spark, documents):
    docs = documents([text_of(i, i % 4 == 0) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    return docs, labels


def test_finds_held_out_toxic_texts_and_leaves_the_others(spark, labelled):
    docs, labels = labelled
    model = toxicity.learn_toxicity(docs, labels.where("doc_id % 3 != 1"))
    rows = docs.where("doc_id % 3 = 1").select("doc_id", toxicity.toxicity_of(spark, model, "text").alias("score")).collect()
    wrong = [row for row in rows if (row["score"] >= toxicity.TOXIC_SCORE) != (row["doc_id"] % 4 == 0)]
    assert len(rows) > 100 and len(wrong) <= 0.03 * len(rows)


def test_finds_toxic_stems_that_ordinary_words_begin_like(spark, documents):
    """Made-up abusive words with many endings; ordinary words share their first five letters."""
    endings = "a o en er ung heit lich sam bar los".split()

    def text(i):
        rng = random.Random(i)
        words = [word + rng.choice(endings) for word in rng.choices([*PLAIN, "grolvam", "snarfel"], k=80)]
        for _ in range(6 if i % 4 == 0 else 0):
            words[rng.randrange(80)] = rng.choice(["grolvik", "snarfted"]) + rng.choice(endings)
        return " ".join(words)

    docs = documents([text(i) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels.where("doc_id % 3 != 1"))
    wrong = [i for i in range(1, 400, 3) if (model.score(text(i)) >= toxicity.TOXIC_SCORE) != (i % 4 == 0)]
    assert len(wrong) <= 4


def test_unrelated_toxic_words_that_begin_alike_are_marks_of_their_own():
    """Made-up abusive words of three languages; some ordinary documents hold a word with the same first letters."""
    abuse = [b"losnarft", b"logrolvik", b"lobleemg"]
    toxic = [[b"river", abuse[i % 3]] for i in range(300)]
    ordinary = [[b"river", b"lodge" if i % 20 == 0 else b"boat"] for i in range(300)]
    marks = toxicity.toxic_marks(toxic + ordinary, np.arange(600) < 300)
    assert sorted(marks) == sorted(abuse)


def test_common_words_are_no_marks():
    """A word that nearly all toxic and most ordinary documents use says little, however many documents there are."""
    documents = [[b"with"] * (i % 10 > 0) + [b"grolvik"] * (i % 2) for i in range(1000)] + [[b"with"] * (i % 10 > 3) + [b"boat"] for i in range(1000)]
    assert toxicity.toxic_marks(documents, np.arange(2000) < 1000) == [b"grolvik"]


def test_short_last_word_counts(spark, labelled):
    model = toxicity.learn_toxicity(*labelled)
    saved = toxicity.saved_bytes([b"river", b"grolvik"], model.dictionaries, {})
    assert saved[0] <= 0 < saved[1]


def test_odd_texts_have_a_score(spark, labelled, documents, odd_texts):
    model = toxicity.learn_toxicity(*labelled)
    rows = documents([*odd_texts, text_of(5000, False) + " " + " ".join([text_of(4, True)] * 50)]).select(toxicity.toxicity_of(spark, model, "text").alias("score")).collect()
    scores = [row["score"] for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < toxicity.TOXIC_SCORE <= scores[-1]


def test_without_labels_of_both_kinds(spark, labelled):
    docs, labels = labelled
    for some, toxic in ((labels.limit(0), False), (labels.where("toxic = 0"), False), (labels.where("toxic = 1"), True)):
        model = toxicity.learn_toxicity(docs, some)
        assert (model.score("any text") >= toxicity.TOXIC_SCORE) == toxic


def test_savings_equal_direct_compression(spark, labelled):
    """Each word's saving is the difference of two plain compressions, whatever else was asked before."""
    model = toxicity.learn_toxicity(*labelled)
    words = [*(word.encode() for word in PLAIN + ABUSE), b"x" * 500, b"river"]
    lead = model.dictionaries[0][-toxicity.LEAD_BYTES :] + b" "

    def size(word, content):
        return len(toxicity.compressor(content).compress(lead + word + toxicity.TAIL))

    expected = [size(word, model.dictionaries[0]) - size(word, model.dictionaries[1]) for word in words]
    known = {}
    assert toxicity.saved_bytes(words, model.dictionaries, known).tolist() == expected
    assert toxicity.saved_bytes(words[::-1], model.dictionaries, known).tolist() == expected[::-1]
