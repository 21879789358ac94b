import re

import pytest

from reviewlens.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_counts_equal_a_plain_count(documents, odd_texts):
    texts = [t if t is None or len(t) < 5000 else t[:2000] for t in odd_texts]
    texts += ["a b c d e f a b c d e x a b c d e", "a a a a a a a", "a\nb\na\n\n \n\nb #$\n a", "p q r s t " * 2 + "u p q r s"]
    found = {row["doc_id"]: row.asDict() for row in quality_rules.document_counts(documents(texts)).collect()}
    for i, text in enumerate(texts):
        expected = counts_of(text)
        assert {name: found[i][name] for name in expected} == expected, text


def test_very_long_text(documents):
    row = quality_rules.document_counts(documents(["a b " * 50_000])).first()
    assert (row["n_words"], row["n_repeat_words"]) == (100_000, 100_000)


@pytest.fixture
def labelled(spark, documents):
    """Low-quality texts are full of symbols or of capitals; the words are made up."""
    good = [f"a plain sentence number {i} about some quiet river town and its {i * 7} boats" for i in range(120)]
    symbols = [f"buy {i} ## now $$ %% of || this {i * 3} and ** && more of it" for i in range(60)]
    capitals = [f"READ THIS {i} NOW AND TELL EVERYONE ABOUT THE {i * 5} GREAT THINGS" for i in range(60)]
    docs = documents(good + symbols + capitals)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 4], "doc_id long, quality int")
    return docs, labels


def test_rules_learned_on_some_rows_hold_for_the_others(labelled):
    judged = quality_rules.judge_quality(*labelled).where("doc_id % 4 = 0").collect()
    assert sum(row["kept"] == (row["doc_id"] < 120) for row in judged) >= 0.95 * len(judged)


def test_without_labels_only_the_base_check_counts(labelled, documents, odd_texts):
    docs, labels = labelled
    assert quality_rules.judge_quality(docs, labels.limit(0)).where("kept = base_failed").count() == 0
    one_kind = quality_rules.judge_quality(docs, labels.where("quality = 1"))
    assert one_kind.where("not kept").count() == 0
    odd = {row["doc_id"]: row for row in quality_rules.judge_quality(documents(odd_texts), labels.limit(0)).collect()}
    assert odd[0]["base_failed"] and odd[9]["base_failed"] and len(odd) == len(odd_texts)
    assert quality_rules.judge_quality(documents([]), labels).count() == 0
