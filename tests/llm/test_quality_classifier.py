import numpy as np
import pytest

from reviewlens.llm import quality_classifier


@pytest.fixture
def labelled(spark, documents):
    """Texts of plain words are good, texts of symbols and repeated capitals are not; all are made up."""
    rng = np.random.default_rng(5)
    words = np.array("quiet river town with many small boats and people who read old books near water".split())
    junk = np.array("BUY $$$ ## now!! CLICK 100% free || ** win".split())
    texts = [" ".join(rng.choice(words if i % 3 else junk, rng.integers(20, 200))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    return documents(texts), labels


def scores(spark, model, docs):
    return {row["doc_id"]: row["score"] for row in docs.select("doc_id", quality_classifier.quality_of(spark, model, "text").alias("score")).collect()}


def test_held_out_accuracy(spark, labelled):
    docs, labels = labelled
    model = quality_classifier.learn_quality(docs, labels.where("doc_id % 5 != 0"))
    found = scores(spark, model, docs.where("doc_id % 5 = 0"))
    assert len(found) == 120 and sum((score >= 0.5) == (i % 3 > 0) for i, score in found.items()) >= 117


def test_score_is_the_ratio_of_normal_densities():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3))
    label = np.arange(400) % 4 == 0
    rows[label] += 1
    parts = [rows[~label], rows[label]]
    model = quality_classifier.QuadraticDiscriminant.from_moments(
        [len(p) for p in parts], [p.sum(axis=0) for p in parts], [p.T @ p for p in parts], shrinkage=0.3
    )
    density = []
    for part in parts:
        cov = np.cov(part.T, bias=True)
        cov = 0.7 * cov + 0.3 * np.diag(np.diag(cov)) + quality_classifier.LEAST_VARIANCE * np.eye(3)
        gap = rows - part.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap)
        density.append((len(part) + 1) / 402 * np.exp(-distance / 2) / np.sqrt(np.linalg.det(cov)))
    assert np.allclose(model.score(rows), density[1] / (density[0] + density[1]))


def test_odd_texts_and_missing_labels(spark, labelled, documents, odd_texts):
    docs, labels = labelled
    for some in (labels, labels.limit(0), labels.where("quality = 1"), labels.where("quality = 0")):
        found = scores(spark, quality_classifier.learn_quality(docs, some), documents(odd_texts))
        assert len(found) == len(odd_texts) and all(0 <= score <= 1 for score in found.values())
        assert found[0] == found[1] == found[2]
