"""Text quality by a regularised quadratic discriminant over transformed document statistics.

Each class of labelled documents is a normal distribution of the statistics,
its covariance shrunk towards its diagonal. A document's score comes from the
difference of the two log densities, whose Mahalanobis distances use Cholesky
factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Order of the statistics in the feature vector.
STATISTICS = (
    "words", "word_length", "symbols", "capitals", "digits", "marks", "repeated_words", "repeated_lines", "line_length",
)
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"!?;:\"()[]{}=+_~^/\\@"
# Every text is measured as if so many plain words of five letters stood beside it: a few words prove little.
USUAL_WORDS = 30
# Weight of the diagonal in each class covariance, and the least variance of a statistic.
SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-4


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text: logarithms of sizes, square roots of shares."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0, np.log(5), *[0.0] * (len(STATISTICS) - 2)]
    size = sum(map(len, words))
    share = lambda kind: ((len(data) - len(data.translate(None, kind))) / (size + 5 * USUAL_WORDS)) ** 0.5
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        np.log1p(len(words)),
        np.log((size + 5 * USUAL_WORDS) / (len(words) + USUAL_WORDS)),
        share(SYMBOLS),
        share(CAPITALS),
        share(DIGITS),
        share(MARKS),
        ((len(words) - len(set(words))) / (len(words) + USUAL_WORDS)) ** 0.5,
        ((len(lines) - len(set(lines))) / (len(lines) + 5)) ** 0.5,
        np.log1p(len(words) / len(lines)),
    ]


@dataclass
class QuadraticDiscriminant:
    """Per class: log prior, mean and the inverse Cholesky factor of the covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def from_moments(cls, counts, sums, products, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """Fit from each class's row count, sums and sums of products; a class without rows takes the other's shape."""
        counts, sums, products = np.asarray(counts, float), np.asarray(sums, float), np.asarray(products, float)
        means, factors = [], []
        for k in range(2):
            n, total, product = (counts[k], sums[k], products[k]) if counts[k] else (max(counts.sum(), 1), sums.sum(0), products.sum(0))
            mean = total / n
            covariance = product / n - np.outer(mean, mean)
            diagonal = np.diag(np.maximum(np.diag(covariance), LEAST_VARIANCE))
            means.append(mean)
            factors.append(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + LEAST_VARIANCE * np.eye(len(mean))))
        return cls(
            np.log((counts + 1) / (counts.sum() + 2)),
            np.array(means),
            np.array([np.linalg.inv(factor) for factor in factors]),
            np.array([2 * np.log(np.diag(factor)).sum() for factor in factors]),
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [
            self.log_priors[k] - 0.5 * (self.log_dets[k] + (((rows - self.means[k]) @ self.whiteners[k].T) ** 2).sum(axis=1))
            for k in range(2)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return docs.select("doc_id", measured("text").alias("statistics"))


def learn_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit on all documents that ``labels`` (doc_id, quality 0 or 1) names; only sums reach the driver.

    Without labels of both classes, scores follow the share of class 1 among the labels there are.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    measured = with_statistics(docs)  # before the join, so that it shuffles statistics, not texts
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    value = lambda i: F.get("statistics", F.lit(i))
    found = (
        measured.join(known, "doc_id")
        .groupBy("quality")
        .agg(F.count("*"), *[F.sum(value(i)) for i in range(size)], *[F.sum(value(i) * value(j)) for i, j in pairs])
        .collect()
    )
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.tile(np.eye(size), (2, 1, 1))
    for row in found:
        k = row["quality"]
        counts[k], sums[k] = row[1], row[2 : 2 + size]
        for (i, j), total in zip(pairs, row[2 + size :], strict=True):
            products[k, i, j] = products[k, j, i] = total
    return QuadraticDiscriminant.from_moments(counts, sums, products, shrinkage)


def quality_of(spark: SparkSession, model: QuadraticDiscriminant, text: str) -> Column:
    """Probability that each whole text is of class 1, high quality; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(text) for text in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(shared.value.score(rows), dtype="float64")

    return scored(text)
