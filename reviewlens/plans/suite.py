"""The standard report run: eight reports for the music category and the whole corpus.

The typed reviews are reduced once to the narrow columns the reports read
(a word count instead of the review text) and persisted, so the reports for
both tags share one scan and one de-duplication of the raw lines. Each
report is computed once for both tags and written per tag as
``<output>/<prefix><tag>``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.plans import reports
from reviewlens.sources.catalog import MUSIC_AND_ALL
from reviewlens.sources.sinks import write_report_csv


@dataclass(frozen=True)
class ReportSpec:
    """How one report is computed and written."""

    name: str
    compute: Callable[[DataFrame, Sequence[str]], DataFrame]
    prefix: str
    labels: tuple[str, ...]
    order_by: tuple[tuple[int, bool], ...]
    single_file: bool


def _price_and(column: str) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    compute = reports.mean_score_by_price if column == "avg_score" else reports.review_count_by_price
    return lambda reviews, tags: compute(reviews, tags).select("tag", "price", column)


# Result directory prefixes and CSV header labels of the standard reports, in
# run order; downstream readers find the results by these fixed names.
STANDARD_REPORTS = (
    ReportSpec(
        "mean_score_by_price",
        _price_and("avg_score"),
        "meanProductScoreWrtPrice_",
        ("Product Price", "Average Review Score"),
        ((0, True),),
        False,
    ),
    ReportSpec(
        "review_count_by_price",
        _price_and("review_count"),
        "numProductReviewsWrtPrice_",
        ("Product Price", "# of Reviews Published"),
        ((0, True),),
        False,
    ),
    ReportSpec(
        "trend_by_first_score",
        reports.trend_by_first_score,
        "productMeanLinearRegByScore_",
        ("Score", "Slope of Trendline (avg)"),
        (),
        True,
    ),
    ReportSpec(
        "product_review_frequency",
        reports.product_review_frequency,
        "productReviewFrequencies_",
        ("Num. of Reviews/product", "Frequency"),
        ((0, False),),
        True,
    ),
    ReportSpec(
        "score_frequency",
        reports.score_frequency,
        "scoreFrequencyInCategory_",
        ("Review Score", "Frequency", "Percent"),
        ((0, True),),
        True,
    ),
    ReportSpec(
        "length_by_score",
        reports.length_by_score,
        "lengthScoreInCategory_",
        ("Score", "Average Words/Review"),
        ((0, True),),
        True,
    ),
    ReportSpec(
        "length_by_helpfulness",
        reports.length_by_helpfulness,
        "helpfulnessRatingToWordCountInCategory_",
        ("Helpfulness Score [0-100]", "Mean Review Word Count"),
        ((0, False),),
        True,
    ),
    ReportSpec(
        "reviews_per_user",
        reports.reviews_per_user,
        "numReviewsPerUser_",
        ("UserID", "Num. Reviews Authored", "Percent"),
        ((1, False),),
        False,
    ),
)

# The helpfulness-by-score report, written by the same rules when asked for.
HELPFULNESS_BY_SCORE = ReportSpec(
    "helpfulness_by_score",
    reports.helpfulness_by_score,
    "helpfulnessRatingToScoreInCategory_",
    ("Score", "Average Helpfulness Rating"),
    ((0, True),),
    True,
)


def narrow_reviews(reviews: DataFrame) -> DataFrame:
    """The columns the standard reports read, with the text replaced by its word count."""
    return reviews.select(
        "category",
        "product_id",
        "user_id",
        "price",
        "score",
        "review_time",
        "helpful_votes",
        "total_votes",
        F.when(F.col("text").isNotNull(), fx.word_count(F.col("text"))).alias("word_count"),
    )


def write_report(result: DataFrame, spec: ReportSpec, output_dir: str, tags: Sequence[str] = MUSIC_AND_ALL, text_order: bool = False) -> list[str]:
    """Write a computed report as one CSV folder per tag; returns their paths."""
    paths = [f"{output_dir.rstrip('/')}/{spec.prefix}{tag}" for tag in tags]
    for tag, path in zip(tags, paths, strict=True):
        rows = result.where(F.col("tag") == tag).drop("tag")
        write_report_csv(rows, path, spec.labels, spec.order_by, spec.single_file, text_order=text_order)
    return paths


def run_report_suite(
    spark: SparkSession,
    reviews: DataFrame,
    output_dir: str,
    tags: Sequence[str] = MUSIC_AND_ALL,
    specs: Sequence[ReportSpec] = STANDARD_REPORTS,
    price_order: str = "numeric",
) -> DataFrame:
    """Compute and write every report for every tag; return (report, tag, path, rows).

    ``price_order="text"`` writes the two price reports in text order of the
    price (``100.00`` before ``9.99``); numeric order is the default.

    The narrow frame is persisted (memory, spilling to disk); a lost
    executor's blocks are recomputed from the scan, so the run survives it.
    """
    if price_order not in ("numeric", "text"):
        raise ValueError("price_order must be 'numeric' or 'text'")
    narrow = narrow_reviews(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for spec in specs:
            result = spec.compute(narrow, tags).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                by_text = price_order == "text" and spec.labels[0] == "Product Price"
                for tag, path in zip(tags, write_report(result, spec, output_dir, tags, by_text), strict=True):
                    written.append((spec.name, tag, path, result.where(F.col("tag") == tag).count()))
            finally:
                result.unpersist()
    finally:
        narrow.unpersist()
    return spark.createDataFrame(written, "report string, tag string, path string, rows bigint")
