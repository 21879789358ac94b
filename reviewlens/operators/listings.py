"""Joins between reviews and the product category listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.sizing import sized_join
from reviewlens.operators.tags import with_percent
from reviewlens.sources.category_dump import product_paths


def _count() -> Column:
    return F.count(F.lit(1))


def reviews_with_category_paths(reviews: DataFrame, product_table: DataFrame) -> DataFrame:
    """One row per review and distinct category path of its product (inner join on product_id).

    The path list is broadcast when it is proven small; otherwise it is a
    shuffle join, where adaptive execution splits the partition of a product
    that holds a large share of the reviews.
    """
    paths = product_paths(product_table)
    rows = reviews.select("source_file", "line_no", "product_id", "category", "score")
    return sized_join(rows, paths, "product_id").select(
        "source_file", "line_no", "product_id", "category", "category_path", "score"
    )


def score_frequency_by_category_path(review_paths: DataFrame) -> DataFrame:
    """Score distribution (NULL score included) of the reviews listed under each category path."""
    counts = review_paths.groupBy("category_path", "score").agg(_count().alias("frequency"))
    return with_percent(counts, "frequency", ["category_path"], few_groups=False).select(
        "category_path", "score", "frequency", "percent"
    )


def mean_score_by_category_path(review_paths: DataFrame) -> DataFrame:
    """Per category path: reviews, distinct products and mean non-NULL score."""
    return review_paths.groupBy("category_path").agg(
        _count().alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.avg("score").alias("avg_score"),
    )


def unlisted_reviewed_products(reviews: DataFrame, blocks: DataFrame) -> DataFrame:
    """Reviewed products that no category block lists (IDs compare exactly), with their reviews."""
    reviewed = reviews.groupBy("product_id").agg(_count().alias("review_count"))
    listed = blocks.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return reviewed.join(listed, "product_id", "left_anti")


def unreviewed_listed_products(reviews: DataFrame, product_table: DataFrame) -> DataFrame:
    """Listed products with no review, with their number of distinct paths."""
    reviewed = reviews.select("product_id").distinct()
    return product_table.join(reviewed, "product_id", "left_anti").select(
        "product_id", F.size("categories").cast("bigint").alias("n_paths")
    )


def category_path_trend_by_first_score(
    reviews: DataFrame, product_table: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """The first-score trend report per category path: do early reviews sway later ones there?

    Each product's trend (first score, OLS slope of score on time over its
    timed reviews, at least ``min_reviews`` of them and two distinct times) is
    computed once over the whole corpus and then joined to the product's
    distinct paths, so the join is per product, not per review. One row per
    path and first score: products and their unweighted mean slope.
    """
    from reviewlens.plans.reports import product_trends
    from reviewlens.sources.catalog import ALL_TAG

    trends = product_trends(reviews, [ALL_TAG]).where(
        (F.col("n_reviews") >= min_reviews) & (F.col("first_time") < F.col("last_time"))
    ).select("product_id", "first_score", "slope")
    joined = sized_join(trends, product_paths(product_table), "product_id")
    return joined.groupBy("category_path", "first_score").agg(
        _count().alias("products"), F.avg("slope").alias("avg_slope")
    )
