"""Per-product operators over the typed reviews.

One product can hold a large share of all reviews, so nothing here sorts or
collects a product's reviews in one task. Aggregates use partial (map-side)
aggregation. Order-dependent results (timeline position, running mean, gaps)
first collapse reviews to one row per distinct (product, time, score) or
(product, time) key; only those key rows are ordered per product, and the
results are joined back on the full key, which spreads a hot product over
many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _count() -> Column:
    return F.count(F.lit(1))


def timed(reviews: DataFrame) -> DataFrame:
    """Reviews with both a score and a review time."""
    return reviews.where(F.col("score").isNotNull() & F.col("review_time").isNotNull())


def first_review(time: str = "review_time", score: str = "score") -> Column:
    """Aggregate: struct(t, s) of the earliest review, the lowest score winning ties."""
    return F.min(F.struct(F.col(time).alias("t"), F.col(score).alias("s")))


def product_score_stats(reviews: DataFrame) -> DataFrame:
    """Per product: all reviews, scored reviews and mean score."""
    return reviews.groupBy("product_id").agg(
        _count().alias("review_count"),
        F.count("score").alias("scored_count"),
        F.avg("score").alias("avg_score"),
    )


def product_first_score(reviews: DataFrame) -> DataFrame:
    """Per product: time and lowest score of its earliest timed review, and its timed reviews."""
    first = first_review()
    return (
        timed(reviews)
        .groupBy("product_id")
        .agg(first.alias("f"), _count().alias("n_reviews"))
        .select(
            "product_id",
            F.col("f.t").alias("first_time"),
            F.col("f.s").alias("first_score"),
            "n_reviews",
        )
    )


def product_score_slope(reviews: DataFrame) -> DataFrame:
    """Per product with two or more distinct times: OLS slope of score on time (points per second)."""
    return (
        timed(reviews)
        .groupBy("product_id")
        .agg(
            _count().alias("n_points"),
            F.regr_slope("score", "review_time").alias("slope"),
            F.min("review_time").alias("_t0"),
            F.max("review_time").alias("_t1"),
        )
        .where(F.col("_t0") < F.col("_t1"))
        .select("product_id", "n_points", "slope")
    )


def product_price(reviews: DataFrame) -> DataFrame:
    """Per product with a valid price: lowest price, distinct prices and priced reviews."""
    return (
        reviews.where(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("price").alias("price"),
            F.count_distinct("price").alias("n_prices"),
            _count().alias("priced_reviews"),
        )
    )


def _key_counts(reviews: DataFrame) -> DataFrame:
    """One row per distinct (product, time, score) among timed reviews, with its review count."""
    return (
        timed(reviews)
        .groupBy("product_id", "review_time", "score")
        .agg(_count().alias("_n"), F.sum("score").alias("_sum"))
    )


def _in_time_order() -> Window:
    return Window.partitionBy("product_id").orderBy("review_time", "score")


def product_timeline(reviews: DataFrame) -> DataFrame:
    """Position of each timed review in its product's (time, score) order.

    ``timeline_pos`` is 1 + the number of the product's reviews strictly
    earlier; reviews equal in both share a position. ``n_reviews`` is the
    product's number of timed reviews.
    """
    keys = _key_counts(reviews)
    before = F.sum("_n").over(_in_time_order().rowsBetween(Window.unboundedPreceding, -1))
    keys = keys.select(
        "product_id",
        "review_time",
        "score",
        (F.coalesce(before, F.lit(0)) + F.lit(1)).cast("bigint").alias("timeline_pos"),
        F.sum("_n").over(Window.partitionBy("product_id")).cast("bigint").alias("n_reviews"),
    )
    rows = timed(reviews).select("source_file", "line_no", "product_id", "review_time", "score")
    return rows.join(keys, ["product_id", "review_time", "score"]).select(
        "source_file", "line_no", "product_id", "review_time", "score", "timeline_pos", "n_reviews"
    )


def running_product_score(reviews: DataFrame) -> DataFrame:
    """For each timed review, the product's mean score over reviews up to and including it.

    Reviews equal in (time, score) are all included and get equal values.
    """
    keys = _key_counts(reviews)
    upto = _in_time_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = keys.select(
        "product_id",
        "review_time",
        "score",
        F.sum("_n").over(upto).cast("bigint").alias("reviews_so_far"),
        (F.sum("_sum").over(upto) / F.sum("_n").over(upto)).alias("running_avg"),
    )
    rows = timed(reviews).select("source_file", "line_no", "product_id", "review_time", "score")
    return rows.join(keys, ["product_id", "review_time", "score"]).select(
        "source_file", "line_no", "product_id", "reviews_so_far", "running_avg"
    )


def product_review_gaps(reviews: DataFrame) -> DataFrame:
    """Per product with two or more distinct review times: gap count, median and largest gap in days.

    Gaps are differences between neighbouring distinct times; the median of an
    even count is the mean of the two middle gaps.
    """
    times = reviews.where(F.col("review_time").isNotNull()).select("product_id", "review_time").distinct()
    previous = F.lag("review_time").over(Window.partitionBy("product_id").orderBy("review_time"))
    gaps = times.select("product_id", (F.col("review_time") - previous).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    return gaps.groupBy("product_id").agg(
        _count().alias("gaps"),
        (F.median("gap") / F.lit(86400.0)).alias("median_gap_days"),
        (F.max("gap") / F.lit(86400.0)).alias("max_gap_days"),
    )


def product_profile(reviews: DataFrame) -> DataFrame:
    """One summary row per product: volume, scores, first review, span, price, reviewers, trend.

    ``first_score`` and ``slope`` use only reviews with both a score and a
    time; the slope is NULL when those share one time.
    """
    both = F.col("score").isNotNull() & F.col("review_time").isNotNull()
    timed_time = F.when(both, F.col("review_time"))
    agg = reviews.groupBy("product_id").agg(
        _count().alias("review_count"),
        F.avg("score").alias("avg_score"),
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
        F.min(F.when(both, F.struct(F.col("review_time").alias("t"), F.col("score").alias("s")))).alias("_f"),
        F.min("price").alias("price"),
        F.count_distinct("user_id").alias("known_users"),
        F.regr_slope(F.when(both, F.col("score")), timed_time).alias("_slope"),
        F.min(timed_time).alias("_t0"),
        F.max(timed_time).alias("_t1"),
    )
    return agg.select(
        "product_id",
        "review_count",
        "avg_score",
        "first_time",
        "last_time",
        F.col("_f.s").alias("first_score"),
        "price",
        "known_users",
        F.when(F.col("_t0") < F.col("_t1"), F.col("_slope")).alias("slope"),
    )
