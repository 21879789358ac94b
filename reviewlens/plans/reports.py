"""The standard review reports, as functions of the typed review table.

Each report takes the typed reviews and the report tags (by default the
music category and the whole corpus) and returns a DataFrame with one
``tag`` column in front. All of them are single aggregations over the tagged
rows, so each tag costs no extra scan and partial aggregation absorbs hot
keys (the dominant score, the most reviewed product, the busiest user).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators.tags import with_percent, with_tags
from reviewlens.sources.catalog import MUSIC_AND_ALL

# A product needs this many timed, scored reviews before its trend is reported.
MIN_TREND_REVIEWS = 10


def _count() -> Column:
    return F.count(F.lit(1))


def _pct(reviews: DataFrame) -> Column:
    return fx.helpfulness_pct(F.col("helpful_votes"), F.col("total_votes"))


def _words(reviews: DataFrame) -> Column:
    """Word count of a review: a stored ``word_count`` column if present, else counted from text.

    NULL when the text is NULL, so filtering on it drops reviews without text.
    """
    if "word_count" in reviews.columns:
        return F.col("word_count")
    return F.when(F.col("text").isNotNull(), fx.word_count(F.col("text")))


def score_frequency(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Reviews per score (NULL score included) and their percentage of the tag's reviews."""
    counts = (
        with_tags(reviews.select("category", "score"), tags)
        .groupBy("tag", "score")
        .agg(_count().alias("frequency"))
    )
    return with_percent(counts, "frequency", ["tag"]).select("tag", "score", "frequency", "percent")


def product_review_frequency(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """For each review count a product can have, how many products have exactly that many."""
    per_product = (
        with_tags(reviews.select("category", "product_id"), tags)
        .groupBy("tag", "product_id")
        .agg(_count().alias("review_count"))
    )
    return per_product.groupBy("tag", "review_count").agg(_count().alias("frequency"))


def length_by_score(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Mean word count per score over reviews with text (NULL score included)."""
    rows = reviews.select("category", "score", _words(reviews).alias("_wc")).where(
        F.col("_wc").isNotNull()
    )
    return with_tags(rows, tags).groupBy("tag", "score").agg(F.avg("_wc").alias("avg_words"))


def length_by_helpfulness(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Mean word count per exact helpfulness percentage, over voted reviews at or below 100%."""
    rows = reviews.select(
        "category", _pct(reviews).alias("helpfulness_pct"), _words(reviews).alias("_wc")
    ).where(F.col("_wc").isNotNull() & (F.col("helpfulness_pct") <= 100.0))
    return (
        with_tags(rows, tags)
        .groupBy("tag", "helpfulness_pct")
        .agg(F.avg("_wc").alias("avg_words"))
    )


def _timed(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("score").isNotNull() & F.col("review_time").isNotNull())


def product_trends(
    reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL, time_order: str = "numeric"
) -> DataFrame:
    """Per tag and product: timed-review count, first score, OLS slope and later-review mean.

    The first review is the earliest, the lowest score winning ties; with
    ``time_order="text"`` times compare as decimal text, character by
    character (``1000080000`` before ``999993600``). Everything is one aggregate: the first review is the minimum
    of a (time, score) struct, and the slope is ``regr_slope``.
    """
    if time_order not in ("numeric", "text"):
        raise ValueError("time_order must be 'numeric' or 'text'")
    order_key = F.col("review_time") if time_order == "numeric" else F.col("review_time").cast("string")
    rows = _timed(reviews).select("category", "product_id", "review_time", "score")
    first = F.min(F.struct(order_key.alias("t"), F.col("score").alias("s")))
    return (
        with_tags(rows, tags)
        .groupBy("tag", "product_id")
        .agg(
            _count().alias("n_reviews"),
            first["s"].alias("first_score"),
            F.regr_slope("score", "review_time").alias("slope"),
            F.min("review_time").alias("first_time"),
            F.max("review_time").alias("last_time"),
            F.sum("score").alias("score_sum"),
        )
    )


def trend_by_first_score(
    reviews: DataFrame,
    tags: Sequence[str] = MUSIC_AND_ALL,
    time_order: str = "numeric",
    min_reviews: int = MIN_TREND_REVIEWS,
    degenerate: str = "exclude",
) -> DataFrame:
    """Mean least-squares slope (score points per second) per tag and first score.

    Products need ``min_reviews`` timed, scored reviews. Products whose reviews
    all share one time have no least-squares slope: by default they are left
    out; ``degenerate="min_norm"`` gives them the minimum-norm fit on
    unit-scaled columns instead, mean(score) / (2 * time), which is what a
    polynomial fit library returns there. Each product weighs the same.
    """
    if degenerate not in ("exclude", "min_norm"):
        raise ValueError("degenerate must be 'exclude' or 'min_norm'")
    products = product_trends(reviews, tags, time_order).where(F.col("n_reviews") >= min_reviews)
    spread = F.col("first_time") < F.col("last_time")
    if degenerate == "exclude":
        products = products.where(spread)
    else:
        flat = (F.col("score_sum") / F.col("n_reviews")) / (F.lit(2.0) * F.col("first_time"))
        products = products.withColumn("slope", F.when(spread, F.col("slope")).otherwise(flat))
    return products.groupBy("tag", "first_score").agg(F.avg("slope").alias("avg_slope"))


def later_scores_by_first_score(
    reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL, min_reviews: int = MIN_TREND_REVIEWS
) -> DataFrame:
    """Mean score of a product's later reviews, grouped by its first score.

    The later mean removes exactly one first review from the product's sum,
    so no per-product sort is needed.
    """
    products = product_trends(reviews, tags).where(F.col("n_reviews") >= min_reviews)
    later = (F.col("score_sum") - F.col("first_score")) / (F.col("n_reviews") - F.lit(1))
    return (
        products.withColumn("later_mean", later)
        .groupBy("tag", "first_score")
        .agg(_count().alias("products"), F.avg("later_mean").alias("avg_later_score"))
    )


def reviews_per_user(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Reviews per known user and their percentage of the tag's known-user reviews."""
    per_user = (
        with_tags(reviews.where(F.col("user_id").isNotNull()).select("category", "user_id"), tags)
        .groupBy("tag", "user_id")
        .agg(_count().alias("review_count"))
    )
    return with_percent(per_user, "review_count", ["tag"]).select(
        "tag", "user_id", "review_count", "percent"
    )


def review_count_by_price(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """One row per product: its lowest valid price and its number of validly priced reviews."""
    rows = reviews.where(F.col("price").isNotNull()).select("category", "product_id", "price")
    return (
        with_tags(rows, tags)
        .groupBy("tag", "product_id")
        .agg(F.min("price").alias("price"), _count().alias("review_count"))
    )


def mean_score_by_price(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """One row per product: lowest valid price and mean score over priced, scored reviews."""
    rows = reviews.where(F.col("price").isNotNull() & F.col("score").isNotNull()).select(
        "category", "product_id", "price", "score"
    )
    return (
        with_tags(rows, tags)
        .groupBy("tag", "product_id")
        .agg(F.min("price").alias("price"), F.avg("score").alias("avg_score"))
    )


def _voted(reviews: DataFrame, *keys: str) -> DataFrame:
    rows = reviews.select("category", *keys, _pct(reviews).alias("helpfulness_pct"))
    return rows.where(F.col("helpfulness_pct").isNotNull())


def helpfulness_by_product(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Mean helpfulness percentage of each product's voted reviews; values over 100 are kept."""
    return (
        with_tags(_voted(reviews, "product_id"), tags)
        .groupBy("tag", "product_id")
        .agg(F.avg("helpfulness_pct").alias("avg_helpfulness"))
    )


def helpfulness_by_score(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Mean helpfulness percentage of voted reviews per score (NULL score included)."""
    return (
        with_tags(_voted(reviews, "score"), tags)
        .groupBy("tag", "score")
        .agg(F.avg("helpfulness_pct").alias("avg_helpfulness"))
    )


def reviewer_helpfulness_rank(reviews: DataFrame, min_votes: int = 10, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """(tag, user_id, helpful_votes, total_votes, rank_no) of known users with at least ``min_votes`` votes.

    Users with equal helpful votes share a rank, and the next rank is skipped accordingly. Ranks come
    from counts per number of votes, so no task orders all users of a tag.
    """
    voted = reviews.where(F.col("user_id").isNotNull() & F.col("helpful_votes").isNotNull() & (F.col("total_votes") > 0))
    totals = (
        with_tags(voted.select("category", "user_id", "helpful_votes", "total_votes"), tags)
        .groupBy("tag", "user_id")
        .agg(F.sum("helpful_votes").alias("helpful_votes"), F.sum("total_votes").alias("total_votes"))
        .where(F.col("total_votes") >= min_votes)
    )
    above = Window.partitionBy("tag").orderBy(F.desc("helpful_votes")).rowsBetween(Window.unboundedPreceding, -1)
    levels = totals.groupBy("tag", "helpful_votes").agg(F.count(F.lit(1)).alias("_users"))
    ranks = levels.select("tag", "helpful_votes", (F.coalesce(F.sum("_users").over(above), F.lit(0)) + 1).alias("rank_no"))
    return totals.join(ranks, ["tag", "helpful_votes"]).select("tag", "user_id", "helpful_votes", "total_votes", "rank_no")


def pearson(x: str, y: str) -> Column:
    """Pearson correlation, NULL for fewer than two rows or a constant variable."""
    defined = (
        (F.count(F.lit(1)) >= 2)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    return F.when(defined, F.corr(x, y))


def price_score_correlation(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Correlation of product price and product mean score; each product weighs the same."""
    products = mean_score_by_price(reviews, tags).withColumn("price_d", F.col("price").cast("double"))
    return products.groupBy("tag").agg(
        _count().alias("products"), pearson("price_d", "avg_score").alias("r")
    )


def length_score_correlation(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Correlation of review word count and score over scored reviews with text."""
    rows = reviews.select(
        "category", "score", _words(reviews).cast("double").alias("word_count")
    ).where(F.col("score").isNotNull() & F.col("word_count").isNotNull())
    return with_tags(rows, tags).groupBy("tag").agg(
        _count().alias("n"), pearson("word_count", "score").alias("r")
    )


def helpfulness_score_correlation(
    reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL
) -> DataFrame:
    """Correlation of a voted review's helpfulness percentage and its score."""
    rows = _voted(reviews, "score").where(F.col("score").isNotNull())
    return with_tags(rows, tags).groupBy("tag").agg(
        _count().alias("n"), pearson("helpfulness_pct", "score").alias("r")
    )


def top_by_count(
    reviews: DataFrame, key: str, tags: Sequence[str] = MUSIC_AND_ALL, k: int = 20
) -> DataFrame:
    """Keys with rank ``k`` or better by review count per tag; ties at the boundary are kept.

    ``rank_no`` is 1 + the number of keys with strictly more reviews. The
    rank filter lets Spark cut each partition to its own top ``k`` before the
    per-tag window, so the window never sees a whole tag.
    """
    from pyspark.sql import Window

    counts = (
        with_tags(reviews.where(F.col(key).isNotNull()).select("category", key), tags)
        .groupBy("tag", key)
        .agg(_count().alias("review_count"))
    )
    window = Window.partitionBy("tag").orderBy(F.col("review_count").desc())
    return counts.withColumn("rank_no", F.rank().over(window).cast("bigint")).where(
        F.col("rank_no") <= k
    )
