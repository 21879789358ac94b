"""Per-user operators over the typed reviews (anonymous reviews are left out)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx


def _count() -> Column:
    return F.count(F.lit(1))


def known_users(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("user_id").isNotNull())


def user_review_history(reviews: DataFrame) -> DataFrame:
    """Per known user: every review as (review_time, score, helpfulness), in that sort order.

    Entries sort ascending field by field with NULLs first; equal entries all stay.
    The list holds one entry per review of the user, so its size is the
    user's review count.
    """
    entry = F.struct(
        F.col("review_time").alias("review_time"),
        F.col("score").alias("score"),
        F.col("helpfulness").alias("helpfulness"),
    )
    return (
        known_users(reviews)
        .groupBy("user_id")
        .agg(_count().alias("review_count"), F.sort_array(F.collect_list(entry)).alias("history"))
    )


def user_profile(reviews: DataFrame) -> DataFrame:
    """One summary row per known user.

    Distinct categories come from a set bounded by the catalog size, so only
    the distinct product count needs a distinct aggregation.
    """
    pct = fx.helpfulness_pct(F.col("helpful_votes"), F.col("total_votes"))
    return (
        known_users(reviews)
        .groupBy("user_id")
        .agg(
            _count().alias("review_count"),
            F.avg("score").alias("avg_score"),
            F.min("review_time").alias("first_time"),
            F.max("review_time").alias("last_time"),
            F.count_distinct("product_id").alias("products"),
            F.size(F.collect_set("category")).cast("bigint").alias("categories"),
            F.avg(pct).alias("avg_helpfulness"),
        )
    )


def user_category_spread(reviews: DataFrame) -> DataFrame:
    """How many known users review in one, two or more file categories, and their reviews."""
    per_user = (
        known_users(reviews)
        .groupBy("user_id")
        .agg(
            F.size(F.collect_set("category")).cast("bigint").alias("n_categories"),
            _count().alias("reviews"),
        )
    )
    return per_user.groupBy("n_categories").agg(
        _count().alias("users"), F.sum("reviews").alias("reviews")
    )
