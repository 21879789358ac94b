"""Groups of users who keep reviewing the same products at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators.near_texts import linked_groups
from reviewlens.sources.workspace import stored


def less_crowded_products(visits: DataFrame, min_products: int) -> DataFrame:
    """The visits of each user without those to their ``min_products - 1`` most reviewed products.

    All users rank products alike. So two users who share ``min_products`` products still share one here, while
    the products that everybody reviews bring hardly anybody together.
    """
    pairs = visits.select("user_id", "product_id").distinct()
    crowds = pairs.groupBy("product_id").agg(F.count("*").alias("users"))
    ranked = stored(pairs.join(crowds, "product_id").select("user_id", "product_id", F.struct("users", "product_id").alias("crowd")))
    if min_products > 1:
        place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("crowd")))
        most = ranked.withColumn("place", place).where(F.col("place") < min_products)
        limits = most.groupBy("user_id").agg(F.min("crowd").alias("limit"))
        ranked = ranked.join(limits, "user_id").where(F.col("crowd") < F.col("limit"))
    return visits.join(ranked.select("user_id", "product_id"), ["user_id", "product_id"])


def meeting_pairs(visits: DataFrame, max_seconds: int) -> DataFrame:
    """(one, two): users, the smaller first, with visits to one product at most ``max_seconds`` apart.

    Time is cut into spans of that length. The later of two such visits lies in the span of the earlier or in the next.
    """
    span = F.floor(F.col("review_time") / F.lit(max_seconds))
    earlier = visits.select("product_id", span.alias("span"), F.col("user_id").alias("a"), F.col("review_time").alias("a_time"))
    later = visits.select("product_id", F.explode(F.array(span, span - 1)).alias("span"), F.col("user_id").alias("b"), F.col("review_time").alias("b_time"))
    near = F.col("b_time").between(F.col("a_time"), F.col("a_time") + max_seconds)
    met = earlier.join(later, ["product_id", "span"]).where(near & (F.col("a") != F.col("b")))
    return met.select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("two")).distinct()


def coordinated_links(visits: DataFrame, min_products: int, max_seconds: int) -> DataFrame:
    """(one, two): users who meet at ``min_products`` or more products. ``visits`` are distinct (user_id, product_id, review_time)."""
    candidates = meeting_pairs(less_crowded_products(visits, min_products), max_seconds)

    def of(user: str, time: str) -> DataFrame:
        return visits.select(F.col("user_id").alias(user), "product_id", F.col("review_time").alias(time))

    apart: Column = F.abs(F.col("one_time") - F.col("two_time"))
    met = candidates.join(of("one", "one_time"), "one").join(of("two", "two_time"), ["two", "product_id"]).where(apart <= max_seconds)
    shared = met.select("one", "two", "product_id").distinct().groupBy("one", "two").count()
    return shared.where(F.col("count") >= min_products).select("one", "two")


def coordinated_reviewers(reviews: DataFrame, min_products: int = 3, max_days: int = 7) -> DataFrame:
    """(user_id, group_id, group_size, linked_users) of every user who is linked to another.

    Two users meet at a product when they reviewed it at most ``max_days`` apart, and are linked when they meet at
    ``min_products`` or more. A group holds all users that links connect; its ID is its smallest user ID.
    Reviews without a known user or a valid time take no part.
    """
    known = reviews.where(F.col("user_id").isNotNull() & fx.valid_epoch(F.col("review_time")))
    visits = stored(known.select("user_id", "product_id", "review_time").distinct(), "visits")
    links = stored(coordinated_links(visits, min_products, max_days * fx.SECONDS_PER_DAY), "links")
    degrees = links.select(F.explode(F.array("one", "two")).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("linked_users"))
    groups = stored(linked_groups(links).select(F.col("node").alias("user_id"), F.col("root").alias("group_id")), "groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").join(degrees, "user_id").select("user_id", "group_id", "group_size", "linked_users")
