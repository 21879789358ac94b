"""Products to recommend to each user, from what users who liked the same products also liked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.graph import product_co_review_pairs
from reviewlens.sources.workspace import stored, use_checkpoints

LIKED_SCORE = 4.0
# Strengths are compared at this many decimals, so that the order of a sum never decides a rank.
COMPARED_DECIMALS = 12


def strongest(rows: DataFrame, key: str, strength: str, product: str, n: int) -> DataFrame:
    """The ``n`` rows of each ``key`` with the highest ``strength``, numbered in ``rank_no``; the smaller product wins ties."""
    order = Window.partitionBy(key).orderBy(F.desc(F.round(strength, COMPARED_DECIMALS)), product)
    return rows.withColumn("rank_no", F.row_number().over(order).cast("long")).where(F.col("rank_no") <= n)


def product_neighbours(likes: DataFrame, k: int) -> DataFrame:
    """(product_id, neighbour, similarity): the ``k`` products most similar to each one, by cosine of the users who like them.

    ``likes`` are distinct (user_id, product_id). Products that fewer than two users like together aren't similar.
    """
    fans = likes.groupBy("product_id").agg(F.count("*").alias("fans"))
    pairs = product_co_review_pairs(likes, min_shared=2)
    for side in ("product_a", "product_b"):
        pairs = pairs.join(fans.select(F.col("product_id").alias(side), F.col("fans").alias(f"{side}_fans")), side)
    similarity = F.col("shared_users") / F.sqrt(F.col("product_a_fans").cast("double") * F.col("product_b_fans"))
    pairs = stored(pairs.select("product_a", "product_b", similarity.alias("similarity")), "similar")
    both = pairs.toDF("product_id", "neighbour", "similarity").unionAll(pairs.select("product_b", "product_a", "similarity"))
    return strongest(both, "product_id", "similarity", "neighbour", k).drop("rank_no")


def recommend_products(reviews: DataFrame, k: int = 20, n: int = 10) -> DataFrame:
    """(user_id, rank_no, product_id, strength): up to ``n`` products for each known user that they never reviewed.

    A user likes a product if their mean score for it is at least 4. Each liked product speaks for its ``k`` nearest
    neighbours, and a product's strength is the sum of these similarities. Users without any such product have no row.
    """
    use_checkpoints(reviews.sparkSession)
    known = reviews.where(F.col("user_id").isNotNull())
    reviewed = stored(known.groupBy("user_id", "product_id").agg(F.avg("score").alias("mean_score")), "reviewed")
    likes = reviewed.where(F.col("mean_score") >= LIKED_SCORE).select("user_id", "product_id")
    offers = likes.join(product_neighbours(likes, k), "product_id").groupBy("user_id", F.col("neighbour").alias("product_id"))
    new = offers.agg(F.sum("similarity").alias("strength")).join(reviewed, ["user_id", "product_id"], "left_anti")
    return strongest(new, "user_id", "strength", "product_id", n).select("user_id", "rank_no", "product_id", "strength")
