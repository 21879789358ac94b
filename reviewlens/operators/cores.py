"""The dense core of the review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.graph import review_edges
from reviewlens.sources.workspace import stored


def core_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The largest part of the distinct (user_id, product_id) ``pairs`` in which every user and product has ``k`` partners.

    Each round drops the users with fewer partners, then the products, and is stored. When a round
    drops nothing, what is left is the core, which can be empty.
    """
    left = stored(pairs)
    size, before = left.count(), None
    while size and size != before:
        for side in ("user_id", "product_id"):
            strong = left.groupBy(side).agg(F.count("*").alias("partners")).where(F.col("partners") >= k)
            left = left.join(strong, side, "left_semi")
        left = stored(left.select("user_id", "product_id"))
        before, size = size, left.count()
    return left


def dense_review_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Every review whose user and product are a pair of the core; repeated reviews count as one pair."""
    known = reviews.where("user_id is not null").select("source_file", "line_no", "user_id", "product_id", "score")
    return known.join(core_pairs(review_edges(reviews), k), ["user_id", "product_id"], "left_semi").select(
        "source_file", "line_no", "user_id", "product_id", "score"
    )
