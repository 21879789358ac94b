"""Product scores with the leniency or harshness of their reviewers taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.workspace import stored

MAX_ROUNDS = 1000


def adjusted_product_scores(reviews: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-11) -> DataFrame:
    """(product_id, reviews, avg_score, adjusted_score) over scored reviews by known users.

    Every review's score is taken as the overall mean plus an offset of its user and one of its product.
    The offsets minimise the squared errors plus ``shrinkage`` times the squared offsets;
    ``adjusted_score`` is the mean plus the product's offset.

    User offsets follow from product offsets, which leaves one linear system over the products. It is
    solved by conjugate gradients: a round sends one number per product along the (user, product) pairs to
    the users and back, and the table of products is stored. Rounds end when the remaining error has
    shrunk by the factor ``tolerance``.
    """
    known = reviews.where("user_id is not null and score is not null")
    mean = known.agg(F.avg("score")).first()[0]
    if mean is None:
        return known.groupBy("product_id").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_score"), F.avg("score").alias("adjusted_score"))
    pairs = stored(known.groupBy("user_id", "product_id").agg(F.count("*").alias("n"), F.sum("score").alias("total")))

    def from_users(amounts: DataFrame) -> DataFrame:
        """(product_id, pull): what users hand back to their products of the ``amount`` on each of their pairs."""
        users = amounts.groupBy("user_id").agg((F.sum("amount") / (F.sum("n") + shrinkage)).alias("share"))
        return pairs.join(users, "user_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("share")).alias("pull"))

    products = pairs.groupBy("product_id").agg(F.sum("n").alias("reviews"), F.sum("total").alias("total"))
    excess = F.col("total") - F.lit(mean) * F.col("n")
    state = stored(products.join(from_users(pairs.withColumn("amount", excess)), "product_id").select(
        "product_id", "reviews", "total", (F.col("reviews") + shrinkage).alias("weight"), F.lit(0.0).alias("offset"),
        (F.col("total") - F.lit(mean) * F.col("reviews") - F.col("pull")).alias("rest"),
    ).withColumn("direction", F.col("rest") / F.col("weight")))
    size = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    first = error = state.agg(size).first()[0]
    for _ in range(MAX_ROUNDS):
        if error <= tolerance**2 * first:
            break
        sent = pairs.join(state.select("product_id", "direction"), "product_id").withColumn("amount", F.col("n") * F.col("direction"))
        step = stored(state.join(from_users(sent), "product_id").withColumn("change", F.col("weight") * F.col("direction") - F.col("pull")))
        length = error / step.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        state = step.withColumn("offset", F.col("offset") + F.lit(length) * F.col("direction"))
        state = state.withColumn("rest", F.col("rest") - F.lit(length) * F.col("change")).drop("pull", "change")
        before, error = error, state.agg(size).first()[0]
        state = state.withColumn("direction", F.col("rest") / F.col("weight") + F.lit(error / before) * F.col("direction"))
    else:
        raise RuntimeError("adjusted product scores did not converge")
    return state.select(
        "product_id", "reviews", (F.col("total") / F.col("reviews")).alias("avg_score"), (F.lit(mean) + F.col("offset")).alias("adjusted_score")
    )
