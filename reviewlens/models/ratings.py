"""User-product rating factorisation with Spark ML's alternating least squares.

A (user, product) pair's rating is the mean score of the user's reviews of
that product. A pair is held out when the review with its smallest
(source_file, line_no) has a line number divisible by 10.

Predictions are a bias baseline (global mean plus damped user and product
offsets, plain aggregations) plus an ALS model of the residuals. Users and
products get dense integer ids from a distributed numbering (per-partition
offsets), so no id dictionary passes through the driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.models.text import HOLD_OUT_EVERY

# Pseudo-count that pulls a user's or product's offset towards zero.
BIAS_DAMPING = 25.0


def dense_ids(keys: DataFrame, key: str, out: str) -> DataFrame:
    """(key, out): distinct keys numbered 0..n-1 without collecting them.

    Each partition numbers its rows locally; a small per-partition count table
    (one row per partition) gives every partition its starting offset.
    """
    distinct = (
        keys.select(key).distinct()
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_order", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = distinct.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy("_order")) - F.lit(1)
    return distinct.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + local).cast("int").alias(out)
    )


def rating_pairs(reviews: DataFrame) -> DataFrame:
    """(user_id, product_id, rating, held_out) for known users' scored reviews."""
    rows = reviews.where(F.col("user_id").isNotNull() & F.col("score").isNotNull())
    first = F.min(F.struct("source_file", "line_no"))
    pairs = rows.groupBy("user_id", "product_id").agg(
        F.avg("score").alias("rating"), first["line_no"].alias("_first_line")
    )
    return pairs.select(
        "user_id", "product_id", "rating", ((F.col("_first_line") % HOLD_OUT_EVERY) == 0).alias("held_out")
    )


def _biases(train: DataFrame, key: str, residual: str) -> DataFrame:
    return train.groupBy(key).agg(
        (F.sum(F.col(residual)) / (F.count(F.lit(1)) + F.lit(BIAS_DAMPING))).alias(f"{key}_bias")
    )


def factorize_ratings(
    reviews: DataFrame, factors_path: str | None = None, rank: int = 8, reg_param: float = 1.0, max_iter: int = 10
) -> DataFrame:
    """(user_id, product_id, predicted) for every held-out pair; factors saved when a path is given."""
    pairs = rating_pairs(reviews).checkpoint()
    users = dense_ids(pairs, "user_id", "user")
    products = dense_ids(pairs, "product_id", "item")
    train = pairs.where(~F.col("held_out"))
    mean = train.agg(F.avg("rating")).collect()[0][0]
    if mean is None:
        return pairs.where(F.col("held_out")).select("user_id", "product_id", F.lit(3.0).alias("predicted"))

    centred = train.withColumn("_r", F.col("rating") - F.lit(mean))
    user_bias = _biases(centred, "user_id", "_r")
    product_bias = _biases(
        centred.join(user_bias, "user_id").withColumn("_r2", F.col("_r") - F.col("user_id_bias")),
        "product_id",
        "_r2",
    )

    def baseline(df: DataFrame) -> DataFrame:
        return (
            df.join(user_bias, "user_id", "left")
            .join(product_bias, "product_id", "left")
            .withColumn(
                "_base",
                F.lit(mean) + F.coalesce("user_id_bias", F.lit(0.0)) + F.coalesce("product_id_bias", F.lit(0.0)),
            )
        )

    residuals = (
        baseline(train)
        .join(users, "user_id")
        .join(products, "product_id")
        .select("user", "item", (F.col("rating") - F.col("_base")).alias("residual"))
    )
    als = ALS(
        userCol="user", itemCol="item", ratingCol="residual", rank=rank, regParam=reg_param,
        maxIter=max_iter, coldStartStrategy="nan", seed=11, nonnegative=False,
    )
    model = als.fit(residuals)
    if factors_path:
        root = factors_path.rstrip("/")
        model.userFactors.join(users.withColumnRenamed("user", "id"), "id").write.parquet(
            f"{root}/user_factors"
        )
        model.itemFactors.join(products.withColumnRenamed("item", "id"), "id").write.parquet(
            f"{root}/product_factors"
        )
    test = baseline(pairs.where(F.col("held_out"))).join(users, "user_id").join(products, "product_id")
    scored = model.transform(test)
    raw = F.col("_base") + F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    return scored.select(
        "user_id", "product_id", F.least(F.greatest(raw, F.lit(1.0)), F.lit(5.0)).alias("predicted")
    )
