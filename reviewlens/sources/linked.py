"""Reviews, products, users and category paths as linked tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.products import product_price
from reviewlens.sources.category_dump import product_paths
from reviewlens.sources.reviews import read_typed_reviews, write_typed_reviews


def usual_value(reviews: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value): the non-null ``value`` that most reviews of each ``key`` carry; the first by code point wins a tie."""
    counts = reviews.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg((-F.count("*")).alias("order"))
    return counts.groupBy(key).agg(F.min(F.struct("order", value)).alias("best")).select(key, f"best.{value}")


def require_links(reviews: DataFrame, targets: DataFrame, key: str) -> None:
    """Raise unless every non-null ``key`` of ``reviews`` occurs exactly once in ``targets``."""
    once = targets.groupBy(key).agg(F.count("*").alias("rows")).where(F.col("rows") == 1)
    lost = reviews.where(F.col(key).isNotNull()).join(once, key, "left_anti").limit(1).collect()
    if lost:
        raise ValueError(f"{key} of a review is not exactly once in its table: {lost[0][key]!r}")


def build_linked_tables(reviews: DataFrame, product_table: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables ``reviews``, ``products``, ``users`` and ``paths`` under ``output_dir``; returns the products.

    Products are those of the reviews and those of ``product_table`` (product_id, categories). Each has its usual
    title, its price, its category paths and its number of reviews; users have their usual profile name. The
    links are checked on what was written.
    """
    spark, output_dir = reviews.sparkSession, output_dir.rstrip("/")
    write_typed_reviews(reviews, f"{output_dir}/reviews")
    reviews = read_typed_reviews(spark, f"{output_dir}/reviews")
    reviewed = reviews.groupBy("product_id").agg(F.count("*").alias("reviews"))
    products = (
        reviewed.join(product_table.select("product_id", "categories"), "product_id", "full_outer")
        .join(usual_value(reviews, "product_id", "title"), "product_id", "left")
        .join(product_price(reviews).select("product_id", "price"), "product_id", "left")
        .select("product_id", "title", "price", F.coalesce("categories", F.array()).alias("categories"), F.coalesce("reviews", F.lit(0)).alias("reviews"))
    )
    known = reviews.where("user_id is not null").select("user_id").distinct()
    users = known.join(usual_value(reviews, "user_id", "profile_name"), "user_id", "left")
    for name, table in {"products": products, "users": users, "paths": product_paths(product_table)}.items():
        table.write.parquet(f"{output_dir}/{name}")
    products = spark.read.schema(products.schema).parquet(f"{output_dir}/products")
    require_links(reviews, products, "product_id")
    require_links(reviews, spark.read.schema(users.schema).parquet(f"{output_dir}/users"), "user_id")
    return products
