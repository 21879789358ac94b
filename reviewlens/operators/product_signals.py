"""What stands out about a product: when its scores changed, and which words its reviews use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.sources.workspace import stored

# Reviews whose words one task counts by product.
PART_REVIEWS = 20_000


def product_score_shifts(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Per product the time at which its reviews part best into earlier and later ones by score.

    (product_id, shift_time, reviews_before, avg_before, reviews_after, avg_after, strength); ``strength`` is the
    share of the scores' squared deviation that the two means explain, the earliest time wins a tie. Products with one
    review time or equal scores throughout have no row. Windows hold a product's distinct times, not its reviews.
    """
    rows = reviews.where(F.col("score").isNotNull() & fx.valid_epoch(F.col("review_time")))
    times = rows.groupBy("product_id", "review_time").agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares"),
        F.min("score").alias("low"), F.max("score").alias("high"),
    )
    product = Window.partitionBy("product_id")
    before = product.orderBy("review_time").rowsBetween(Window.unboundedPreceding, -1)
    splits = times.select(
        "product_id", F.col("review_time").alias("shift_time"),
        F.sum("n").over(before).alias("reviews_before"), F.sum("total").over(before).alias("total_before"),
        F.sum("n").over(product).alias("n"), F.sum("total").over(product).alias("total"), F.sum("squares").over(product).alias("squares"),
        (F.min("low").over(product) < F.max("high").over(product)).alias("varied"),
    ).where((F.col("n") >= min_reviews) & F.col("varied") & F.col("reviews_before").isNotNull())
    splits = splits.withColumn("reviews_after", F.col("n") - F.col("reviews_before"))
    splits = splits.withColumn("avg_before", F.col("total_before") / F.col("reviews_before"))
    splits = splits.withColumn("avg_after", (F.col("total") - F.col("total_before")) / F.col("reviews_after"))
    gap = F.col("avg_before") - F.col("avg_after")
    explained = F.col("reviews_before") * F.col("reviews_after") / F.col("n") * gap * gap
    strength = F.least(explained / (F.col("squares") - F.col("total") * F.col("total") / F.col("n")), F.lit(1.0))
    result = ["shift_time", "reviews_before", "avg_before", "reviews_after", "avg_after", "strength"]
    best = F.max_by(F.struct(*result), F.struct(F.round("strength", 12), -F.col("shift_time")))
    return splits.withColumn("strength", strength).groupBy("product_id").agg(best.alias("best")).select("product_id", "best.*")


def words_used(text: Column) -> Column:
    """The different words of a text: runs of Unicode letters, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))


def words_by_product(texts: DataFrame, sizes: DataFrame, total: int, part: int) -> DataFrame:
    """(product_id, share, word, reviews, scored, total_score): how many of a product's reviews use a word, and their scores.

    ``sizes`` has the number of reviews of each product, ``total`` that of all. Counts take memory for each different
    word of each product, so the reviews are dealt by product over parts of about ``part`` reviews, however many there
    are. Those of a product that is large for a part are dealt further: it has a row for a word in each ``share``.
    """
    share = F.ceil(F.col("of_product") * 4 / part).alias("shares")
    large = F.broadcast(sizes.where(F.col("of_product") * 4 > part).select(F.col("product_id").alias("large_id"), share))
    rows = texts.join(large, F.col("product_id").eqNullSafe(F.col("large_id")), "left")
    rows = rows.withColumn("share", F.pmod(F.xxhash64("source_file", "line_no"), "shares"))
    dealt = rows.select("product_id", "share", "score", "text").repartition(parts_of(texts, total, part), "product_id", "share")
    used = dealt.select("product_id", "share", "score", F.explode(words_used(F.col("text"))).alias("word"))
    return used.groupBy("product_id", "share", "word").agg(
        F.count("*").alias("reviews"), F.count("score").alias("scored"), F.sum("score").alias("total_score")
    )


def parts_of(rows: DataFrame, total: int, part: int) -> int:
    """Parts of about ``part`` of ``total`` rows, or smaller ones if cores would stay idle."""
    return max(-(-total // part), rows.sparkSession.sparkContext.defaultParallelism)


def product_key_words(reviews: DataFrame, n: int = 10, min_reviews: int = 10, part: int = PART_REVIEWS) -> DataFrame:
    """(product_id, rank_no, word, excess, reviews, avg_score): the ``n`` words that set a product's reviews apart.

    ``excess`` is the share of the product's reviews that use the word less that of all reviews, and must be above 0.
    Equal values rank by word. ``avg_score`` is the mean score of the product's reviews with the word.
    A task counts the words of about ``part`` reviews.
    """
    texts = reviews.where("text is not null")
    sizes = stored(texts.groupBy("product_id").agg(F.count("*").alias("of_product")), "product-sizes")
    everything = sizes.agg(F.sum("of_product")).first()[0] or 0
    counts = stored(words_by_product(texts, sizes, everything, part), "product-words")
    overall = counts.groupBy("word").agg(F.sum("reviews").alias("of_word"))
    sums = [F.sum(name).alias(name) for name in ("reviews", "scored", "total_score")]
    dealt_further = counts.where("share is not null").groupBy("product_id", "word").agg(*sums)
    by_product = counts.where("share is null").drop("share").unionByName(dealt_further)
    excess = F.col("reviews") / F.col("of_product") - F.col("of_word") / F.lit(everything)
    ranked = (
        by_product.join(sizes.where(F.col("of_product") >= min_reviews), "product_id").join(overall, "word")
        .withColumn("excess", excess).where(F.round("excess", 12) > 0)
        .withColumn("avg_score", F.try_divide("total_score", "scored"))
        .repartition(parts_of(texts, everything, part), "product_id")
    )
    order = Window.partitionBy("product_id").orderBy(F.desc(F.round("excess", 12)), "word")
    return ranked.withColumn("rank_no", F.row_number().over(order).cast("long")).where(F.col("rank_no") <= n).select(
        "product_id", "rank_no", "word", "excess", "reviews", "avg_score"
    )
