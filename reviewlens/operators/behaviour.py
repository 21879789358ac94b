"""How reviewers behave: do they stay, follow earlier scores, and which words do they use for praise?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators.product_signals import words_used
from reviewlens.operators.tags import with_tags
from reviewlens.sources.catalog import MUSIC_AND_ALL


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per month in which users began to review: how many of them wrote in it and in each later month.

    (cohort_month, months_since, cohort_users, active_users, retained_pct); months are UTC. Months without
    an active user have no row. A user's set of months is bounded by the calendar, so it fits one row.
    """
    known = reviews.where(F.col("user_id").isNotNull() & fx.valid_epoch(F.col("review_time")))
    month = F.trunc(fx.epoch_day(F.col("review_time")), "month")
    users = known.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_month", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users") * 100).alias("retained_pct")
    )


def earlier_score_influence(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """Per tag: do reviews lean towards the scores that their product already had?

    (tag, reviews, observed, expected, influence). A review takes part if its product has strictly earlier ones.
    ``observed`` is the mean product of its own and the earlier reviews' distance from the product's mean
    score, ``expected`` what scores in random order would give, ``influence`` the difference.

    Reviews are first summed up per product and time, so a window holds a product's times, not its reviews.
    """
    scored = with_tags(reviews.where("score is not null and review_time is not null"), tags)
    times = scored.groupBy("tag", "product_id", "review_time").agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares")
    )
    product = Window.partitionBy("tag", "product_id")
    before = product.orderBy("review_time").rowsBetween(Window.unboundedPreceding, -1)
    known = times.select(
        "tag", "n", "total",
        F.sum("n").over(product).alias("all_n"),
        (F.sum("total").over(product) / F.sum("n").over(product)).alias("mean"),
        (F.sum("squares").over(product) / F.sum("n").over(product)).alias("mean_square"),
        (F.sum("total").over(before) / F.sum("n").over(before)).alias("earlier"),
    ).where("earlier is not null")
    together = (F.col("total") - F.col("n") * F.col("mean")) * (F.col("earlier") - F.col("mean"))
    by_chance = -(F.col("mean_square") - F.col("mean") * F.col("mean")) / (F.col("all_n") - 1) * F.col("n")
    sums = known.groupBy("tag").agg(F.sum("n").alias("reviews"), F.sum(together).alias("together"), F.sum(by_chance).alias("by_chance"))
    observed, expected = F.col("together") / F.col("reviews"), F.col("by_chance") / F.col("reviews")
    return sums.select("tag", "reviews", observed.alias("observed"), expected.alias("expected"), (observed - expected).alias("influence"))


def word_score_lexicon(reviews: DataFrame, tags: Sequence[str] = MUSIC_AND_ALL) -> DataFrame:
    """(tag, word, reviews, avg_score): for every word, how many scored reviews use it and their mean score.

    Words are runs of Unicode letters in lower case. A review's repeats of a word are dropped within its own row,
    and counts are summed per category before they are summed per tag.
    """
    used = reviews.where("score is not null and text is not null").select("category", "score", F.explode(words_used(F.col("text"))).alias("word"))
    counts = used.groupBy("category", "word").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    return with_tags(counts, tags).groupBy("tag", "word").agg(
        F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("avg_score")
    )
