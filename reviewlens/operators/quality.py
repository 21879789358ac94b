"""Data-quality jobs: field checks, duplicate loads, cross-listed lines, late lines.

Checks return every violation as rows instead of stopping at the first one.
All rules of a table are evaluated in one scan: each row builds the array of
rule names it fails and that array is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators.sizing import sized_join
from reviewlens.sources.reviews import line_counts

# Rule names reported by the review checks, in evaluation order.
REVIEW_RULES = ("width", "product_id", "helpfulness", "score")
# Rule names reported by the category block checks, in evaluation order.
BLOCK_RULES = ("present", "product_id", "not_id", "unique")


def _count() -> Column:
    return F.count(F.lit(1))


class ValidationError(RuntimeError):
    """Raised in strict mode when a check finds violations."""


def review_field_violations(records: DataFrame, fields_col: str = "fields") -> DataFrame:
    """(rule, source_file, line_no, product_id, detail) for every failed review rule.

    ``records`` holds ``source_file``, ``line_no`` and an array of raw field
    values. ``detail`` is the field count for ``width`` and the checked field
    (NULL when absent) for the other rules.
    """
    fields = F.col(fields_col)
    product = fx.field_at(fields, 0)
    helpfulness = fx.field_at(fields, 5)
    score = fx.field_at(fields, 6)
    checks = [
        ("width", F.size(fields) != 10, F.size(fields).cast("string")),
        ("product_id", ~fx.looks_like_id(product), product),
        ("helpfulness", ~F.coalesce(helpfulness.contains("/"), F.lit(False)), helpfulness),
        ("score", ~F.coalesce(score.contains("."), F.lit(False)), score),
    ]
    failed = F.array_compact(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.alias("detail")))
                for rule, cond, detail in checks
            ]
        )
    )
    return records.select(
        "source_file", "line_no", product.alias("product_id"), F.explode(failed).alias("v")
    ).select(F.col("v.rule").alias("rule"), "source_file", "line_no", "product_id", F.col("v.detail").alias("detail"))


def validate_review_lines(lines: DataFrame) -> DataFrame:
    """Check every distinct review line: field count, product ID, helpfulness and score form."""
    split = lines.select("source_file", "line_no", fx.split_tabs(F.col("line")).alias("fields"))
    return review_field_violations(split).dropDuplicates(["rule", "source_file", "line_no"])


def category_block_violations(blocks: DataFrame) -> DataFrame:
    """(rule, source_file, line_no, product_id) for every failed category block rule."""
    paths = F.col("categories")
    values = F.concat(F.array_compact(F.array(F.col("product_id"))), paths)
    checks = [
        ("present", F.size(paths) == 0),
        ("product_id", ~fx.looks_like_id(F.col("product_id"))),
        ("not_id", F.exists(paths, fx.looks_like_id)),
        ("unique", F.size(values) != F.size(F.array_distinct(values))),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    return blocks.select(
        F.explode(failed).alias("rule"), "source_file", "line_no", "product_id"
    )


def raise_if_any(violations: DataFrame, what: str) -> DataFrame:
    """Strict mode: raise ValidationError when ``violations`` has any row, else return it."""
    found = violations.limit(1).collect()
    if found:
        raise ValidationError(f"{what}: violations found, first: {found[0].asDict()}")
    return violations


def repeated_shard_loads(lines: DataFrame) -> DataFrame:
    """Shard files in which some line number occurs more than once, with the size of the excess."""
    return line_counts(lines).where(F.col("row_count") > F.col("distinct_lines")).select(
        "source_file",
        "row_count",
        "distinct_lines",
        (F.col("row_count") - F.col("distinct_lines")).alias("extra_copies"),
    )


def cross_listed_reviews(lines: DataFrame) -> DataFrame:
    """Review lines found, byte for byte, in two or more shard files.

    A first pass groups a 64-bit hash of each line with its file, so only
    small keys cross the network; only lines whose hash occurs in two files
    are then grouped by their full text, which settles hash collisions.
    """
    hashed = lines.select("source_file", "line", F.xxhash64("line").alias("_h"))
    candidates = (
        hashed.select("_h", "source_file")
        .distinct()
        .groupBy("_h")
        .agg(_count().alias("_files"))
        .where(F.col("_files") >= 2)
        .select("_h")
    )
    matched = sized_join(hashed, candidates, "_h", "left_semi")
    grouped = (
        matched.select("line", "source_file")
        .distinct()
        .groupBy("line")
        .agg(_count().alias("n_files"), F.sort_array(F.collect_list("source_file")).alias("files"))
        .where(F.col("n_files") >= 2)
    )
    return grouped.select(
        "line",
        F.substring_index(F.col("line"), "\t", 1).alias("product_id"),
        "n_files",
        "files",
    )


def late_review_lines(reviews: DataFrame) -> DataFrame:
    """Lines whose review time is older than a review already filed in an earlier shard.

    A line's horizon is the largest valid review time among shards of the
    same category with strictly earlier modification time. Shards are first
    reduced to one row each (time range per shard), the horizon is a running
    maximum over those few rows, and the per-shard horizon is joined back.
    """
    valid = reviews.where(fx.valid_epoch(F.col("review_time")))
    shards = valid.groupBy("category", "source_file", "file_modified").agg(
        F.max("review_time").alias("_shard_max")
    )
    earlier = (
        Window.partitionBy("category")
        .orderBy(F.unix_micros(F.col("file_modified")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    horizons = shards.select(
        "source_file", F.max("_shard_max").over(earlier).alias("horizon")
    ).where(F.col("horizon").isNotNull())
    joined = sized_join(valid, horizons, "source_file")
    return joined.where(F.col("review_time") < F.col("horizon")).select(
        "source_file",
        "line_no",
        "category",
        "review_time",
        ((F.col("horizon") - F.col("review_time")) / F.lit(86400.0)).alias("behind_days"),
    )


def field_quality_profile(reviews: DataFrame) -> DataFrame:
    """Per category, counts of sentinel, missing and malformed values in every review field."""

    def tally(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return reviews.groupBy("category").agg(
        _count().alias("reviews"),
        tally(F.col("n_fields") != 10).alias("bad_width"),
        tally(~fx.looks_like_id(F.col("product_id"))).alias("bad_product_id"),
        tally(F.col("price_text") == fx.UNKNOWN).alias("unknown_price"),
        tally(F.col("price_text") == fx.ZERO_PRICE).alias("zero_price"),
        tally(F.col("price").isNull()).alias("null_price"),
        tally(F.col("user_id").isNull()).alias("unknown_user"),
        tally(F.col("helpfulness") == "0/0").alias("no_votes"),
        tally(F.col("helpful_votes").isNull()).alias("bad_helpfulness"),
        tally(F.col("helpful_votes") > F.col("total_votes")).alias("over_100"),
        tally(F.col("score").isNull()).alias("null_score"),
        tally(F.col("review_time").isNull()).alias("null_time"),
        tally(F.col("text") == "").alias("empty_text"),
    )
