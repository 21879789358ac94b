"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns the job's result as a DataFrame (nothing is collected).

The review reports cover the music category (``MUSI``) and the whole corpus
(``ALL``) in one DataFrame, keyed by ``tag``.

Jobs that also write files take the place for them as ``output_dir``; without
one they take a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators import behaviour, calendar, listings, product_signals, products, quality, sketches, users
from reviewlens.plans import reports
from reviewlens.sources import corpus, linked, tables
from reviewlens.sources.catalog import ALL_TAG, MUSIC_TAG, in_category
from reviewlens.sources.category_dump import category_blocks, category_path_rollup as path_rollup
from reviewlens.sources.category_dump import product_categories, write_category_tsv
from reviewlens.sources.category_table import upsert_product_table
from reviewlens.sources.dumps import DUMP_REVIEW_COLUMNS, dump_reviews, review_records, write_review_tsv
from reviewlens.sources.reviews import TYPED_COLUMNS, read_review_shards, read_typed_reviews, select_fields, typed_reviews, write_typed_reviews
from reviewlens.sources.workspace import new_folder, stored


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed review table derived from the raw shard lines and the catalog."""
    return typed_reviews(
        tables.read_table(spark, tables_dir, tables.REVIEW_LINES),
        tables.read_table(spark, tables_dir, tables.CATALOG),
    )


def load_typed_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every distinct shard line, typed, into a table partitioned by file category; returns that table."""
    output_dir = output_dir or new_folder(spark, "typed-reviews")
    write_typed_reviews(load_reviews(spark, tables_dir), output_dir)
    return read_typed_reviews(spark, output_dir)


def load_shard_files(spark: SparkSession, shard_glob: str, tables_dir: str) -> DataFrame:
    """The typed reviews of raw shard files (gzipped or plain text) whose paths match a glob."""
    catalog = tables.read_table(spark, tables_dir, tables.CATALOG)
    return typed_reviews(stored(read_review_shards(spark, shard_glob), "shard-lines"), catalog).select(*TYPED_COLUMNS)


def score_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_frequency(load_reviews(spark, tables_dir))


def product_review_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_review_frequency(load_reviews(spark, tables_dir))


def length_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_by_score(load_reviews(spark, tables_dir))


def length_by_helpfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_by_helpfulness(load_reviews(spark, tables_dir))


def trend_by_first_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend_by_first_score(load_reviews(spark, tables_dir))


def trend_by_first_score_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend_by_first_score(load_reviews(spark, tables_dir), time_order="text")


def later_scores_by_first_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.later_scores_by_first_score(load_reviews(spark, tables_dir))


def reviews_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reviews_per_user(load_reviews(spark, tables_dir))


def review_count_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_count_by_price(load_reviews(spark, tables_dir))


def mean_score_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_score_by_price(load_reviews(spark, tables_dir))


def helpfulness_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.helpfulness_by_product(load_reviews(spark, tables_dir))


def helpfulness_by_score(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean helpfulness of voted reviews per score, also written as one labelled CSV folder per tag."""
    from reviewlens.plans.suite import HELPFULNESS_BY_SCORE, write_report

    report = stored(reports.helpfulness_by_score(load_reviews(spark, tables_dir)), "helpfulness-by-score")
    write_report(report, HELPFULNESS_BY_SCORE, output_dir or new_folder(spark, "reports"))
    return report


def price_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_score_correlation(load_reviews(spark, tables_dir))


def length_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_score_correlation(load_reviews(spark, tables_dir))


def helpfulness_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.helpfulness_score_correlation(load_reviews(spark, tables_dir))


def top_products_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_by_count(load_reviews(spark, tables_dir), "product_id")


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_by_count(load_reviews(spark, tables_dir), "user_id")


def reviewer_helpfulness_rank(spark: SparkSession, tables_dir: str, min_votes: int = 10) -> DataFrame:
    """Known users ranked by the helpful votes that their reviews received."""
    return reports.reviewer_helpfulness_rank(load_reviews(spark, tables_dir), min_votes)


# ---------------------------------------------------------------- products and users


def product_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_score_stats(load_reviews(spark, tables_dir))


def product_first_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_first_score(load_reviews(spark, tables_dir))


def product_score_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_score_slope(load_reviews(spark, tables_dir))


def product_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_price(load_reviews(spark, tables_dir))


def product_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_timeline(load_reviews(spark, tables_dir))


def running_product_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.running_product_score(load_reviews(spark, tables_dir))


def product_review_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_review_gaps(load_reviews(spark, tables_dir))


def product_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_profile(load_reviews(spark, tables_dir))


def product_score_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product's scores changed most, and its mean score before and after."""
    return product_signals.product_score_shifts(load_reviews(spark, tables_dir))


def product_key_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each product's reviews apart from all others."""
    return product_signals.product_key_words(load_reviews(spark, tables_dir))


def user_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_review_history(load_reviews(spark, tables_dir))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_profile(load_reviews(spark, tables_dir))


def user_category_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_category_spread(load_reviews(spark, tables_dir))


# ---------------------------------------------------------------- review rows


def review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: word count, helpfulness percentage and whether the product ID is well formed."""
    reviews = load_reviews(spark, tables_dir)
    return reviews.select(
        "source_file",
        "line_no",
        F.when(F.col("text").isNotNull(), fx.word_count(F.col("text"))).alias("word_count"),
        fx.helpfulness_pct(F.col("helpful_votes"), F.col("total_votes")).alias("helpfulness_pct"),
        fx.looks_like_id(F.col("product_id")).alias("id_valid"),
    )


def reviews_of_category(spark: SparkSession, tables_dir: str, tag: str = MUSIC_TAG) -> DataFrame:
    """The typed reviews of one category tag (``ALL``: every review); an unknown tag is an error."""
    catalog = tables.read_table(spark, tables_dir, tables.CATALOG)
    lines = tables.read_table(spark, tables_dir, tables.REVIEW_LINES).where(in_category(catalog, tag))
    reviews = typed_reviews(lines, catalog)
    if tag != ALL_TAG:
        reviews = reviews.where(F.col("category") == tag)
    return reviews.select(
        "source_file", "line_no", "category", "product_id", "user_id", "price",
        "score", "review_time", "helpfulness", "text",
    )


def select_review_fields(
    spark: SparkSession, tables_dir: str, positions: tuple[int, ...] = (0, 7, 6)
) -> DataFrame:
    """Raw fields at ``positions`` (default product, time, score) of every distinct line."""
    return select_fields(tables.read_table(spark, tables_dir, tables.REVIEW_LINES), positions)


# ---------------------------------------------------------------- corpus by category and period


def review_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.review_totals(
        load_reviews(spark, tables_dir), tables.read_table(spark, tables_dir, tables.CATALOG)
    )


def score_frequency_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.score_frequency_by_category(load_reviews(spark, tables_dir))


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_review_volume(load_reviews(spark, tables_dir))


def score_by_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.score_by_year_rollup(load_reviews(spark, tables_dir))


# ---------------------------------------------------------------- data quality


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.field_quality_profile(load_reviews(spark, tables_dir))


def validate_review_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    violations = quality.validate_review_lines(tables.read_table(spark, tables_dir, tables.REVIEW_LINES))
    return quality.raise_if_any(violations, "review lines") if strict else violations


def repeated_shard_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_shard_loads(tables.read_table(spark, tables_dir, tables.REVIEW_LINES))


def cross_listed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cross_listed_reviews(tables.read_table(spark, tables_dir, tables.REVIEW_LINES))


def late_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_review_lines(load_reviews(spark, tables_dir))


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_by_category(load_reviews(spark, tables_dir))


def approx_distinct_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_products_by_month(load_reviews(spark, tables_dir))


def approx_word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_word_count_quantiles(load_reviews(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = load_reviews(spark, tables_dir)
    return sketches.approx_price_quantiles(reviews, products.product_price(reviews))


def approx_top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_reviewers(load_reviews(spark, tables_dir))


# ---------------------------------------------------------------- raw dumps


def load_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records assembled from the raw key-value dumps."""
    return review_records(
        tables.read_table(spark, tables_dir, tables.DUMP_LINES),
        tables.read_table(spark, tables_dir, tables.CATALOG),
    )


def convert_review_dumps(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Assemble the dumps into records and write them as gzipped tab-separated text, one dataset per category."""
    records = stored(load_dump_records(spark, tables_dir), "dump-records")
    write_review_tsv(records, output_dir or new_folder(spark, "converted-dumps"))
    return records


def load_dump_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the dump records and append those that the typed review table ``output_dir`` does not hold yet."""
    reviews = stored(dump_reviews(load_dump_records(spark, tables_dir)), "dump-reviews")
    corpus.load_reviews(reviews, output_dir or new_folder(spark, "review-table"))
    return reviews.select(*DUMP_REVIEW_COLUMNS)


def refresh_review_corpus(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load shards and waiting dumps into the review table and renew the standard reports from it.

    ``output_dir`` holds the table (``reviews``) and a folder of reports for each run. Rows and records
    that the table knows are not loaded again, so the job can be repeated at any time.
    """
    from reviewlens.plans.suite import run_report_suite

    output_dir = (output_dir or new_folder(spark, "review-corpus")).rstrip("/")
    table = f"{output_dir}/reviews"
    shards = load_reviews(spark, tables_dir)
    records = stored(load_dump_records(spark, tables_dir), "dump-records")
    corpus.load_reviews(shards, table)
    corpus.load_dump_records(records, table)
    run_report_suite(spark, corpus.read_reviews(spark, table), new_folder(spark, "reports", within=output_dir))
    return corpus.load_summary(shards, records, table)


def validate_converted_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.review_field_violations(load_dump_records(spark, tables_dir))


def load_category_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category blocks assembled from the product category dump."""
    return category_blocks(tables.read_table(spark, tables_dir, tables.CATEGORY_LINES))


def convert_category_dump(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Assemble the category blocks and write each as one tab-separated line: product ID, then its paths."""
    blocks = stored(load_category_blocks(spark, tables_dir), "category-blocks")
    write_category_tsv(blocks, output_dir or new_folder(spark, "categories"))
    return blocks


def validate_category_blocks(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    violations = quality.category_block_violations(load_category_blocks(spark, tables_dir))
    return quality.raise_if_any(violations, "category blocks") if strict else violations


def load_product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed product with its distinct category paths, straight from the dump."""
    return product_categories(load_category_blocks(spark, tables_dir))


def product_category_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the dump's blocks into the product category table ``output_dir`` and return the table."""
    return upsert_product_table(spark, load_category_blocks(spark, tables_dir), output_dir or new_folder(spark, "product-categories"))


def category_path_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_rollup(load_product_categories(spark, tables_dir))


# ---------------------------------------------------------------- reviews joined to listings


def build_linked_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write linked tables of products, users, reviews and category paths; returns the product table."""
    listed = stored(load_product_categories(spark, tables_dir), "product-categories")
    return linked.build_linked_tables(load_reviews(spark, tables_dir), listed, output_dir or new_folder(spark, "linked-tables"))


def reviews_with_category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.reviews_with_category_paths(
        load_reviews(spark, tables_dir), load_product_categories(spark, tables_dir)
    )


def score_frequency_by_category_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.score_frequency_by_category_path(reviews_with_category_paths(spark, tables_dir))


def mean_score_by_category_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.mean_score_by_category_path(reviews_with_category_paths(spark, tables_dir))


def unlisted_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.unlisted_reviewed_products(
        load_reviews(spark, tables_dir), load_category_blocks(spark, tables_dir)
    )


def unreviewed_listed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.unreviewed_listed_products(
        load_reviews(spark, tables_dir), load_product_categories(spark, tables_dir)
    )


# ---------------------------------------------------------------- the standard report run


def report_suite(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the eight standard reports for music and the whole corpus under ``output_dir``."""
    from reviewlens.plans.suite import run_report_suite

    return run_report_suite(spark, load_reviews(spark, tables_dir), output_dir)


# ---------------------------------------------------------------- review graph


def co_review_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from reviewlens.operators import graph

    return graph.co_review_components(load_reviews(spark, tables_dir))


def product_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from reviewlens.operators import graph

    return graph.product_rank(load_reviews(spark, tables_dir))


def product_co_review_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from reviewlens.operators import graph

    return graph.product_co_review_pairs(load_reviews(spark, tables_dir))


def dense_review_core(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The reviews of the largest part of the graph in which every user and product keeps ``k`` partners."""
    from reviewlens.operators import cores

    return cores.dense_review_core(load_reviews(spark, tables_dir), k)


# ---------------------------------------------------------------- reviewers and texts


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.reviewer_retention(load_reviews(spark, tables_dir))


def earlier_score_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.earlier_score_influence(load_reviews(spark, tables_dir))


def word_score_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.word_score_lexicon(load_reviews(spark, tables_dir))


def adjusted_product_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's score with the leniency or harshness of its reviewers taken out."""
    from reviewlens.operators import adjustment

    return adjustment.adjusted_product_scores(load_reviews(spark, tables_dir))


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reviews with the same or nearly the same text."""
    from reviewlens.operators import near_texts

    return near_texts.near_duplicate_reviews(load_reviews(spark, tables_dir))


def coordinated_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of users who repeatedly review the same products within a week."""
    from reviewlens.operators import coordination

    return coordination.coordinated_reviewers(load_reviews(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every known user that fit those they liked."""
    from reviewlens.operators import recommendations

    return recommendations.recommend_products(load_reviews(spark, tables_dir))


# ---------------------------------------------------------------- models


def score_from_text_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    from reviewlens.models import text

    return text.score_from_text(load_reviews(spark, tables_dir), model_path)


def review_polarity_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    from reviewlens.models import text

    return text.review_polarity(load_reviews(spark, tables_dir), model_path)


def helpfulness_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    from reviewlens.models import text

    return text.helpfulness_model(load_reviews(spark, tables_dir), model_path)


def review_topic_clusters(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per topic: reviews assigned to it, their mean score and the topic's top terms."""
    from reviewlens.models import text

    return text.review_topics(load_reviews(spark, tables_dir), model_path=model_path)[1]


def rating_matrix_factorization(spark: SparkSession, tables_dir: str, factors_path: str | None = None) -> DataFrame:
    from reviewlens.models import ratings

    return ratings.factorize_ratings(load_reviews(spark, tables_dir), factors_path)


def category_path_trend_by_first_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score trend after the first review, per category path and first score."""
    return listings.category_path_trend_by_first_score(
        load_reviews(spark, tables_dir), load_product_categories(spark, tables_dir)
    )
