"""Rankings, timelines, profiles, correlations and product signals on a few made-up reviews, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reviewlens.operators import product_signals, products, quality, users
from reviewlens.plans import reports

DAY = 86400
SCHEMA = """source_file string, line_no long, category string, product_id string, user_id string, price decimal(12,2), score double,
    review_time long, helpful_votes long, total_votes long, text string, file_modified timestamp"""


def reviews_of(spark, *rows):
    """Reviews from dicts; what a row leaves out is null."""
    names = [field.split()[0] for field in SCHEMA.replace("\n", " ").split(", ")]
    full = [{"source_file": "f", "line_no": i, "category": "BOOK", **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in full], SCHEMA)


def near(value):
    return round(value, 9) if isinstance(value, float) else value


def found(df, *columns):
    return {tuple(map(near, row)) for row in (df.select(*columns) if columns else df).collect()}


def test_helpful_reviewers_share_ranks(spark):
    votes = [("a", 6, 6), ("a", 2, 4), ("b", 8, 12), ("c", 9, 9), ("d", 1, 10), ("e", 0, 10), (None, 50, 50), ("f", 5, 0), ("g", None, 20)]
    rows = [{"user_id": u, "helpful_votes": h, "total_votes": t} for u, h, t in votes] + [{"user_id": "b", "helpful_votes": 12, "total_votes": 10, "category": "MUSI"}]
    ranked = found(reports.reviewer_helpfulness_rank(reviews_of(spark, *rows)))
    assert ranked == {("ALL", "b", 20, 22, 1), ("ALL", "a", 8, 10, 2), ("ALL", "d", 1, 10, 3), ("ALL", "e", 0, 10, 4), ("MUSI", "b", 12, 10, 1)}
    ranked = found(reports.reviewer_helpfulness_rank(reviews_of(spark, *rows[:6]), min_votes=9))
    assert ranked == {("ALL", "c", 9, 9, 1), ("ALL", "a", 8, 10, 2), ("ALL", "b", 8, 12, 2), ("ALL", "d", 1, 10, 4), ("ALL", "e", 0, 10, 5)}


def test_top_lists_keep_ties_at_the_border(spark):
    rows = [{"product_id": p} for p in "aaabbccd"]
    assert found(reports.top_by_count(reviews_of(spark, *rows), "product_id", k=2), "tag", "product_id", "review_count", "rank_no") == {
        ("ALL", "a", 3, 1), ("ALL", "b", 2, 2), ("ALL", "c", 2, 2)
    }


def test_timeline_and_running_mean_with_equal_reviews(spark):
    times = [(20, 5.0), (10, 4.0), (10, 2.0), (10, 4.0), (None, 1.0), (30, None)]
    table = reviews_of(spark, *[{"product_id": "p", "review_time": t, "score": s} for t, s in times])
    assert found(products.product_timeline(table), "line_no", "timeline_pos", "n_reviews") == {(2, 1, 4), (1, 2, 4), (3, 2, 4), (0, 4, 4)}
    assert found(products.running_product_score(table), "line_no", "reviews_so_far", "running_avg") == {(2, 1, 2.0), (1, 3, near(10 / 3)), (3, 3, near(10 / 3)), (0, 4, 3.75)}


def test_late_lines_look_at_strictly_earlier_shards_of_their_category(spark):
    new, old = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1)
    rows = [
        {"source_file": "a", "file_modified": old, "review_time": 5 * DAY}, {"source_file": "b", "file_modified": old, "review_time": DAY},
        {"source_file": "c", "file_modified": new, "review_time": 3 * DAY}, {"source_file": "c", "file_modified": new, "review_time": 5 * DAY},
        {"source_file": "d", "file_modified": new, "review_time": DAY, "category": "MUSI"}, {"source_file": "c", "file_modified": new, "review_time": -1},
    ]
    assert found(quality.late_review_lines(reviews_of(spark, *rows)), "line_no", "behind_days") == {(2, 2.0)}


def test_profiles(spark):
    rows = [
        {"product_id": "p", "user_id": "u", "price": Decimal("3.00"), "score": 2.0, "review_time": 0, "helpful_votes": 1, "total_votes": 2},
        {"product_id": "p", "user_id": "u", "price": Decimal("2.50"), "score": 4.0, "review_time": 10, "helpful_votes": 0, "total_votes": 0, "category": "MUSI"},
        {"product_id": "p", "score": None, "review_time": 20},
    ]
    table = reviews_of(spark, *rows)
    assert found(products.product_profile(table)) == {("p", 3, 3.0, 0, 20, 2.0, Decimal("2.50"), 1, near(0.2))}
    assert found(users.user_profile(table)) == {("u", 2, 3.0, 0, 10, 1, 2, 50.0)}


def test_correlations(spark):
    rows = [
        {"product_id": "p", "price": Decimal(1), "score": 1.0, "text": "one", "helpful_votes": 4, "total_votes": 4},
        {"product_id": "q", "price": Decimal(2), "score": 2.0, "text": "one two three", "helpful_votes": 2, "total_votes": 4},
        {"product_id": "r", "price": Decimal(3), "score": 3.0, "text": "one two", "helpful_votes": 0, "total_votes": 4},
        {"product_id": "s", "score": 5.0},
    ]
    table = reviews_of(spark, *rows)
    for report, r in ((reports.price_score_correlation, 1.0), (reports.length_score_correlation, 0.5), (reports.helpfulness_score_correlation, -1.0)):
        assert found(report(table)) == {("ALL", 3, near(r))}
        assert found(report(table.limit(1))) == {("ALL", 1, None)}


def test_score_shift_takes_the_earliest_of_equal_splits(spark):
    scores = [5.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    rows = [{"product_id": "fell", "score": s, "review_time": i // 2} for i, s in enumerate([5.0, *scores[:5], *scores[5:9]])]
    rows += [{"product_id": "even", "score": s, "review_time": i} for i, s in enumerate([1.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 1.0])]
    rows += [{"product_id": "equal", "score": 3.0, "review_time": i} for i in range(12)] + [{"product_id": "few", "score": float(i), "review_time": i} for i in range(9)]
    rows += [{"product_id": "once", "score": float(i % 5), "review_time": 7} for i in range(12)]
    result = found(product_signals.product_score_shifts(reviews_of(spark, *rows)))
    # One of ten reviews apart from the others: 0.9 * 3.5556^2 of a squared deviation of 25.6.
    assert result == {("fell", 3, 6, 5.0, 4, 1.0, near(1.0)), ("even", 1, 1, 1.0, 9, near(41 / 9), near(0.9 * (32 / 9) ** 2 / 25.6))}


def test_key_words_of_a_product(spark):
    rows = [{"product_id": "p", "text": "Loud loud and clear", "score": 4.0}, {"product_id": "p", "text": "loud and", "score": None}, {"product_id": "q", "text": "and quiet"}, {"product_id": "q", "text": None}]
    result = found(product_signals.product_key_words(reviews_of(spark, *rows), n=2, min_reviews=2))
    assert result == {("p", 1, "loud", near(1 / 3), 2, 4.0), ("p", 2, "clear", near(1 / 6), 1, 4.0)}


def test_key_words_are_counted_in_small_parts(spark):
    # Made-up reviews: one product has most of them, and each has a word of its own.
    words = ["".join(chr(97 + int(digit)) for digit in str(i)) for i in range(1000, 1400)]
    rows = [{"product_id": "large" if i % 4 else f"small {i % 20}", "line_no": i, "text": f"same {word}{' loud' * (i % 4 > 0)}", "score": float(i % 5)} for i, word in enumerate(words)]
    table = reviews_of(spark, *rows)
    texts = table.where("text is not null")
    sizes = texts.groupBy("product_id").agg(F.count("*").alias("of_product"))
    counts = product_signals.words_by_product(texts, sizes, len(rows), part=40)
    assert max(row["count"] for row in counts.groupBy(F.spark_partition_id()).count().collect()) < 250
    assert counts.where("word = 'same'").agg(F.sum("reviews")).first()[0] == len(rows)
    expected = found(product_signals.product_key_words(table, n=3))
    assert len(expected) == 6 * 3 and ("large", 1, "loud", 0.25, 300, 2.0) in expected
    assert found(product_signals.product_key_words(table, n=3, part=40)) == expected
