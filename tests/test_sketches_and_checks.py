"""Approximate jobs stay within their error bounds; strict checks fail on violations."""

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators import quality
from reviewlens.operators.tags import with_every_tag, with_tags
from reviewlens.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, jobs.load_reviews(spark, tables_dir).cache()


def test_distinct_users_within_five_percent(spark, setup):
    tables_dir, reviews = setup
    exact = {
        r.tag: (r.n, r.users)
        for r in with_every_tag(reviews.where(F.col("user_id").isNotNull()))
        .groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")).collect()
    }
    got = jobs.approx_distinct_users_by_category(spark, tables_dir).collect()
    assert {r.tag for r in got} == set(exact)
    for r in got:
        n, users = exact[r.tag]
        assert r.reviews == n
        assert abs(r.approx_users - users) <= 0.05 * users


def test_distinct_products_by_month_within_five_percent(spark, setup):
    tables_dir, reviews = setup
    valid = reviews.where(fx.valid_epoch(F.col("review_time")))
    month = F.trunc(fx.epoch_day(F.col("review_time")), "month")
    exact = {
        (r.category, r.m): (r.n, r.p)
        for r in valid.groupBy("category", month.alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("p")).collect()
    }
    got = jobs.approx_distinct_products_by_month(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[(r.category, r.review_month)]
        assert r.reviews == n and abs(r.approx_products - p) <= 0.05 * p


def _rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_word_count_quantiles_within_rank_error(spark, setup):
    tables_dir, reviews = setup
    rows = with_tags(
        reviews.where(F.col("score").isNotNull() & F.col("text").isNotNull())
        .select("category", "score", fx.word_count(F.col("text")).alias("wc")),
        ["MUSI", "ALL"],
    ).groupBy("tag", "score").agg(F.collect_list("wc").alias("wcs")).collect()
    exact = {(r.tag, r.score): r.wcs for r in rows}
    got = jobs.approx_word_count_quantiles(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.tag, r.score)]
        assert r.n == len(values)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            assert _rank_ok(values, v, q)


def test_price_quantiles_within_rank_error(spark, setup):
    tables_dir, reviews = setup
    prices = jobs.product_price(spark, tables_dir)
    present = reviews.where(F.col("price").isNotNull()).select("category", "product_id").distinct()
    rows = present.join(prices, "product_id").groupBy("category").agg(F.collect_list("price").alias("ps")).collect()
    exact = {r.category: r.ps for r in rows}
    got = jobs.approx_price_quantiles(spark, tables_dir).collect()
    assert {r.category for r in got} == set(exact)
    for r in got:
        assert r.products == len(exact[r.category])
        assert _rank_ok(exact[r.category], r.p50, 0.5) and _rank_ok(exact[r.category], r.p90, 0.9)


def test_heavy_hitters_bounds(spark, setup):
    tables_dir, reviews = setup
    counts = with_tags(reviews.where(F.col("user_id").isNotNull()), ["MUSI", "ALL"]).groupBy("tag", "user_id").count()
    totals = {r.tag: r.n for r in counts.groupBy("tag").agg(F.sum("count").alias("n")).collect()}
    exact = {(r.tag, r.user_id): r["count"] for r in counts.collect()}
    got = {(r.tag, r.user_id): r.est_count for r in jobs.approx_top_reviewers(spark, tables_dir).collect()}
    for (tag, user), c in exact.items():
        if c >= 0.001 * totals[tag]:
            assert (tag, user) in got
        if c < 0.0005 * totals[tag]:
            assert (tag, user) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.0001 * totals[key[0]] + 1e-9 or est == exact[key]


def test_strict_validation_raises(spark, data_root):
    with pytest.raises(quality.ValidationError):
        jobs.validate_review_lines(spark, f"{data_root}/odd", strict=True)
    with pytest.raises(quality.ValidationError):
        jobs.validate_category_blocks(spark, f"{data_root}/odd", strict=True)


def test_unknown_tag_is_an_error(spark, data_root):
    with pytest.raises(ValueError):
        jobs.reviews_of_category(spark, f"{data_root}/sf0.001", tag="NOPE")
    assert jobs.reviews_of_category(spark, f"{data_root}/sf0.001", tag="ALL").count() == jobs.load_typed_reviews(
        spark, f"{data_root}/sf0.001"
    ).count()
