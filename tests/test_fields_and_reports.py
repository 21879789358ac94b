"""Edge cases of field typing and the reports, on small hand-built shard lines."""

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import products
from reviewlens.plans import reports
from reviewlens.sources.reviews import typed_reviews

CATALOG = [
    (0, "MUSI", "Music", "Music.tsv-*.gz"),
    (1, "INST", "Musical_Instruments", "Musical_Instruments.tsv-*.gz"),
    (2, "ALL", "*", "*.gz"),
]


def line(product="B000000001", price="9.99", user="A0000000000001", helpfulness="1/2", score="5.0",
         time="1200009600", text="a b", summary="s", extra=None, drop_text=False):
    fields = [product, "Title", price, user, "name", helpfulness, score, time, summary, text]
    if drop_text:
        fields = fields[:-1]
    if extra is not None:
        fields.append(extra)
    return "\t".join(fields)


def _reviews(spark, lines, source="Music.tsv-00001.gz"):
    rows = [(source, None, i + 1, text) for i, text in enumerate(lines)]
    raw = spark.createDataFrame(rows, "source_file string, file_modified timestamp, line_no bigint, line string")
    catalog = spark.createDataFrame(CATALOG, "category_id bigint, tag string, stem string, file_glob string")
    return typed_reviews(raw, catalog)


def test_field_typing(spark):
    # Made-up lines with sentinel and malformed values.
    lines = [
        line(price="unknown", user="unknown", helpfulness="0/0", score=" 5", time="unknown"),
        line(price="0.00", helpfulness="3/2", score="4.5", time="1200009600000"),
        line(price="0.0", helpfulness="2/0", score="unknown"),
        line(price="n/a", helpfulness="1/2/3", score="NaN"),
        line(price="15.00", helpfulness="a/b", score="Infinity", drop_text=True),
        line(price="100.00", helpfulness="", score="1e999", extra="spill"),
    ]
    got = [r.asDict() for r in _reviews(spark, lines).orderBy("line_no").collect()]
    assert [None if r["price"] is None else str(r["price"]) for r in got] == [None, None, "0.00", None, "15.00", "100.00"]
    assert [r["user_id"] for r in got] == [None] + ["A0000000000001"] * 5
    assert [(r["helpful_votes"], r["total_votes"]) for r in got] == [
        (0, 0), (3, 2), (2, 0), (1, 2), (None, None), (None, None)
    ]
    assert [r["score"] for r in got] == [5.0, 4.5, None, None, None, None]
    assert [r["review_time"] for r in got] == [None, 1200009600000, 1200009600, 1200009600, 1200009600, 1200009600]
    assert [r["text"] for r in got] == ["a b", "a b", "a b", "a b", None, "a b"]
    assert [r["n_fields"] for r in got] == [10, 10, 10, 10, 9, 11]
    assert {r["category"] for r in got} == {"MUSI"}


def test_prefix_glob_does_not_take_a_longer_stem(spark):
    reviews = _reviews(spark, [line()], source="Musical_Instruments.tsv-00003.gz")
    assert [r.category for r in reviews.collect()] == ["INST"]


def test_word_count_counts_single_spaces(spark):
    # Made-up texts: empty, double inner space and trailing space, tab and newline-free.
    texts = ["", "a  b ", "one", " lead", "tab\there"]
    reviews = _reviews(spark, [line(text=t, score="3.0") for t in texts])
    length = reports.length_by_score(reviews, ["MUSI"]).collect()
    assert length[0].avg_words == pytest.approx((1 + 4 + 1 + 2 + 1) / 5)


def test_helpfulness_groups_equal_doubles_and_drops_over_100(spark):
    lines = [line(helpfulness=h, text="x y") for h in ["1/3", "2/6", "3/2", "0/3", "0/0", "7"]]
    got = {r.helpfulness_pct: r.avg_words for r in reports.length_by_helpfulness(_reviews(spark, lines), ["MUSI"]).collect()}
    assert set(got) == {100.0 * (1 / 3), 0.0}
    by_product = reports.helpfulness_by_product(_reviews(spark, lines), ["MUSI"]).first()
    assert by_product.avg_helpfulness == pytest.approx((100 / 3 + 100 / 3 + 150 + 0) / 4)


def test_first_score_tie_and_text_order(spark):
    # Ten timed reviews; two share the earliest time; one crosses epoch 10^9 in text order.
    times = ["999993600", "999993600"] + [str(1000080000 + 86400 * i) for i in range(8)]
    scores = ["4.0", "2.0", "1.0"] + ["5.0"] * 7
    reviews = _reviews(spark, [line(time=t, score=s) for t, s in zip(times, scores)])
    numeric = reports.trend_by_first_score(reviews, ["MUSI"]).first()
    text = reports.trend_by_first_score(reviews, ["MUSI"], time_order="text").first()
    assert numeric.first_score == 2.0
    assert text.first_score == 1.0
    assert numeric.avg_slope == pytest.approx(text.avg_slope)
    first = products.product_first_score(reviews).first()
    assert (first.first_time, first.first_score, first.n_reviews) == (999993600, 2.0, 10)


def test_trend_needs_ten_reviews_and_distinct_times(spark):
    same_time = [line(product="B00000000A", time="1233360000", score="4.0" if i % 2 else "5.0") for i in range(10)]
    nine = [line(product="B00000000B", time=str(1233360000 + i * 86400)) for i in range(9)]
    ten = [line(product="B00000000C", time=str(1233360000 + i * 86400), score=str(float(1 + i % 5))) for i in range(10)]
    reviews = _reviews(spark, same_time + nine + ten)
    rows = reports.product_trends(reviews, ["MUSI"]).where(
        (F.col("n_reviews") >= 10) & (F.col("first_time") < F.col("last_time"))
    ).collect()
    assert [r.product_id for r in rows] == ["B00000000C"]
    assert reports.trend_by_first_score(reviews, ["MUSI"]).count() == 1


def test_prices_sort_numerically_and_products_stay_separate(spark):
    lines = [line(product=p, price=c) for p, c in [("B0000000A1", "9.99"), ("B0000000A2", "100.00"),
                                                    ("B0000000A3", "15.00"), ("B0000000A4", "15.00"),
                                                    ("B0000000A1", "5.49")]]
    rows = reports.review_count_by_price(_reviews(spark, lines), ["MUSI"]).orderBy("price", "product_id").collect()
    assert [(r.product_id, str(r.price), r.review_count) for r in rows] == [
        ("B0000000A1", "5.49", 2), ("B0000000A3", "15.00", 1), ("B0000000A4", "15.00", 1), ("B0000000A2", "100.00", 1)
    ]


def test_tags_count_cross_listed_lines_twice(spark):
    music = _reviews(spark, [line()], source="Music.tsv-00001.gz")
    inst = _reviews(spark, [line()], source="Musical_Instruments.tsv-00002.gz")
    got = {(r.tag, r.score): r.frequency for r in reports.score_frequency(music.unionByName(inst)).collect()}
    assert got == {("MUSI", 5.0): 1, ("ALL", 5.0): 2}


def test_repeated_shard_lines_count_once(spark):
    raw = [("Music.tsv-00001.gz", None, 1, line()), ("Music.tsv-00001.gz", None, 1, line())]
    df = spark.createDataFrame(raw, "source_file string, file_modified timestamp, line_no bigint, line string")
    catalog = spark.createDataFrame(CATALOG, "category_id bigint, tag string, stem string, file_glob string")
    assert typed_reviews(df, catalog).count() == 1


def test_constant_time_products_can_use_the_min_norm_fit(spark):
    # Made-up product: ten reviews at one time with mean score 4.5.
    lines = [line(time="1233360000", score="5.0" if i % 2 else "4.0") for i in range(10)]
    reviews = _reviews(spark, lines)
    assert reports.trend_by_first_score(reviews, ["MUSI"]).count() == 0
    row = reports.trend_by_first_score(reviews, ["MUSI"], degenerate="min_norm").first()
    assert row.avg_slope == pytest.approx(4.5 / (2 * 1233360000))
