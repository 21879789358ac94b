"""The review table keeps each row once, whatever was loaded before, and jobs write what they return."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import jobs
from reviewlens.sources import corpus, dumps, linked, tables
from reviewlens.sources.category_dump import read_category_tsv
from reviewlens.sources.category_table import read_product_table
from reviewlens.sources.reviews import LINE_KEY, read_typed_reviews, write_review_shards
from reviewlens.streaming import reviews as streams


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_loads_add_each_row_once_also_to_a_table_that_a_stream_made(spark, odd, scratch_dir):
    lines = tables.read_table(spark, odd, tables.REVIEW_LINES)
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    lines.write.parquet(landing)
    catalog = tables.read_table(spark, odd, tables.CATALOG)
    streams.start_review_ingest(streams.review_line_stream(spark, landing, 100), catalog, table, f"{scratch_dir}/checkpoint").awaitTermination()
    streamed = read_typed_reviews(spark, table).count()
    records = jobs.load_dump_records(spark, odd)
    assert corpus.load_dump_records(records, table) == 1
    assert corpus.load_dump_records(records, table) == 0
    assert corpus.load_reviews(jobs.load_reviews(spark, odd), table) == 0
    accepted, refused = corpus.read_reviews(spark, table), corpus.read_quarantined(spark, table)
    assert accepted.count() == streamed + records.count() - refused.count()
    assert refused.count() > 0 and refused.where("size(rules) = 0").isEmpty()
    assert accepted.select(*LINE_KEY).distinct().count() == accepted.count()


def test_an_interrupted_load_is_not_read_and_can_be_repeated(spark, odd, scratch_dir):
    whole, broken = f"{scratch_dir}/whole", f"{scratch_dir}/broken"
    records = jobs.load_dump_records(spark, odd)
    corpus.load_dump_records(records, whole)
    # What a run that stopped half way leaves: some rows and no mark of completion.
    corpus.read_quarantined(spark, whole).write.parquet(f"{broken}/_loads/1/quarantined")
    corpus.read_reviews(spark, whole).limit(5).write.partitionBy("category").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{broken}/_loads/1/reviews")
    assert corpus.read_reviews(spark, broken).isEmpty()
    assert corpus.load_dump_records(records, broken) == 2
    assert rows_of(corpus.read_reviews(spark, broken)) == rows_of(corpus.read_reviews(spark, whole))
    assert rows_of(corpus.read_quarantined(spark, broken)) == rows_of(corpus.read_quarantined(spark, whole))


def test_refresh_twice_gives_the_same_table_and_new_reports(spark, odd, scratch_dir):
    first = rows_of(jobs.refresh_review_corpus(spark, odd, scratch_dir))
    table = rows_of(corpus.read_reviews(spark, f"{scratch_dir}/reviews"))
    assert rows_of(jobs.refresh_review_corpus(spark, odd, scratch_dir)) == first
    assert rows_of(corpus.read_reviews(spark, f"{scratch_dir}/reviews")) == table
    reports = [name for name in os.listdir(scratch_dir) if name.startswith("reports-")]
    assert [len(os.listdir(f"{scratch_dir}/{name}")) for name in reports] == [16, 16]


def test_jobs_write_what_they_return(spark, odd, scratch_dir):
    reviews = jobs.load_typed_reviews(spark, odd, f"{scratch_dir}/typed")
    assert "category=MUSI" in os.listdir(f"{scratch_dir}/typed") and reviews.count() == jobs.load_reviews(spark, odd).count()

    records = jobs.convert_review_dumps(spark, odd, f"{scratch_dir}/dumps")
    cleaned = records.select("category", F.transform("fields", lambda value: F.translate(value, "\t", " ")).alias("fields"))
    assert rows_of(dumps.read_review_tsv(spark, f"{scratch_dir}/dumps")) == rows_of(cleaned)

    blocks = jobs.convert_category_dump(spark, odd, f"{scratch_dir}/categories")
    assert rows_of(read_category_tsv(spark, f"{scratch_dir}/categories")) == rows_of(blocks.select("product_id", "categories"))

    loaded = jobs.load_dump_reviews(spark, odd, f"{scratch_dir}/table")
    assert corpus.read_reviews(spark, f"{scratch_dir}/table").count() == loaded.count()

    products = jobs.product_category_table(spark, odd, f"{scratch_dir}/products")
    jobs.product_category_table(spark, odd, f"{scratch_dir}/products")
    assert rows_of(read_product_table(spark, f"{scratch_dir}/products")) == rows_of(products)

    report = jobs.helpfulness_by_score(spark, odd, f"{scratch_dir}/reports")
    for tag in ("MUSI", "ALL"):
        back = spark.read.csv(f"{scratch_dir}/reports/helpfulnessRatingToScoreInCategory_{tag}", header=True)
        assert back.columns == ["Score", "Average Helpfulness Rating"]
        assert back.count() == report.where(F.col("tag") == tag).count() > 0


def test_shard_files_found_by_a_glob(spark, odd, scratch_dir):
    lines = tables.read_table(spark, odd, tables.REVIEW_LINES).dropDuplicates(LINE_KEY)
    write_review_shards(lines, f"{scratch_dir}/shards")
    found = jobs.load_shard_files(spark, f"{scratch_dir}/shards/source_file=*", odd)
    music = jobs.load_shard_files(spark, f"{scratch_dir}/shards/source_file=Music*", odd)
    # Shards hold their lines without gaps in the numbers; only the numbers can differ.
    typed = jobs.load_reviews(spark, odd)
    assert rows_of(found.drop("line_no")) == rows_of(typed.select(*found.drop("line_no").columns))
    assert 0 < music.count() < found.count()


def test_linked_tables_are_written_and_their_links_checked(spark, odd, scratch_dir):
    products = jobs.build_linked_tables(spark, odd, scratch_dir)
    reviews, users, paths = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("reviews", "users", "paths"))
    assert reviews.count() == jobs.load_reviews(spark, odd).count() == products.agg(F.sum("reviews")).first()[0]
    assert users.count() == reviews.where("user_id is not null").select("user_id").distinct().count()
    assert paths.count() == products.agg(F.sum(F.size("categories"))).first()[0]
    linked.require_links(reviews, users, "user_id")
    for broken in (users.union(users.limit(1)), users.where("user_id != '{}'".format(users.first()["user_id"]))):
        with pytest.raises(ValueError, match="user_id of a review"):
            linked.require_links(reviews, broken, "user_id")


def test_usual_value_prefers_the_first_of_equally_frequent_ones(spark):
    rows = [("p", "b"), ("p", "a"), ("p", None), ("p", None), ("q", None), ("r", "x"), ("r", "y"), ("r", "y")]
    table = spark.createDataFrame(rows, "product_id string, title string")
    assert {tuple(row) for row in linked.usual_value(table, "product_id", "title").collect()} == {("p", "a"), ("r", "y")}
