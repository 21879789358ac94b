"""Readers and writers: dumps to records and blocks, round trips, the upserted product table."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import jobs
from reviewlens.sources import category_dump, dumps
from reviewlens.sources.category_table import read_product_table, upsert_product_table
from reviewlens.sources.reviews import write_typed_reviews

CATALOG = [
    (0, "MUSI", "Music", "Music.tsv-*.gz"),
    (1, "INST", "Musical_Instruments", "Musical_Instruments.tsv-*.gz"),
    (2, "FILM", "Films_&_Series", "Films*.gz"),
    (3, "ALL", "*", "*.gz"),
]


def _catalog(spark):
    return spark.createDataFrame(CATALOG, "category_id bigint, tag string, stem string, file_glob string")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_review_records_follow_the_property_rules(spark):
    # Made-up dump lines: a colon inside a value, trailing blanks and CRs, a line
    # without a colon that splits a record, two blank lines, a repeated row and a
    # last record with no closing blank line.
    rows = [
        ("Music-0001.txt", 1, "product/productId: B000000001"),
        ("Music-0001.txt", 2, "review/time: 10:30 "),
        ("Music-0001.txt", 3, "review/summary:  Update: a::b \r"),
        ("Music-0001.txt", 4, ""),
        ("Music-0001.txt", 5, ""),
        ("Music-0001.txt", 6, "product/productId: B000000002"),
        ("Music-0001.txt", 6, "product/productId: B000000002"),
        ("Music-0001.txt", 7, "no colon here"),
        ("Music-0001.txt", 8, "review/text: k: http://x"),
        ("Musical_Instruments-0002.txt", 1, "\r"),
        ("Musical_Instruments-0002.txt", 2, "product/productId: B000000003"),
    ]
    records = dumps.review_records(_lines(spark, rows), _catalog(spark), bucket_lines=3)
    got = {(r.source_file, r.line_no): (r.category, list(r.fields)) for r in records.collect()}
    assert got == {
        ("Music-0001.txt", 1): ("MUSI", ["B000000001", "10: 30", "Update: a: : b"]),
        ("Music-0001.txt", 6): ("MUSI", ["B000000002"]),
        ("Music-0001.txt", 8): ("MUSI", ["k: http: //x"]),
        ("Musical_Instruments-0002.txt", 2): ("INST", ["B000000003"]),
    }


@pytest.mark.parametrize("bucket_lines", [1, 2, 5, 1000])
def test_category_blocks_at_any_bucket_size(spark, bucket_lines):
    # Made-up category dump: orphan paths at the start of a chunk, an empty line,
    # a product listed twice, a repeated path and an ID among the paths.
    rows = [
        ("categories-0001.txt", 1, "  Music, Live "),
        ("categories-0001.txt", 2, "B000000001"),
        ("categories-0001.txt", 3, "  Music"),
        ("categories-0001.txt", 4, ""),
        ("categories-0001.txt", 5, "  Music"),
        ("categories-0001.txt", 6, "B000000002"),
        ("categories-0001.txt", 7, "b000000003"),
        ("categories-0001.txt", 8, "  Z999999999"),
        ("categories-0002.txt", 1, "B000000001"),
        ("categories-0002.txt", 2, "  Films & Series, Kits\t"),
    ]
    blocks = category_dump.category_blocks(_lines(spark, rows), bucket_lines=bucket_lines)
    got = {(r.source_file, r.line_no): (r.product_id, list(r.categories)) for r in blocks.collect()}
    assert got == {
        ("categories-0001.txt", 1): (None, ["Music, Live"]),
        ("categories-0001.txt", 2): ("B000000001", ["Music", "Music"]),
        ("categories-0001.txt", 6): ("B000000002", []),
        ("categories-0001.txt", 7): ("b000000003", ["Z999999999"]),
        ("categories-0002.txt", 1): ("B000000001", ["Films & Series, Kits"]),
    }
    table = {r.product_id: (list(r.categories), r.n_blocks) for r in category_dump.product_categories(blocks).collect()}
    assert table["B000000001"] == (["Films & Series, Kits", "Music"], 2)
    assert table["B000000002"] == ([], 1)


def test_category_tsv_round_trip(spark, data_root, scratch_dir):
    blocks = jobs.load_category_blocks(spark, f"{data_root}/odd")
    path = os.path.join(scratch_dir, "categories")
    category_dump.write_category_tsv(blocks, path)
    back = category_dump.read_category_tsv(spark, path)
    expected = sorted((r.product_id or "", tuple(r.categories)) for r in blocks.collect())
    assert sorted((r.product_id or "", tuple(r.categories)) for r in back.collect()) == expected


def test_review_tsv_round_trip(spark, data_root, scratch_dir):
    records = jobs.load_dump_records(spark, f"{data_root}/odd")
    path = os.path.join(scratch_dir, "reviews")
    dumps.write_review_tsv(records, path)
    back = dumps.read_review_tsv(spark, path)
    cleaned = [(r.category, tuple(v.replace("\t", " ") for v in r.fields)) for r in records.collect()]
    assert sorted(cleaned, key=repr) == sorted(((r.category, tuple(r.fields)) for r in back.collect()), key=repr)
    assert any(p.endswith(".gz") for _, _, files in os.walk(path) for p in files)


def test_typed_table_written_by_category(spark, data_root, scratch_dir):
    reviews = jobs.load_typed_reviews(spark, f"{data_root}/odd")
    path = os.path.join(scratch_dir, "typed")
    write_typed_reviews(reviews, path)
    back = spark.read.parquet(path)
    assert back.count() == reviews.count()
    assert back.where(F.col("category") == "MUSI").count() == reviews.where(F.col("category") == "MUSI").count()
    assert any(name.startswith("category=") for name in os.listdir(path))


def test_product_table_upsert_is_idempotent_and_order_free(spark, data_root, scratch_dir):
    blocks = jobs.load_category_blocks(spark, f"{data_root}/odd")
    expected = sorted(
        (r.product_id, tuple(r.categories), r.n_blocks) for r in category_dump.product_categories(blocks).collect()
    )

    def snapshot(table_dir):
        rows = read_product_table(spark, table_dir).collect()
        return sorted((r.product_id, tuple(r.categories), r.n_blocks) for r in rows)

    once = os.path.join(scratch_dir, "once")
    upsert_product_table(spark, blocks, once)
    assert snapshot(once) == expected
    upsert_product_table(spark, blocks, once)
    assert snapshot(once) == expected

    split = os.path.join(scratch_dir, "split")
    second = blocks.where(F.col("source_file") == "categories-0001.txt")
    first = blocks.where(F.col("source_file") != "categories-0001.txt")
    upsert_product_table(spark, second, split)
    upsert_product_table(spark, first, split)
    assert snapshot(split) == expected


def test_raw_shard_files_read_back_with_line_numbers(spark, data_root, scratch_dir):
    from reviewlens.sources import tables
    from reviewlens.sources.reviews import LINE_KEY, read_review_shards, write_review_shards

    lines = tables.read_table(spark, f"{data_root}/odd", tables.REVIEW_LINES).dropDuplicates(LINE_KEY)
    path = os.path.join(scratch_dir, "shards")
    write_review_shards(lines, path)
    back = read_review_shards(spark, path)
    written = {}
    for r in sorted(lines.collect(), key=lambda r: (r.source_file, r.line_no)):
        written.setdefault(r.source_file, []).append(r.line)
    expected = {(f, i + 1, text) for f, texts in written.items() for i, text in enumerate(texts)}
    assert {(r.source_file, r.line_no, r.line) for r in back.collect()} == expected


def test_plain_text_split_into_many_splits_keeps_line_numbers(spark, scratch_dir):
    from reviewlens.sources.reviews import read_review_shards

    path = os.path.join(scratch_dir, "plain")
    os.makedirs(path)
    lines = [f"B{i:09d}\tline {i}" for i in range(1, 3001)]
    with open(os.path.join(path, "Music.tsv-00001"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        back = read_review_shards(spark, path)
        got = {r.line_no: r.line for r in back.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: text for i, text in enumerate(lines, start=1)}


def test_colon_normalisation_can_be_turned_off(spark):
    # Made-up dump line with colons inside its value.
    rows = [("Music-0001.txt", 1, "review/summary:  Update: 10:30 \r")]
    on = dumps.review_records(_lines(spark, rows), _catalog(spark)).first()
    off = dumps.review_records(_lines(spark, rows), _catalog(spark), normalize_colons=False).first()
    assert list(on.fields) == ["Update: 10: 30"]
    assert list(off.fields) == ["Update: 10:30"]


def test_report_csv_price_order(spark, scratch_dir):
    from reviewlens.sources.sinks import write_report_csv

    df = spark.createDataFrame([("9.99", 1), ("100.00", 2), ("15.00", 3)], "p string, n int").selectExpr(
        "cast(p as decimal(12,2)) as p", "n"
    )
    numeric, text = os.path.join(scratch_dir, "numeric"), os.path.join(scratch_dir, "text")
    write_report_csv(df, numeric, ["Product Price", "N"], ((0, True),))
    write_report_csv(df, text, ["Product Price", "N"], ((0, True),), text_order=True)

    def first_column(folder):
        import glob

        (part,) = glob.glob(f"{folder}/part-*.csv")
        return [row.split(",")[0] for row in open(part).read().splitlines()[1:]]

    assert first_column(numeric) == ["9.99", "15.00", "100.00"]
    assert first_column(text) == ["100.00", "15.00", "9.99"]
    with pytest.raises(Exception):
        write_report_csv(df, numeric, ["Product Price", "N"])
