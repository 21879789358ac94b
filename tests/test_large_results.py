"""Results are whole where many rows qualify, and shard filters reach the scan."""
from reviewlens.plans import jobs
from reviewlens.sources.catalog import matches_glob
from reviewlens.sources.category_table import read_product_table, upsert_product_table


def test_category_and_repeat_filters_reach_the_scan(spark, data_root, capsys):
    jobs.reviews_of_category(spark, f"{data_root}/sf0.001").explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("StringStartsWith(source_file" in line for line in pushed)


def test_globs(spark):
    names = spark.createDataFrame([("Music.tsv-1.gz",), ("Music_X.tsv-1.gz",), ("MusicaX.tsv-1.gz",), ("a%b",)], "name string")
    found = lambda glob: [row["name"] for row in names.where(matches_glob(names["name"], glob)).collect()]
    assert found("Music.tsv-*.gz") == ["Music.tsv-1.gz"]
    assert found("Music_*.gz") == ["Music_X.tsv-1.gz"]
    assert found("Music[_a]?.tsv*") == ["Music_X.tsv-1.gz", "MusicaX.tsv-1.gz"]
    assert found("*%*") == ["a%b"]


def test_a_merge_succeeds_after_an_interrupted_one(spark, scratch_dir):
    blocks = lambda line_no, product: spark.createDataFrame(
        [("categories-0001.txt", line_no, product, ["Music, Live"])], "source_file string, line_no long, product_id string, categories array<string>"
    )
    table = f"{scratch_dir}/products"
    upsert_product_table(spark, blocks(1, "B000000001"), table)
    blocks(3, "B000000002").write.parquet(f"{table}/v=2/blocks")  # what a merge leaves that ends before its products
    upsert_product_table(spark, blocks(5, "B000000003"), table)
    assert {row["product_id"] for row in read_product_table(spark, table).collect()} == {"B000000001", "B000000003"}
