"""Product category dumps: a product ID line followed by its indented category paths.

Within each file, in line order: empty lines are skipped; a line starting
with two spaces is a path line; any other line is an ID line and starts a
block. A block runs to the next ID line or the end of its file, never across
files. Path lines before a file's first ID line form a block with a NULL
product ID. A product listed twice gives two blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators.runs import BUCKET_LINES, last_marker

LINE_KEY = ["source_file", "line_no"]
PATH_INDENT = "  "
PATH_SEPARATOR = ", "


def category_blocks(category_lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """(source_file, line_no, product_id, categories): one row per block.

    ``line_no`` is the block's first line; ``categories`` are its path lines
    in order, each stripped of surrounding white space, repeats kept.
    """
    lines = (
        category_lines.select(*LINE_KEY, "line")
        .dropDuplicates(LINE_KEY)
        .where(F.col("line") != "")
    )
    is_path = F.col("line").startswith(PATH_INDENT)
    marked = last_marker(lines, ~is_path, "_block", bucket_lines=bucket_lines)
    path_item = F.when(is_path, F.struct(F.col("line_no"), fx.strip_whitespace(F.col("line")).alias("p")))
    blocks = marked.groupBy("source_file", "_block").agg(
        F.min("line_no").alias("line_no"),
        F.max(F.when(~is_path, F.col("line"))).alias("product_id"),
        F.sort_array(F.collect_list(path_item)).alias("_paths"),
    )
    return blocks.select(
        "source_file",
        "line_no",
        "product_id",
        F.transform("_paths", lambda item: item["p"]).alias("categories"),
    )


def product_categories(blocks: DataFrame) -> DataFrame:
    """One row per product ID: its distinct paths over all its blocks (sorted) and its block count."""
    return (
        blocks.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("categories"),
            F.count(F.lit(1)).alias("n_blocks"),
        )
    )


def product_paths(product_table: DataFrame) -> DataFrame:
    """(product_id, category_path): one row per product and distinct path."""
    return product_table.select("product_id", F.explode("categories").alias("category_path"))


def category_path_rollup(product_table: DataFrame) -> DataFrame:
    """Distinct listed products under every prefix of the path hierarchy.

    A path of k names (split on ', ') has prefixes of 1 to k names; a product
    counts once per prefix however many of its paths share it.
    """
    names = F.split(F.col("category_path"), PATH_SEPARATOR, -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(names)),
        lambda k: F.struct(F.array_join(F.slice(names, 1, k), PATH_SEPARATOR).alias("prefix"), k.alias("level")),
    )
    rows = product_paths(product_table).select("product_id", F.explode(prefixes).alias("p"))
    distinct_rows = rows.select("product_id", F.col("p.prefix").alias("prefix"), F.col("p.level").alias("level")).distinct()
    return distinct_rows.groupBy("prefix").agg(
        F.max("level").cast("bigint").alias("level"), F.count(F.lit(1)).alias("products")
    )


def write_category_tsv(blocks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one line per block: product ID then its paths, tab-separated (empty ID when NULL)."""
    line = F.concat_ws("\t", F.coalesce(F.col("product_id"), F.lit("")), F.col("categories"))
    blocks.select(line.alias("value")).write.mode(mode).text(path)


def read_category_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ragged category rows back as (product_id, categories); an empty ID reads as NULL."""
    fields = fx.split_tabs(F.col("value"))
    return spark.read.text(path, lineSep="\n").select(
        F.when(F.get(fields, 0) != "", F.get(fields, 0)).alias("product_id"),
        F.slice(fields, 2, F.size(fields) - 1).alias("categories"),
    )
