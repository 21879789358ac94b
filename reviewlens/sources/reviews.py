"""The typed review table, built from raw shard lines.

A shard line is ten tab-separated fields with no header and no quoting. The
typed table has one row per distinct (source_file, line_no): a shard that was
loaded twice counts once, while the same review filed in two category shards
stays two rows (the whole-corpus reports count it twice).

Repeats come from shards loaded more than once, so only those shards need
de-duplication: bitmaps of line numbers find the shards with a repeated
(source_file, line_no); rows of every other shard go straight on without a
shuffle, and only the repeated shards' rows pass through ``dropDuplicates``.
Fields are typed before that, so Catalyst prunes every field a query does
not use from the de-duplication shuffle too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reviewlens.functions import fields as fx
from reviewlens.sources.catalog import category_column
from reviewlens.sources.workspace import stored

LINE_KEY = ["source_file", "line_no"]
# Shard files with repeated lines that are named in a plan; more are joined as a table.
NAMED_SHARDS = 1000

# Schema of the raw review line table.
REVIEW_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("file_modified", TimestampType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

TYPED_COLUMNS = [
    "source_file",
    "line_no",
    "category",
    "product_id",
    "title",
    "price",
    "user_id",
    "profile_name",
    "helpfulness",
    "helpful_votes",
    "total_votes",
    "score",
    "review_time",
    "summary",
    "text",
]

# Raw facts kept next to the typed columns for quality and arrival-order jobs.
RAW_COLUMNS = ["file_modified", "n_fields", "price_text", "score_text"]


def type_fields(fields: F.Column) -> list[F.Column]:
    """Typed review columns from an array of raw field values (position i is field i)."""
    raw = {name: fx.field_at(fields, i) for i, name in enumerate(fx.REVIEW_FIELDS)}
    helpful, total = fx.vote_counts(raw["helpfulness"])
    return [
        raw["product_id"].alias("product_id"),
        raw["title"].alias("title"),
        fx.parse_price(raw["price"]).alias("price"),
        fx.known_user(raw["user_id"]).alias("user_id"),
        raw["profile_name"].alias("profile_name"),
        raw["helpfulness"].alias("helpfulness"),
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
        fx.parse_score(raw["score"]).alias("score"),
        fx.parse_epoch(raw["review_time"]).alias("review_time"),
        raw["summary"].alias("summary"),
        raw["text"].alias("text"),
        F.size(fields).cast("int").alias("n_fields"),
        raw["price"].alias("price_text"),
        raw["score"].alias("score_text"),
    ]


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Type every raw line, repeats included; adds no category."""
    split = lines.select(
        "source_file", "file_modified", "line_no", fx.split_tabs(F.col("line")).alias("_fields")
    )
    return split.select("source_file", "file_modified", "line_no", *type_fields(F.col("_fields")))


def line_counts(lines: DataFrame) -> DataFrame:
    """(source_file, row_count, distinct_lines) of each shard file.

    Line numbers are marked in bitmaps before the shuffle, so that a shard sends
    one small row for each run of 32,768 lines, not one for each line.
    """
    marked = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")))
    runs = lines.groupBy("source_file", F.bitmap_bucket_number("line_no").alias("_run")).agg(
        F.count(F.lit(1)).alias("_rows"), marked.alias("_distinct")
    )
    return runs.groupBy("source_file").agg(F.sum("_rows").alias("row_count"), F.sum("_distinct").alias("distinct_lines"))


def distinct_lines(lines: DataFrame, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``shape(lines)`` with one row per (source_file, line_no); ``shape`` must keep both columns.

    One small job names the shard files with repeated lines. Only their lines pass through the
    de-duplication shuffle, already shaped; the others go straight on. The names become filters that reach the
    scan. Should they be too many for that, a join with the table of names deals the lines.
    """
    repeated = line_counts(lines).where("row_count > distinct_lines").select("source_file")
    names = [row["source_file"] for row in repeated.limit(NAMED_SHARDS + 1).collect()]
    if not names:
        return shape(lines)
    if len(names) <= NAMED_SHARDS:
        loaded_twice = F.col("source_file").isin(names)
        once, again = lines.where(F.col("source_file").isNull() | ~loaded_twice), lines.where(loaded_twice)
    else:
        repeated = stored(repeated, "repeated-shards")
        once, again = (lines.join(repeated, "source_file", how) for how in ("left_anti", "left_semi"))
    return shape(once).unionByName(shape(again).dropDuplicates(LINE_KEY))


def typed_reviews(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The typed reviews: typed fields, file category, one row per (source_file, line_no).

    Columns are ``TYPED_COLUMNS`` followed by ``RAW_COLUMNS``; unused ones are
    pruned by the optimizer.
    """
    reviews = distinct_lines(lines, parse_review_lines)
    return reviews.withColumn("category", category_column(catalog)).select(*TYPED_COLUMNS, *RAW_COLUMNS)


def select_fields(lines: DataFrame, positions: Sequence[int] = (0, 7, 6)) -> DataFrame:
    """(source_file, line_no, picked): the fields at ``positions``, in that order.

    Positions may repeat; a field absent from a short line is NULL.
    """
    positions = list(positions)
    if not positions or len(positions) > 10:
        raise ValueError("positions must list one to ten field positions")
    if any(not isinstance(p, int) or isinstance(p, bool) or p < 0 or p > 9 for p in positions):
        raise ValueError("field positions must be integers from 0 to 9")

    def picked(lines: DataFrame) -> DataFrame:
        split = lines.select("source_file", "line_no", fx.split_tabs(F.col("line")).alias("_fields"))
        return split.select("source_file", "line_no", F.array(*[fx.field_at(F.col("_fields"), p) for p in positions]).alias("picked"))

    return distinct_lines(lines, picked)


def write_typed_reviews(
    reviews: DataFrame, path: str, mode: str = "errorifexists", files_per_category: int = 8
) -> None:
    """Write the typed reviews as Parquet partitioned by ``category``.

    Rows are spread over ``files_per_category`` hash buckets per category, so a
    dominant category is written by several tasks while a small one does not
    scatter into a file per input task.
    """
    bucket = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(files_per_category))
    (
        reviews.select(*TYPED_COLUMNS)
        .repartition(F.col("category"), bucket)
        .write.mode(mode)
        .partitionBy("category")
        .parquet(path)
    )


def read_review_shards(spark, path: str) -> DataFrame:
    """Read raw shard files (``<stem>.tsv-<n>.gz`` text, any glob) as review lines.

    Returns the columns of the review line table: file name, modification
    time, 1-based line number and the line. Lines split on LF only, so a
    stray CR stays inside its line. Gzip files are read whole by one task;
    splittable plain text is numbered by counting the lines of every earlier
    split of the same file (one small row per split), so no file is ordered
    in a single task. When the files sit in ``source_file=<name>`` folders
    (as ``write_review_shards`` leaves them), the folder names the shard.
    """
    from pyspark.sql import Window

    from reviewlens.operators.sizing import sized_join

    text = spark.read.option("lineSep", "\n").text(path)
    in_folder = F.regexp_extract("_metadata.file_path", "/source_file=([^/]+)/", 1)
    name = F.col("source_file") if "source_file" in text.columns else F.coalesce(F.nullif(in_folder, F.lit("")), "_metadata.file_name")
    raw = text.select(
        name.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("source_file", "_split").orderBy("_order"))
    numbered = sized_join(raw.withColumn("_within", within), offsets, ["source_file", "_split"])
    return numbered.select(
        "source_file",
        "file_modified",
        (F.col("_offset") + F.col("_within")).cast("bigint").alias("line_no"),
        "line",
    )


def write_review_shards(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write review lines as gzipped text in ``source_file=<name>`` folders, in line order.

    Each shard is written by one task, as a shard is one gzip stream.
    """
    (
        lines.select("source_file", "line_no", "line")
        .repartition("source_file")
        .sortWithinPartitions("source_file", "line_no")
        .select("source_file", "line")
        .write.mode(mode)
        .partitionBy("source_file")
        .text(path, compression="gzip")
    )


def read_typed_reviews(spark, path: str) -> DataFrame:
    """Read a typed review table written partitioned by category, in the typed column order."""
    return spark.read.parquet(path).select(*TYPED_COLUMNS)
