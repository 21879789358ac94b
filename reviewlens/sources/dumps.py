"""Raw review dumps: ``key: value`` property lines grouped into review records.

A property line contains ':'; any other line (blank, carriage return only, or
text without a colon) ends the current record. A record is a run of
consecutive property lines; a file's last run counts without a closing line,
and empty runs are not records. A property's value is the line after its key,
split on every ':', each piece stripped of spaces, tabs and CRs, and joined
again with ': ' (so ``10:30`` becomes ``10: 30``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import fields as fx
from reviewlens.operators.runs import BUCKET_LINES, last_marker
from reviewlens.sources.catalog import dump_file_category
from reviewlens.sources.reviews import type_fields

LINE_KEY = ["source_file", "line_no"]


def property_value(line: Column, normalize_colons: bool = True) -> Column:
    """The value of a ``key: value`` line with every colon normalised to ': '.

    With ``normalize_colons=False`` the value is the text after the first
    colon, only stripped at its ends.
    """
    if not normalize_colons:
        return fx.strip_blanks(F.regexp_replace(line, r"^[^:]*:", ""))
    pieces = F.split(line, ":", -1)
    values = F.slice(pieces, 2, F.size(pieces) - 1)
    return F.array_join(F.transform(values, fx.strip_blanks), ": ")


def review_records(
    dump_lines: DataFrame,
    catalog: DataFrame,
    bucket_lines: int = BUCKET_LINES,
    normalize_colons: bool = True,
) -> DataFrame:
    """(source_file, line_no, category, fields): one row per record, ``line_no`` of its first property.

    Exact repeated lines count once. ``category`` is the catalog tag whose
    stem equals the file name up to its last '-'.
    """
    lines = dump_lines.select(*LINE_KEY, "line").dropDuplicates(LINE_KEY)
    is_property = F.col("line").contains(":")
    marked = last_marker(lines, ~is_property, "_separator", bucket_lines=bucket_lines)
    props = marked.where(is_property).select(
        "source_file", "_separator", "line_no", property_value(F.col("line"), normalize_colons).alias("_value")
    )
    records = props.groupBy("source_file", "_separator").agg(
        F.min("line_no").alias("line_no"),
        F.sort_array(F.collect_list(F.struct("line_no", "_value"))).alias("_items"),
    )
    shaped = records.select(
        "source_file", "line_no", F.transform("_items", lambda item: item["_value"]).alias("fields")
    )
    return dump_file_category(catalog, shaped).select("source_file", "line_no", "category", "fields")


def write_review_tsv(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records as gzipped tab-separated text, one dataset per category.

    Tabs inside values become spaces so that every value stays one field.
    """
    cleaned = F.transform("fields", lambda v: F.regexp_replace(v, "\t", " "))
    (
        records.select("category", F.array_join(cleaned, "\t").alias("value"))
        .write.mode(mode)
        .partitionBy("category")
        .text(path, compression="gzip")
    )


def read_review_tsv(spark, path: str) -> DataFrame:
    """Read text written by ``write_review_tsv`` back as (category, fields)."""
    return spark.read.text(path, lineSep="\n").select(
        "category", fx.split_tabs(F.col("value")).alias("fields")
    )


def dump_reviews(records: DataFrame) -> DataFrame:
    """Type assembled records by the shard-line rules; field i plays the role of tab field i."""
    typed = records.select("source_file", "line_no", "category", *type_fields(F.col("fields")))
    return typed


DUMP_REVIEW_COLUMNS = [
    "source_file",
    "line_no",
    "category",
    "n_fields",
    "product_id",
    "price",
    "user_id",
    "helpful_votes",
    "total_votes",
    "score",
    "review_time",
    "summary",
    "text",
]
