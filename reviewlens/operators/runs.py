"""Carry a marker line's position forward to the lines after it, file by file.

Text dumps encode structure by line order: a product line owns the category
lines below it, a blank line ends a review record. Ordering a whole file in
one task would serialise a large dump, so lines are cut into fixed-size
position buckets:

1. inside each (file, bucket) a running maximum finds the last marker so far;
2. a small table with one row per (file, bucket) gives the last marker of
   every earlier bucket of the same file;
3. lines before their bucket's first marker take that carried value.

Each window partition holds at most ``bucket_lines`` lines, and the per-bucket
table has ``lines / bucket_lines`` rows, so it is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.sizing import sized_join

# Lines per position bucket; a bucket is ordered within one task.
BUCKET_LINES = 1_000_000


def last_marker(
    lines: DataFrame,
    is_marker: Column,
    out: str,
    file_col: str = "source_file",
    pos_col: str = "line_no",
    bucket_lines: int = BUCKET_LINES,
) -> DataFrame:
    """Add ``out``: the largest marker position at or before each line in its file (NULL if none)."""
    pos = F.col(pos_col)
    marked = lines.withColumn("_bucket", F.floor(pos / F.lit(bucket_lines))).withColumn(
        "_mark", F.when(is_marker, pos)
    )
    in_bucket = Window.partitionBy(file_col, "_bucket").orderBy(pos_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = marked.withColumn("_local", F.max("_mark").over(in_bucket))

    per_bucket = marked.groupBy(file_col, "_bucket").agg(F.max("_mark").alias("_bucket_last"))
    earlier = Window.partitionBy(file_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(file_col, "_bucket", F.max("_bucket_last").over(earlier).alias("_carried"))

    joined = sized_join(local, carried, [file_col, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carried"))).drop(
        "_bucket", "_mark", "_local", "_carried"
    )
