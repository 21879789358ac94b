"""File categories: which catalog category a shard or dump file belongs to.

The catalog is a small dimension table (one row per category, plus ``ALL``
for the whole corpus). A shard's category is the non-``ALL`` row whose shell
glob matches the shard's file name. Matching happens once per distinct file,
never per review line: the distinct file list is tiny next to the lines, so
the per-row cost of category tagging is one hash lookup.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.sizing import require_small, sized_join

ALL_TAG = "ALL"
MUSIC_TAG = "MUSI"
MUSIC_AND_ALL = (MUSIC_TAG, ALL_TAG)

# A catalog larger than this is not a catalog; refuse to broadcast it.
CATALOG_ROW_LIMIT = 10_000


def glob_regex(glob: Column) -> Column:
    """Anchored Java regex for a shell glob: ``*`` any run, ``?`` one character, ``[...]`` a class."""
    escaped = F.regexp_replace(glob, r"([.+^$(){}|\\])", r"\\$1")
    escaped = F.regexp_replace(escaped, r"\[!", "[^")
    escaped = F.regexp_replace(escaped, r"\*", ".*")
    escaped = F.regexp_replace(escaped, r"\?", ".")
    return F.concat(F.lit("^"), escaped, F.lit("$"))


def matches_glob(name: Column, glob: str) -> Column:
    """Whether ``name`` matches a shell glob. Globs with only ``*`` become LIKE, which filters reach the scan as prefixes."""
    if re.search(r"[?\[\\]", glob):
        return F.regexp_like(name, glob_regex(F.lit(glob)))
    return name.like(re.sub("[%_]", r"\\\g<0>", glob).replace("*", "%"))


def category_patterns(catalog: DataFrame) -> DataFrame:
    """(category, pattern) for every real category, checked to be small."""
    patterns = catalog.where(F.col("tag") != ALL_TAG).select(
        F.col("tag").alias("category"), glob_regex(F.col("file_glob")).alias("pattern")
    )
    return require_small(patterns, CATALOG_ROW_LIMIT, "category_catalog")


def file_categories(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """(source_file, category) for each distinct file name in ``files``.

    A file that matches no glob gets a NULL category; if globs overlapped,
    the smallest tag would win so that every file keeps exactly one row.
    """
    patterns = category_patterns(catalog)
    matched = files.join(F.broadcast(patterns), F.expr("source_file RLIKE pattern"), "left")
    return matched.groupBy("source_file").agg(F.min("category").alias("category"))


def with_file_category(rows: DataFrame, catalog: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Add ``category`` to rows keyed by ``source_file``.

    ``files`` is where the distinct file names come from (defaults to ``rows``);
    passing the raw scan lets the file list be read from one column before any
    shuffle. The per-file mapping is broadcast only when it is proven small.
    """
    source = files if files is not None else rows
    mapping = file_categories(source.select("source_file").distinct(), catalog)
    return sized_join(rows, mapping, "source_file", "left")


def category_column(catalog: DataFrame, source_file: Column | None = None) -> Column:
    """A CASE expression giving the category of ``source_file`` per row.

    Used where the distinct file list is not known up front, as in a stream.
    The catalog is collected after its size check; each of its globs becomes a
    literal pattern. Should globs overlap, the smallest tag wins.
    """
    source_file = source_file if source_file is not None else F.col("source_file")
    rows = catalog.where(F.col("tag") != ALL_TAG).select("tag", "file_glob").limit(CATALOG_ROW_LIMIT + 1).collect()
    if len(rows) > CATALOG_ROW_LIMIT:
        raise ValueError(f"category_catalog has more than {CATALOG_ROW_LIMIT} rows; it must be a small lookup table")
    result = F.lit(None).cast("string")
    for row in sorted(rows, reverse=True):
        result = F.when(matches_glob(source_file, row["file_glob"]), F.lit(row["tag"])).otherwise(result)
    return result


def in_category(catalog: DataFrame, tag: str) -> Column:
    """Whether ``source_file`` matches a glob of ``tag``; an unknown tag is an error."""
    globs = [row["file_glob"] for row in catalog.where(F.col("tag") == tag).select("file_glob").collect()]
    if not globs:
        raise ValueError(f"unknown category tag: {tag!r}")
    return reduce(lambda a, b: a | b, [matches_glob(F.col("source_file"), glob) for glob in globs])


def dump_file_category(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``category`` to dump-file rows: the tag whose stem equals the name up to its last '-'."""
    stems = require_small(
        catalog.where(F.col("tag") != ALL_TAG).select(
            F.col("stem").alias("_stem"), F.col("tag").alias("category")
        ),
        CATALOG_ROW_LIMIT,
        "category_catalog",
    )
    stem = F.regexp_extract(F.col("source_file"), r"^(.*)-[^-]*$", 1)
    keyed = rows.withColumn("_stem", F.when(F.col("source_file").contains("-"), stem))
    return keyed.join(F.broadcast(stems), "_stem", "left").drop("_stem")
