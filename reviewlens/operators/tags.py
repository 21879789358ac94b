"""Report tags: one category, several, or the whole corpus (``ALL``) in one pass.

A review belongs to its own category's tag and to ``ALL``. Instead of
scanning once per tag, each review is emitted once per tag it belongs to
(at most twice) and a single aggregation groups by ``tag``; partial
aggregation keeps the shuffle to one row per tag and key per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.sizing import sized_join
from reviewlens.sources.catalog import ALL_TAG


def with_tags(reviews: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Add ``tag``: one row per review and listed tag it belongs to."""
    tags = list(dict.fromkeys(tags))
    if not tags:
        raise ValueError("at least one tag is needed")
    categories = [t for t in tags if t != ALL_TAG]
    if ALL_TAG not in tags:
        reviews = reviews.where(F.col("category").isin(categories))
        if len(categories) == 1:
            return reviews.withColumn("tag", F.lit(categories[0]))
    if not categories:
        return reviews.withColumn("tag", F.lit(ALL_TAG))
    choices = [
        F.lit(ALL_TAG) if t == ALL_TAG else F.when(F.col("category") == t, F.lit(t)) for t in tags
    ]
    return reviews.withColumn("tag", F.explode(F.array_compact(F.array(*choices))))


def with_every_tag(reviews: DataFrame) -> DataFrame:
    """Add ``tag``: each review under its own category and under ``ALL``."""
    tags = F.array_compact(F.array(F.col("category"), F.lit(ALL_TAG)))
    return reviews.withColumn("tag", F.explode(tags))


def with_percent(
    counts: DataFrame, count_col: str, by: Sequence[str], out: str = "percent", few_groups: bool = True
) -> DataFrame:
    """Add ``out`` = count / (sum of counts within ``by``) * 100.

    Totals are aggregated per group and joined back, so no window puts a
    whole group into one task. With ``few_groups`` (report tags, whose number
    is bounded by the catalog) the totals are broadcast directly; otherwise
    they are broadcast only after a size check.
    """
    by = list(by)
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    joined = counts.join(F.broadcast(totals), by) if few_groups else sized_join(counts, totals, by)
    return joined.withColumn(out, F.col(count_col) / F.col("_total") * F.lit(100.0)).drop("_total")
