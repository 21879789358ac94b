"""Mixing text sources to target weights by pivotal rounding.

A source's target over its size says how many copies of each document the mix
takes: a whole number and a fraction. The fractions are rounded together. Two
documents pass words between them at random, fairly and without changing their
sum, until one is whole; the other goes on to meet the next. Groups of documents
do this at the same time, and what is left of each group meets in the next level
of the tree, so that only one document of a source is rounded alone. The long
documents come first: what rounding them adds or lacks, the others make up for,
and so each source ends within one ordinary document of its target.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.expressions import bound, draw, word_count
from reviewlens.llm.staging import staged

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents that meet in one group of the tree, on average.
GROUP = 256
# Documents of more words than so many average ones of their source are rounded before the others.
LONG = 4
KEY = ("source", "doc_id", "size")


def source_targets(items: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, rows, target): words that the mix takes from each source.

    Sources in code point order, null last, have the given weights in turn and share all words. No
    target is above ``most_copies`` times its source; what that leaves goes to the others by weight.
    """
    sources = items.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights))
    sources = staged(sources.withColumn("place", place).withColumn("weight", weight), "sources")
    # Sources fill up in order of cap / weight. The words per weight that are left over as they do are most
    # when exactly those below their share are full.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    cap = F.col("source_size") * most_copies
    before = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max("left_over").over(everything)
    return (
        sources.withColumn("left_over", (F.sum("source_size").over(everything) - before) / rest)
        .withColumn("target", F.least(cap.cast("double"), level * F.col("weight")))
        .select("source", "source_size", "rows", "target")
    )


def _meet(held: Column, new: Column, level: int) -> Column:
    """Two documents with a fractional copy each: one becomes whole (``done``), the other goes on (``open``)."""
    p, q, a, b = held["part"], new["part"], held["words"], new["words"]
    sides = F.struct(
        F.least(a * (1 - p), b * q).alias("up"),  # words that can go to the held one
        F.least(a * p, b * (1 - q)).alias("down"),  # and to the new one
    )
    within = lambda part: F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
    item = lambda one, part: F.struct(one["doc_id"].alias("doc_id"), one["size"].alias("size"), one["words"].alias("words"), part.alias("part"))

    def moved(side: Column) -> Column:
        up = draw(held["doc_id"], new["doc_id"], F.lit(level)) * (side["up"] + side["down"]) < side["down"]
        words = F.when(up, side["up"]).otherwise(-side["down"])
        held_whole = F.when(up, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
        whole = F.when(up == held_whole, 1.0).otherwise(0.0)
        held_done = F.struct(item(held, whole).alias("done"), item(new, within(q - words / b)).alias("open"))
        new_done = F.struct(item(new, whole).alias("done"), item(held, within(p + words / a)).alias("open"))
        return F.when(held_whole, held_done).otherwise(new_done)

    return bound(sides, moved)


def _settle(items: Column, level: int) -> Column:
    """Fold a group: all its documents but one are rounded (``done``), one stays ``open``."""
    first = F.struct(F.slice(items, 1, 0).alias("done"), F.get(items, F.lit(0)).alias("open"))
    step = lambda state, new: bound(
        _meet(state["open"], new, level),
        lambda pair: F.struct(F.concat(state["done"], F.array(pair["done"])).alias("done"), pair["open"].alias("open")),
    )
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), first, step)


def _rounded(state: DataFrame, levels: int) -> DataFrame:
    """``state`` with ``more``, 0 or 1, in place of its fractions. It has the facts of a source, ``group`` and ``open``."""
    facts = [name for name in state.columns if name not in ("group", "open")]
    decided = []
    for level in range(levels):
        met = state.groupBy(*facts, "group").agg(F.sort_array(F.collect_list("open")).alias("items"))
        settled = staged(met.select(*facts, "group", _settle(F.col("items"), level).alias("state")), "mix-level")
        decided.append(settled.select(*facts, F.explode("state.done").alias("one")))
        state = settled.select(*facts, F.floor(F.col("group") / GROUP).alias("group"), F.col("state.open").alias("open"))
    whole = reduce(DataFrame.union, decided).select(*facts, "one.doc_id", "one.size", "one.words", F.col("one.part").cast("int").alias("more"))
    last = F.when(draw("open.doc_id", F.lit(-1)) < F.col("open.part"), 1).otherwise(0)
    return whole.union(state.select(*facts, "open.doc_id", "open.size", "open.words", last.alias("more")))


def plan_mix(items: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, doc_id, size, source_size, target, copies): copies of each document in the mix.

    ``items`` has source, doc_id and size in words. Rows equal in all three are one document: it has
    one row here, and all its rows get that number of copies. Reruns give the same copies.
    """
    targets = staged(source_targets(items, weights, most_copies), "targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = targets.select(
        F.col("source").alias("of"), "source_size", "target", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("part"),
        F.ceil(F.col("rows") / GROUP).alias("groups"), (LONG * F.col("source_size") / F.col("rows")).alias("ordinary"),
    )
    documents = items.groupBy(*KEY).agg(F.count("*").alias("repeats")).join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    documents = staged(documents.withColumn("words", (F.col("size") * F.col("repeats")).cast("double")), "mix-documents")
    facts = ("source", "source_size", "target", "whole", "part")
    result = (*KEY, "source_size", "target", (F.col("whole") + F.col("more")).alias("copies"))
    fractional = documents.where((F.col("part") > 0) & (F.col("size") > 0))
    levels = 1 + ceil(log(targets.agg(F.max("groups")).first()[0] or 1, GROUP) - 1e-9)

    def state(rows: DataFrame, part: Column) -> DataFrame:
        item = F.struct("doc_id", "size", "words", part.alias("part"))
        return rows.select(*facts, F.pmod(F.xxhash64("doc_id", "size"), "groups").alias("group"), item.alias("open"))

    long = _rounded(state(fractional.where("words > ordinary"), F.col("part")), levels)
    others = fractional.where("words <= ordinary")
    # The words that the long documents of a source leave open, as a share of all words in the others.
    missing = long.select("source", (F.col("words") * (F.col("part") - F.col("more"))).alias("missing"), F.lit(0.0).alias("room"))
    shift = missing.union(others.select("source", F.lit(0.0), "words")).groupBy(F.col("source").alias("of"))
    shift = staged(shift.agg((F.sum("missing") / F.greatest(F.sum("room"), F.lit(1.0))).alias("shift")), "mix-shift")
    others = others.join(shift, F.col("source").eqNullSafe(F.col("of")))
    short = _rounded(state(others, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") + F.col("shift")))), levels)
    fixed = documents.where((F.col("part") == 0) | (F.col("size") == 0)).withColumn("more", F.lit(0))
    return reduce(DataFrame.union, [rows.select(*result) for rows in (long, short, fixed)])


def sized(docs: DataFrame) -> DataFrame:
    """(source, doc_id, size) of every document; size is its number of words."""
    return docs.select("source", "doc_id", word_count(F.col("text")).alias("size"))


def _same_document(left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in KEY))


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document; ``taken`` counts its words in the mix, repeats included.

    Null texts have size 0 and a null source is one of the sources.
    """
    items = staged(sized(docs), "mix-items")
    plan = plan_mix(items, weights, most_copies)
    taken = (F.col("copies") * F.col("p.size")).alias("taken")
    return items.alias("i").join(plan.alias("p"), _same_document("i", "p")).select("i.doc_id", "i.size", "source_size", "target", taken)


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each as often as the mix takes it."""
    plan = plan_mix(staged(sized(docs), "mix-items"), weights, most_copies).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"))
    taken = rows.alias("d").join(plan.alias("p"), _same_document("d", "p"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
