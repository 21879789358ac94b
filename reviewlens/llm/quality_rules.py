"""Learned decision lists for text quality: ordered rules over document statistics.

Rules come by sequential covering. A rule grows by the threshold condition that
best separates low-quality documents among those it covers, loses conditions
that do not hold up on rows kept aside, and takes its documents out before the
next rule. The result is an ordered conditional expression that people can read.
Counts for every choice are Spark aggregations over all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import OTHER_SPACES, WORD, bound, without, word_list
from reviewlens.llm.staging import staged

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
#: Ratios that conditions are set on, by name, from the counts of ``document_counts``.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_letter": "n_capitals / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_window_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def _words_in_repeated_windows(words: Column) -> Column:
    """Number of words that lie in a window of ``WINDOW`` words found at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

        def repeated(rows: Column) -> Column:
            same = lambda row, other: F.coalesce(F.get(rows, other)["window"] == row["window"], F.lit(False))
            return F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))

        places = F.sort_array(F.transform(bound(ordered, repeated), lambda row: row["at"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        add = lambda sofar, at: F.struct(
            (sofar["total"] + at + WINDOW - F.greatest(at, sofar["end"])).alias("total"), (at + WINDOW).alias("end")
        )
        return F.aggregate(places, start, add, lambda sofar: sofar["total"])

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    # Sorting is only for texts that do repeat a window.
    count = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)
    return F.when(F.size(words) < WINDOW, 0).otherwise(bound(windows(words), count))


def document_counts(docs: DataFrame) -> DataFrame:
    """(doc_id and counts) of every whole text; a null text counts as empty.

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols`` (``SYMBOLS``), ``n_capitals``,
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_distinct_words`` and
    ``n_repeat_words`` (words in five-word windows that the text repeats).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    hashed = lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct_words"),
        _words_in_repeated_windows(words).alias("n_repeat_words"),
    )
    counted = docs.select(
        "doc_id",
        bound(F.transform(word_list(text), lambda word: F.xxhash64(word)), hashed).alias("words"),
        F.char_length(without(text, " " + OTHER_SPACES)).alias("word_chars"),
        (F.char_length(text) - F.char_length(without(text, SYMBOLS))).alias("n_symbols"),
        (F.char_length(text) - F.char_length(without(text, CAPITALS))).alias("n_capitals"),
        bound(lines, lambda kept: F.struct(F.size(kept).alias("n_lines"), F.size(F.array_distinct(kept)).alias("different"))).alias("lines"),
    )
    duplicates = F.col("lines.n_lines") - F.col("lines.different")
    flat = counted.select("*", "words.*", "lines.n_lines", duplicates.alias("n_dup_lines"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_distinct_words")
    return flat.select("doc_id", *[F.col(name).cast("long").alias(name) for name in names])


@dataclass(frozen=True)
class Condition:
    """``ratio`` lies above (or not above) ``threshold``."""

    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(RATIOS[self.ratio])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (condition.column() for condition in rule), F.lit(True))


def _thresholds(labelled: DataFrame, steps: int) -> dict[str, list[float]]:
    """Candidate thresholds of each ratio: quantiles of the low-quality rows and of the others."""
    shares = [i / steps for i in range(steps + 1)]
    rows = labelled.groupBy("low").agg(*[F.percentile_approx(F.expr(RATIOS[name]), shares, 1000).alias(name) for name in RATIOS]).collect()
    return {name: sorted({value for row in rows for value in row[name]}) for name in RATIOS}


def _with_bins(rows: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    """``rows`` with ``bins``: for each ratio, how many of its thresholds the row exceeds."""

    def exceeded(ratio: Column, values: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, values)), lambda threshold: ratio > threshold))

    return rows.withColumn("bins", F.array(*[exceeded(F.expr(RATIOS[name]), values) for name, values in thresholds.items()]))


def _condition_counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[np.ndarray, dict[Condition, np.ndarray]]:
    """Counts [aside or not, low or not] of all rows, and of those that each possible condition covers, in one pass."""
    found = rows.select("aside", "low", F.posexplode("bins").alias("ratio", "bin")).groupBy("aside", "low", "ratio", "bin").count()
    tables = [np.zeros((len(values) + 1, 2, 2), np.int64) for values in thresholds.values()]
    for row in found.collect():  # one row for each bin, whatever the number of documents
        tables[row["ratio"]][row["bin"], int(row["aside"]), int(row["low"])] = row["count"]
    covered = {}
    for (name, values), table in zip(thresholds.items(), tables, strict=True):
        for place, value in enumerate(values):
            covered[Condition(name, True, value)] = table[place + 1 :].sum(axis=0)
            covered[Condition(name, False, value)] = table[: place + 1].sum(axis=0)
    return tables[0].sum(axis=0), covered


def _precision(counts: np.ndarray) -> float:
    """Share of low-quality rows, drawn towards a half where there are few rows."""
    return (counts[1] + 1) / (counts.sum() + 2)


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 10,
    max_conditions: int = 3,
    steps: int = 12,
    least_precision: float = 0.8,
    least_rows: int = 5,
) -> list[Rule]:
    """Ordered rules for low-quality documents from counts with a boolean ``low`` and a doc_id.

    Learning ends when no further rule reaches ``least_precision`` with ``least_rows`` low-quality
    documents, so without labels, or with labels of one kind, the list is empty.
    """
    labelled = staged(labelled.withColumn("aside", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-counts")
    thresholds = _thresholds(labelled, steps)
    if not any(thresholds.values()):
        return []
    rows = staged(_with_bins(labelled, thresholds), "labelled-bins")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = reduce(lambda rest, rule: rest.where(~covers(rule)), rules, rows)
        rule: Rule = ()
        grown: list[tuple[Rule, np.ndarray]] = []
        while len(rule) < max_conditions:
            counts, covered = _condition_counts(left.where(covers(rule)), thresholds)
            start = log2(_precision(counts[0]))
            gain = lambda c: covered[c][0][1] * (log2(_precision(covered[c][0])) - start)
            best = max(covered, key=gain)
            if gain(best) <= 0:
                break
            rule = (*rule, best)
            grown.append((rule, covered[best]))
            if not covered[best][0][0]:
                break
        if not grown:
            break
        # Of the rule and its shorter forms, the one that does best on the rows kept aside stays.
        rule, counts = max(grown, key=lambda found: (_precision(found[1][1]), -len(found[0])))
        if counts[:, 1].sum() < least_rows or _precision(counts.sum(axis=0)) < least_precision:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: the first rule that covers a document drops it."""
    if not rules:
        return F.lit(True)
    choice = F.when(covers(rules[0]), False)
    for rule in rules[1:]:
        choice = choice.when(covers(rule), False)
    return choice.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Counts of every document, ``base_failed`` and ``kept``.

    A document fails the base check with fewer than ``least_words`` words or more than
    ``most_repeated`` percent of its words in repeated windows. The others are judged by rules
    learned from ``labels`` (doc_id, quality 0 or 1). Null texts count as empty and fail.
    """
    counts = staged(
        document_counts(docs).withColumn(
            "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
        ),
        "document-counts",
    )
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("low"))
    rules = learn_rules(counts.where("not base_failed").join(known, "doc_id"))
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(rules))
