"""Passages of test items in documents, found by winnowing.

Of every window of neighbouring word runs only the one with the smallest hash
is kept as a fingerprint, from documents and items alike. Any passage as long
as the guaranteed span holds a whole window, so both sides keep the same
fingerprint of it, and a join finds it. Each hit is then extended word by word
to both sides and counts if the shared passage has the full span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged
from reviewlens.llm.word_arrays import LETTERS_AND_DIGITS, WordArrays, common_start, hash_set, in_set, text_stretches, word_arrays

MARK = "struct<span int, hash long, at long, before string, after string>"


def gram_length(span: int) -> int:
    """Words in a fingerprinted run: half the span, so that a window of runs covers the rest."""
    return (span + 1) // 2


def kept_grams(laid: WordArrays, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the word runs that are smallest in a window inside one text."""
    length = gram_length(span)
    width = span - length + 1
    hashes = laid.grams(length)
    windows = len(hashes) - width + 1
    if windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = np.minimum.reduce([hashes[i : i + windows] for i in range(width)])
    whole = laid.text[:windows] == laid.text[span - 1 :]
    kept = np.zeros(len(hashes), bool)
    for i in range(width):
        kept[i : i + windows] |= whole & (hashes[i : i + windows] == least)
    at = np.flatnonzero(kept)
    return at, hashes[at]


def winnow(texts: list[str | None], spans: list[int] | None, longest: int, wanted: np.ndarray | None) -> pd.DataFrame:
    """Number of words and fingerprints of each text.

    ``spans`` are the guaranteed spans to look for; without them each text has its own: ``longest``, or all
    its words if it has fewer. Fingerprints outside the set ``wanted`` are left out. A fingerprint carries
    the words that a passage of the span can hold around it, those before it nearest first.
    """
    counts, marks = np.zeros(len(texts), np.int64), [[] for _ in texts]
    for part in text_stretches(texts):
        laid = word_arrays(texts[part], LETTERS_AND_DIGITS)
        sizes = np.bincount(laid.text, minlength=part.stop - part.start)
        counts[part] = sizes
        first = np.cumsum(sizes) - sizes
        own = np.minimum(sizes, longest)
        for span in spans if spans is not None else np.unique(own[own > 0]).tolist():
            at, hashes = kept_grams(laid, span)
            chosen = in_set(wanted, hashes) if wanted is not None else np.ones(len(at), bool)
            if spans is None:
                chosen &= own[laid.text[at]] == span
            for place, value in zip(at[chosen].tolist(), hashes[chosen].view(np.int64).tolist(), strict=True):
                text = int(laid.text[place])
                start, stop = int(first[text]), int(first[text] + sizes[text])
                before = laid.words[max(place - span + gram_length(span), start) : place]
                after = laid.words[place : min(place + span, stop)]
                marks[part.start + text].append({
                    "span": span, "hash": value, "at": place - start,
                    "before": b" ".join(reversed(before)).decode(), "after": b" ".join(after).decode(),
                })
    return pd.DataFrame({"n_words": counts, "marks": marks})


def with_marks(rows: DataFrame, text: str, longest: int, spans: list[int] | None = None, wanted: np.ndarray | None = None) -> Column:
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    @F.pandas_udf(f"n_words long, marks array<{MARK}>")
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        return winnow(texts.tolist(), spans, longest, shared.value)

    return fingerprints(rows[text])


def words_of(text: str) -> Column:
    return F.array_remove(F.split(text, " "), "")


def shared_passages(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the passages it shares with ``items`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``spans`` (word positions [first, stop) of the shared passages, merged where they
    overlap or touch) and ``item_ids`` (as strings, sorted). A passage is ``span`` words in a row, or a whole item of fewer.
    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased. Null and
    empty texts have no words and no passages; repeated rows stay repeated. Other columns are not used.
    """
    listed = items.select("item_id", with_marks(items, "text", span).alias("found"))
    listed = staged(listed.select("item_id", F.explode("found.marks").alias("mark")).select("item_id", "mark.*"), "item-fingerprints")
    spans = [row["span"] for row in listed.select("span").distinct().collect()]
    found = docs.select("doc_id", with_marks(docs, "text", span, sorted(spans), hash_set(listed, "hash")).alias("found"))
    rows = staged(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"), "document-fingerprints")

    theirs = listed.select("item_id", "span", "hash", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    met = rows.select("row", F.explode("marks").alias("mark")).select("row", "mark.*").join(theirs, ["span", "hash"])
    back = common_start(words_of("before"), words_of("item_before"))
    ahead = common_start(words_of("after"), words_of("item_after"))
    hits = (
        met.select("row", "item_id", "span", "at", back.alias("back"), ahead.alias("ahead"))
        .where(F.col("back") + F.col("ahead") >= F.col("span"))
        .select("row", "item_id", (F.col("at") - F.col("back")).alias("first"), (F.col("at") + F.col("ahead")).alias("stop"))
    )
    hits = staged(hits.distinct(), "shared-passages")
    named = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        rows.select("row", "doc_id", "n_words").join(merged_spans(hits), "row", "left").join(named, "row", "left")
        .select("doc_id", "n_words", *[F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")])
    )


def merged_spans(hits: DataFrame) -> DataFrame:
    """(row, spans): the ranges [first, stop) of each row, those that overlap or touch as one, in order."""
    before = "PARTITION BY row ORDER BY first, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    ranges = hits.select("row", "first", "stop").distinct()
    ranges = ranges.withColumn("apart", F.expr(f"coalesce(first > max(stop) OVER ({before} 1 PRECEDING), true)"))
    ranges = ranges.withColumn("island", F.expr(f"sum(int(apart)) OVER ({before} CURRENT ROW)"))
    merged = ranges.groupBy("row", "island").agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    return merged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("spans"))
