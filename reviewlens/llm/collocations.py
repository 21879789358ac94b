"""Phrases whose words occur together more often than by chance, counted on a weighted de Bruijn graph.

The nodes are runs of words and the edges the longest runs, each joining the
two nodes that overlap in it. Only edges are counted in the corpus, besides the
nodes at which pieces of text end. The count of every shorter phrase is the flow
through its node: the edges that leave it plus the pieces that end there. A node
whose whole flow runs along one edge is part of a longer phrase and merged into it.

A phrase is only as frequent as its rarest pair of words. So the text is first cut
between rare pairs, which leaves all counts of frequent phrases as they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged
from reviewlens.llm.word_arrays import WordArrays, byte_table, hash_set, in_set, mixed, text_stretches, word_arrays

PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Words are runs of anything but spaces and tabs within a piece.
PIECES = byte_table(PIECE_BREAKS, bytes(byte for byte in range(128) if byte not in b" \t"))


def language_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, WordArrays]]:
    """The words of each language of each batch; its hashes differ from those of the same words elsewhere."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            own = mixed(np.frombuffer(lang.encode().ljust(-(-len(lang.encode()) // 8) * 8), np.uint64)).sum()
            listed = texts.tolist()
            for part in text_stretches(listed):
                laid = word_arrays(listed[part], PIECES)
                laid.hashes = laid.hashes ^ own
                yield lang, laid


def pair_hashes(laid: WordArrays) -> tuple[np.ndarray, np.ndarray]:
    """Which words have a right neighbour in their piece, and the hash of each two words in a row."""
    return laid.piece[:-1] == laid.piece[1:], laid.grams(2)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """The set of word pairs that occur at least ``least`` times in their language.

    Pairs are counted by 32 bits of their hash. Some rarer pairs may get in, which costs time but changes no count.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, laid in language_parts(batches):
            beside, pairs = pair_hashes(laid)
            found, times = np.unique(pairs[beside].astype(np.uint32), return_counts=True)
            yield pd.DataFrame({"pair": found.view(np.int32), "times": times})

    total = texts.mapInPandas(counts, "pair int, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    return hash_set(total.where(F.col("times") >= least), "pair")


def path_parts(laid: WordArrays, pairs: np.ndarray, longest: int) -> Counter[bytes]:
    """Edges (phrases of ``longest`` words) and end nodes (shorter phrases) of the paths that frequent pairs form."""
    if not laid.words:
        return Counter()
    beside, hashes = pair_hashes(laid)
    linked = np.append(beside & in_set(pairs, hashes), False)
    # Links in a row up to each word, as far as an edge can use them.
    behind = np.zeros(len(linked), np.int64)
    for _ in range(longest - 1):
        behind[1:] = np.where(linked[:-1], np.minimum(behind[:-1] + 1, longest - 1), 0)
    found = Counter(compress(laid.words, (~linked & (behind == 0)).tolist()))
    for last in np.flatnonzero(behind == longest - 1).tolist():
        found[b" ".join(laid.words[last - longest + 1 : last + 1])] += 1
    ends = np.flatnonzero(~linked & (behind > 0))
    for last, links in zip(ends.tolist(), np.minimum(behind[ends], longest - 2).tolist(), strict=True):
        found[b" ".join(laid.words[last - links : last + 1])] += 1
    return found


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, length, phrase, times) of all phrases up to ``longest`` words that only hold frequent pairs.

    The phrase of length 0 counts all words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, laid in language_parts(batches):
            found = path_parts(laid, shared.value, longest)
            yield pd.DataFrame({"lang": lang, "phrase": [phrase.decode() for phrase in found], "times": list(found.values())})

    counted = texts.mapInPandas(parts, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    parts_found = staged(counted.withColumn("length", F.size(F.split("phrase", " "))), "phrase-edges")
    ends = parts_found.where(F.col("length") < longest)
    levels = [parts_found.where(F.col("length") == longest).select("lang", "length", "phrase", "times")]
    for size in range(longest - 1, -1, -1):
        leaving = levels[-1].select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "times")
        ending = ends.where(F.col("length") >= size).select("lang", F.substring_index("phrase", " ", -size).alias("phrase"), "times")
        flow = (leaving.unionAll(ending) if size else leaving).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
        levels.append(staged(flow.select("lang", F.lit(size).alias("length"), "phrase", "times"), "phrase-flow"))
    return reduce(DataFrame.unionAll, levels)


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang) by how much their words attract each other.

    Returns lang, rank, phrase, ``a`` (its count), ``l`` and ``r`` (the counts of its two parts at the weakest cut), ``n``
    (all words of the language) and ``score``: the whole part of 1000 * a * n / (l * r). Phrases have 2 to
    ``longest`` words of one piece and occur ``least`` times or more; one that always is part of the same longer
    phrase is left out. Null languages are ``und``, null texts have no words, repeated rows count again.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    frequent_phrases = phrase_counts(texts, longest, least).where((F.col("times") >= least) | (F.col("length") == 0))
    return rank_phrases(staged(frequent_phrases, "phrase-counts"), top)


def rank_phrases(counts: DataFrame, top: int) -> DataFrame:
    """The result of ``mine_phrases`` from the counts (lang, length, phrase, times) of all frequent phrases."""
    # The largest flow with which a phrase goes on to the right or to the left.
    neighbours = F.expr("explode(array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)))")
    longer = counts.where("length > 2").select("lang", "times", neighbours.alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("times").alias("onward"))
    phrases = counts.where("length > 1").join(longer, ["lang", "phrase"], "left").where("onward is null or onward < times")
    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"), "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - length)").alias("rest"),
    )
    totals = counts.where("length = 0").select("lang", F.col("times").alias("n"))
    parts = counts.where("length > 0")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000BD * a * n) div (cast(l as decimal(19, 0)) * r)"))
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weak"))
    # A first cut within shares of a language leaves few rows for the task that ranks it.
    for share in (F.pmod(F.xxhash64("phrase"), F.lit(64)), F.lit(0)):
        order = Window.partitionBy("lang", share).orderBy(F.desc("weak.score"), F.desc("a"), "phrase")
        weakest = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return weakest.select("lang", "rank", "phrase", "a", "weak.l", "weak.r", "n", "weak.score")
