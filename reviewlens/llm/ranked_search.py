"""Ranked lexical search: the best documents of a corpus for each of a set of query texts.

Documents become sparse vectors over the terms of the queries. Each task holds
the posting list of every term over a shard of documents and cuts it into blocks
of similar documents. A block's summary is the largest impact of each term among
them, so the summary's score bounds that of every document in the block. A query
skips a block only if that bound is below the score that its last kept document
has so far; all other blocks are scored in full, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged
from reviewlens.llm.word_arrays import LETTERS_AND_DIGITS

# Distinct terms of queries that are searched together; more queries take further passes over the corpus.
QUERY_TERMS = 8192
# Cells of a shard's table of documents and terms, 4 bytes each, and the documents that a block holds on average.
SHARD_CELLS = 1 << 24
BLOCK_DOCUMENTS = 32
# Dimensions in which documents are compared when a posting list is cut into blocks.
SKETCH = 32
NO_ID = (1 << 63) - 1


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters in order, A-Z lower-cased."""
    return (text or "").encode().translate(LETTERS_AND_DIGITS).split()


@dataclass
class Queries:
    """A bounded set of queries over one numbering of their terms."""

    items: list[Row] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    numbers: dict[bytes, int] = field(default_factory=dict)

    def add(self, item: Row) -> None:
        found = [self.numbers.setdefault(term, len(self.numbers)) for term in dict.fromkeys(terms_of(item["text"]))]
        self.items.append(item)
        self.terms.append(np.array(found, np.int64))


def query_sets(items: DataFrame, most_terms: int = QUERY_TERMS) -> Iterator[Queries]:
    """The items in sets of at most about ``most_terms`` distinct terms."""
    queries = Queries()
    for item in items.select("item_id", "text").toLocalIterator():
        queries.add(item)
        if len(queries.numbers) >= most_terms:
            yield queries
            queries = Queries()
    if queries.items:
        yield queries


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, times): length of each document, and how often it holds which of the numbered terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf("n_terms long, terms array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms_of(text)
            found = Counter(map(shared.value.get, words))
            found.pop(None, None)
            rows.append((len(words), list(found), list(found.values())))
        return pd.DataFrame(rows, columns=["n_terms", "terms", "times"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), count("text").alias("v")).select("doc_id", "v.*")


@dataclass
class Weights:
    """What a term and a document's length count for, from the whole corpus."""

    documents: int
    all_terms: int
    of_term: np.ndarray

    @staticmethod
    def measure(vectors: DataFrame, n_terms: int) -> Weights:
        documents, total = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = np.zeros(n_terms, np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in holding.tolist()]
        return Weights(documents, total, np.array(weight, float))

    def impacts(self, n_terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Whole-number impact (below a million) of terms that occur ``times`` in documents of ``n_terms``."""
        length = 50 + np.array([50 * n * self.documents // self.all_terms for n in n_terms.tolist()], np.int64)
        return 1_000_000_000 * times // (1000 * times + 20 * length)


class BestDocuments:
    """The highest-scoring documents that a task has met for each query, equal scores by ascending id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.scores = [np.empty(0)] * queries
        self.ids = [np.empty(0, np.int64)] * queries
        self.least = np.zeros(queries)  # a document below this score is not among the best

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.least[query])
        if not good.any():
            return
        scores, ids = np.append(self.scores[query], scores[good]), np.append(self.ids[query], ids[good])
        best = np.lexsort((ids, -scores))[: self.top]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.top:
            self.least[query] = scores[best[-1]]


def blocks_of(postings: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a posting list, similar ones side by side, and where each block starts."""
    if len(postings) <= BLOCK_DOCUMENTS:
        return postings, np.zeros(1, np.int64)
    leaders = postings[:: BLOCK_DOCUMENTS]
    nearest = np.argmax(sketches[postings] @ sketches[leaders].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return postings[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_shard(impacts: np.ndarray, ids: np.ndarray, weights: np.ndarray, terms: list[np.ndarray], best: BestDocuments) -> int:
    """Search documents (rows of ``impacts``, a column for each term) for all queries; returns how many scores were worked out."""
    asking: dict[int, list[int]] = {}
    for query, numbers in enumerate(terms):
        for term in numbers.tolist():
            asking.setdefault(term, []).append(query)
    directions = np.random.default_rng(0).standard_normal((impacts.shape[1], SKETCH), np.float32)
    sketches = impacts @ (directions * weights[:, None].astype(np.float32))
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True) + 1e-9
    seen = np.zeros((len(terms), len(ids)), bool)
    scored = 0
    # Rare terms first: they weigh most, so the scores to beat are high when the long lists come.
    for term in sorted(asking, key=lambda term: -weights[term]):
        postings = np.flatnonzero(impacts[:, term])
        if not len(postings):
            continue
        documents, starts = blocks_of(postings, sketches)
        columns = np.unique(np.concatenate([terms[query] for query in asking[term]]))
        summaries = np.maximum.reduceat(impacts[np.ix_(documents, columns)], starts, axis=0).astype(float)
        sizes = np.diff(np.append(starts, len(documents)))
        for query in asking[term]:
            own = np.searchsorted(columns, terms[query])
            bounds = summaries[:, own] @ weights[terms[query]]
            open_blocks = bounds >= best.least[query]
            chosen = documents[np.repeat(open_blocks, sizes)]
            chosen = chosen[~seen[query, chosen]]
            seen[query, chosen] = True
            scored += len(chosen)
            best.add(query, impacts[np.ix_(chosen, terms[query])].astype(float) @ weights[terms[query]], ids[chosen])
    return scored


def shards(batches: Iterator[pd.DataFrame], weights: Weights) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tables of impacts and the ids of their documents, each of a bounded size."""
    width = len(weights.of_term)
    most = max(SHARD_CELLS // width, 1)
    for batch in batches:
        for start in range(0, len(batch), most):
            part = batch.iloc[start : start + most]
            sizes = part["terms"].map(len).to_numpy()
            row = np.repeat(np.arange(len(part)), sizes)
            impacts = np.zeros((len(part), width), np.float32)
            if len(row):
                n_terms = np.repeat(part["n_terms"].to_numpy(), sizes)
                impacts[row, np.concatenate(part["terms"].to_list())] = weights.impacts(n_terms, np.concatenate(part["times"].to_list()).astype(np.int64))
            yield impacts, part["doc_id"].to_numpy()


def search_set(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score): candidates that hold the ``top`` documents of each query of the set."""
    vectors = staged(term_vectors(docs, queries.numbers), "term-vectors")
    weights = Weights.measure(vectors, len(queries.numbers))
    shared = docs.sparkSession.sparkContext.broadcast((weights, queries.terms))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, terms = shared.value
        best = BestDocuments(len(terms), top)
        for impacts, ids in shards(batches, weights):
            search_shard(impacts, ids, weights.of_term, terms, best)
        for query, (scores, ids) in enumerate(zip(best.scores, best.ids, strict=True)):
            yield pd.DataFrame({"query": query, "doc_id": ids, "score": scores.astype(np.int64)})

    return vectors.where(F.size("terms") > 0).mapInPandas(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    A document scores for each different term of the item: more for terms that few documents hold, for
    more occurrences and for a shorter document. Only scores above 0 count. Equal scores rank by ascending
    doc_id, null ids last. Null and empty texts have no terms. Repeated documents rank one after the
    other, repeated items are ranked each. Other columns are not used.
    """
    spark = docs.sparkSession
    found = []
    for queries in query_sets(items):
        if not queries.numbers:
            continue
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(queries.items)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = "PARTITION BY query ORDER BY score DESC, doc_id"
        ranked = search_set(docs, queries, top).withColumn("rank", F.expr(f"row_number() OVER ({order})")).where(F.col("rank") <= top)
        doc_id = F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", doc_id, "score"))
    if not found:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionAll, found)
