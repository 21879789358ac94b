"""Exact top-k search by inner product with ball trees.

The vectors are dealt to shards of a fixed size, each with its own ball tree. No
vector in a ball can score higher against a query than the ball's centre does
plus its radius times the query's length. A search takes the balls in order of
this bound and ends where it falls below the query's kth best score so far. That
score goes on from leaf to leaf and from shard to shard of a lane. Queries come
in blocks of a fixed size; each block meets each lane once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged

# Every lane meets every block: lanes and blocks of equal size copy the fewest rows.
SHARD_ROWS = 2048
SHARDS_PER_LANE = 4
BLOCK_QUERIES = 8192
LEAF_ROWS = 64
NOTHING = np.iinfo(np.int64).min
RESULT = "query_id long, vec_id long, score long"


class BallTree:
    """Balls over integer vectors. Leaves hold runs of ``order``; a parent comes before its children."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        spans, parents, leaves, centres, radii = [(0, len(vectors))], [0], [], [], []
        for node, (start, end) in enumerate(spans):  # grows while it is read
            rows = self.order[start:end]
            points = self.vectors[rows]
            centre = points.mean(axis=0)
            distance = np.sqrt(((points - centre) ** 2).sum(axis=1))
            centres.append(centre)
            radii.append(distance.max())
            if end - start <= LEAF_ROWS or distance.max() == 0:
                leaves += [(node, at, min(at + LEAF_ROWS, end)) for at in range(start, end, LEAF_ROWS)]
                continue
            one = points[distance.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            self.order[start:end] = rows[np.argsort(points @ (other - one), kind="stable")]
            middle = (start + end) // 2
            spans += [(start, middle), (middle, end)]
            parents += [node, node]
        self.parents, self.leaves = parents, leaves
        self.centres, self.radii = np.array(centres), np.array(radii)

    def leaf_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score that each leaf can hold for each query: the least bound on the way down to it."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        bounds = queries @ self.centres.T + lengths[:, None] * self.radii
        bounds += 1e-9 * (1 + np.abs(bounds))  # never below the true value by rounding
        for node in range(1, len(self.parents)):
            np.minimum(bounds[:, node], bounds[:, self.parents[node]], out=bounds[:, node])
        return bounds[:, [node for node, _, _ in self.leaves]]


class Best:
    """The k best (score, id) of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors = ids, vectors
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one shard."""
        tree = BallTree(vectors)
        queries = self.vectors.astype(np.float64)
        size = max(np.abs(vectors).max(initial=0), np.abs(self.vectors).max(initial=0))
        exact = size**2 * max(vectors.shape[1], 1) < 2**53  # sums of such products are exact in floating point
        bounds = tree.leaf_bounds(queries)
        ranked = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, ranked, axis=1)
        start, width = 0, 1
        while start < ranked.shape[1]:
            # Each wave takes the next best leaves of every query that can still gain, twice as many as before.
            open_leaf = bounds[:, start : start + width] >= self.scores[:, -1:]
            query, place = np.nonzero(open_leaf)
            if not query.size:
                return
            leaf = ranked[query, start + place]
            by_leaf = np.argsort(leaf, kind="stable")
            for number, part in groupby(by_leaf.tolist(), key=leaf.__getitem__):
                _, first, last = tree.leaves[number]
                rows, asking = tree.order[first:last], query[list(part)]
                if exact:
                    scores = (queries[asking] @ tree.vectors[rows].T).astype(np.int64)
                else:
                    scores = self.vectors[asking] @ vectors[rows].T
                self.offer(asking, scores, ids[rows])
            start, width = start + width, 2 * width

    def offer(self, asking: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(self.ids[asking][:, None] == ids, NOTHING, scores)
        gains = (scores >= self.scores[asking, -1:]).any(axis=1)
        asking, scores = asking[gains], scores[gains]
        scores = np.concatenate([self.scores[asking], scores], axis=1)
        found = np.concatenate([self.found[asking], np.broadcast_to(ids, (len(asking), len(ids)))], axis=1)
        best = np.lexsort((found, ~scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[asking] = np.take_along_axis(scores, best, axis=1)
        self.found[asking] = np.take_along_axis(found, best, axis=1)

    def rows(self) -> pd.DataFrame:
        query, place = np.nonzero(self.scores != NOTHING)
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": self.found[query, place], "score": self.scores[query, place]})


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component. Vectors that are null or hold a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))


def search_top(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all vectors of another id.

    ``vectors`` has vec_id and integer ``vector``; ``is_query`` is the condition that picks the queries.
    Ties go to the smaller vec_id, and a query with fewer partners has fewer rows. Vectors of different
    length compare as if filled up with zeros. Rows that repeat a vec_id are separate candidates; as a
    query the id asks once, with the smallest of its vectors.
    """
    vectors = staged(vectors.withColumn("asks", F.expr(is_query)), "integer-vectors")
    count, queries, width = vectors.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    lanes = max(1, -(-count // (SHARD_ROWS * SHARDS_PER_LANE)))
    blocks = max(1, -(-queries // BLOCK_QUERIES))
    spread = lambda parts, salt: F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    shard = spread(lanes * SHARDS_PER_LANE, 0)
    stored = vectors.select(
        "vec_id", "vector", shard.alias("shard"), F.pmod(shard, F.lit(lanes)).alias("lane"), every(blocks).alias("block")
    )
    asked = vectors.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        "vec_id", "vector", F.lit(-1).cast("long").alias("shard"), every(lanes).alias("lane"), spread(blocks, 1).alias("block")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for (_, _, shard), rows in _runs(batches, ["lane", "block", "shard"]):
            ids, matrix = rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"], width)
            if shard < 0:  # the queries of a block come before the shards of the lane
                if best is not None:
                    yield best.rows()
                best = Best(ids, matrix, k)
                cell = rows.iloc[0][["lane", "block"]].tolist()
            elif best is not None and cell == rows.iloc[0][["lane", "block"]].tolist():
                best.search(ids, matrix)
        if best is not None:
            yield best.rows()

    met = stored.unionByName(asked).repartition("lane", "block").sortWithinPartitions("lane", "block", "shard").mapInPandas(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive rows with equal keys, over the borders of batches."""
    held: list[pd.DataFrame] = []
    held_key = None
    for batch in batches:
        starts = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            part = batch.iloc[start:end]
            key = tuple(part.iloc[0][keys])
            if key != held_key and held:
                yield held_key, pd.concat(held, ignore_index=True)
                held = []
            held_key = key
            held.append(part)
    if held:
        yield held_key, pd.concat(held, ignore_index=True)
