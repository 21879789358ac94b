"""Near-duplicate texts by SimHash: fingerprints, links between them through BK-trees, and connected groups.

Equal texts share a fingerprint, so all work is on distinct fingerprints. Two
fingerprints within the bit distance agree in some blocks of their bits; each
choice of blocks makes one key, and fingerprints with an equal key form a
shard. A BK-tree of each shard keys the children of a node by their distance to
it, and a search follows only the edges within the radius. Shards above a fixed
size are cut into parts, and every part searches the tree of every other, so
none grows with the largest group of copies. The trees of a task are built and
searched together, level by level, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.expressions import free_name
from reviewlens.llm.staging import staged

# Bits of a fingerprint are cut into this many blocks; more blocks make more, but smaller shards.
BLOCKS = 6
# Fingerprints of a shard that one tree holds; larger shards are cut into parts.
TREE_SIZE = 4096
# Rows of whole shards that a task gathers before it builds their trees, and pairs it compares at once.
BATCH_ROWS = 100_000
BATCH_PAIRS = 2_000_000
# Parts over which the rows of one item or group are dealt when their smallest value is found.
KEY_SPREAD = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text over the XXH64 of its word shingles, as a signed 64-bit integer.

    Only A-Z are lower-cased; words end at ASCII white space. A shorter text is one shingle, a text
    without words has fingerprint 0. A bit is set if more than half of the shingles' hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words + 1, 1)
    stops = ends[min(shingle_words, len(words)) - 1 :] - 1
    pieces = map(joined.__getitem__, map(slice, starts[:last].tolist(), stops.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.dtype("<u8"), last)
    counts = np.zeros(64, np.int64)
    for block in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[block : block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (long) of each whole text; null texts have fingerprint 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(F.col(text)))


def block_keys(fingerprint: Column, distance: int, blocks: int) -> Column:
    """Keys such that fingerprints within ``distance`` bits share at least one of them."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - distance)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


class BkForest:
    """BK-trees of many shards in one set of arrays. Values are distinct within a tree."""

    def __init__(self, tree: np.ndarray, values: np.ndarray):
        self.values = values
        self.trees, self.roots = np.unique(tree, return_index=True)
        anchor = self.roots[np.searchsorted(self.trees, tree)]
        waiting = np.flatnonzero(anchor != np.arange(len(values)))
        slots, children = [], []
        while waiting.size:  # each round hangs one child on every distance that is still free at its node
            slot = anchor[waiting] * 65 + np.bitwise_count(values[waiting] ^ values[anchor[waiting]])
            taken, first, place = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(waiting[first])
            anchor[waiting] = waiting[first][place]
            waiting = np.delete(waiting, first)
        self.slots = np.concatenate([*slots, np.empty(0, np.int64)]).astype(np.int64)
        self.children = np.concatenate([*children, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(self.slots)
        self.slots, self.children = self.slots[order], self.children[order]

    def within(self, tree: np.ndarray, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``wanted``, node) at most ``radius`` bits apart, level by level."""
        at = np.minimum(np.searchsorted(self.trees, tree), len(self.trees) - 1)
        query = np.flatnonzero(self.trees[at] == tree)
        node = self.roots[at[query]]
        while query.size:
            distance = np.bitwise_count(wanted[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.slots, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.slots, node * 65 + np.minimum(distance + radius, 64), side="right")
            width = high - low
            query = np.repeat(query, width)
            node = self.children[np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())]


def merge_labels(parent: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Join the groups of linked items; ``parent`` names each item's group by its smallest member."""
    while True:
        a, b = parent[one], parent[two]
        apart = a != b
        if not apart.any():
            return
        one, two, a, b = one[apart], two[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, higher := parent[parent]):
            parent[:] = higher


def shard_links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect all fingerprints of these shards which searches of their trees connect.

    One link for each fingerprint that has a smaller one in its group, not one for each pair.
    """
    tree = rows["shard"].to_numpy()
    values = rows["fingerprint"].to_numpy().view(np.uint64)
    held, asks = rows["held"].to_numpy(), rows["asks"].to_numpy()
    nodes, wanted = np.flatnonzero(held), np.flatnonzero(asks)
    forest = BkForest(tree[nodes], values[nodes])
    sizes = np.unique(tree[nodes], return_counts=True)[1]
    parent = np.arange(len(rows))
    cost = np.cumsum(sizes[np.minimum(np.searchsorted(forest.trees, tree[wanted]), len(sizes) - 1)])
    for part in np.split(wanted, np.flatnonzero(np.diff(cost // BATCH_PAIRS)) + 1):
        for query, node in forest.within(tree[part], values[part], distance):
            merge_labels(parent, part[query], nodes[node])
    linked = np.flatnonzero(parent != np.arange(len(rows)))
    return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[parent[linked]].view(np.int64)})


def near_links(prints: DataFrame, distance: int, blocks: int = BLOCKS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``distance`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``. Two of them are in one connected group of the
    result exactly if steps of at most ``distance`` bits lead from one to the other.
    """
    keyed = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), distance, blocks)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"))
    large = staged(sizes.where(F.col("size") > tree_size), "large-shards")
    parts = F.coalesce(F.ceil(F.col("size") / tree_size), F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    # A part holds the tree in its own row of cells and searches the trees of the parts before it.
    cells = (
        keyed.join(large, "key", "left")
        .select("key", "fingerprint", parts.cast("int").alias("parts"))
        .select("key", "fingerprint", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("shard"),
            "fingerprint",
            (F.col("part") <= F.col("other")).alias("held"),
            (F.col("part") >= F.col("other")).alias("asks"),
        )
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if len(rows) < BATCH_ROWS:
                rest = rows
                continue
            open_from = int(np.searchsorted(rows["shard"].to_numpy(), rows["shard"].iloc[-1]))
            rest = rows.iloc[open_from:].reset_index(drop=True)
            if open_from:
                yield shard_links(rows.iloc[:open_from].reset_index(drop=True), distance)
        if rest is not None and len(rest):
            yield shard_links(rest, distance)

    return cells.repartition("shard").sortWithinPartitions("shard").mapInPandas(links, "a long, b long").distinct()


def with_least(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` and ``least``: the smallest ``value`` among all rows with the same ``key``.

    One key may hold a third of all rows, so its rows are dealt over ``KEY_SPREAD`` parts. Each part
    finds its own smallest value first, and only these meet by key.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(value), F.lit(KEY_SPREAD)))
    parts = dealt.groupBy(key, "part").agg(F.min(value).alias("least"))
    parts = parts.withColumn("least", F.min("least").over(Window.partitionBy(key)))
    return dealt.join(parts, [key, "part"]).drop("part")


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, root) for the linked items of ``links`` (a, b): root is the smallest item of the connected group.

    Roots themselves have no row.
    Each round hangs every item's larger neighbours, then its smaller ones, on its smallest neighbour
    until only stars are left. Rounds are staged, so a lost executor repeats one round at most.
    """

    def hung(pairs: DataFrame) -> DataFrame:
        return with_least(pairs, "a", "b").withColumn("least", F.least("a", "least"))

    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = hung(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = hung(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
        edges = staged(small.where("a != b").distinct(), "links")


def with_roots(prints: DataFrame, distance: int) -> DataFrame:
    """``prints``, with distinct values in ``fingerprint``, and ``root``: the smallest fingerprint of the connected group."""
    prints = staged(prints, "distinct-fingerprints")
    groups = connected_groups(near_links(prints, distance)).withColumnRenamed("member", "fingerprint")
    placed = prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return staged(placed, "placed-fingerprints")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance`` differing bits reach,
    the document's own included. Texts without words have fingerprint 0 and link like any other.
    Repeated rows stay repeated; a group without any doc_id has a null component.
    """
    marked = staged(with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    placed = with_roots(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), distance)
    labels = with_least(placed, "root", "first_id").select("fingerprint", F.col("least").alias("component_id"))
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def file_backed(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows have a position in a file, else a staged copy."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return staged(docs, "documents")


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Exactly one row of ``docs`` for each near-duplicate group: one with the group's smallest doc_id.

    Null doc_ids come last. A row is known by its file and its place there, so of repeated rows with one
    doc_id a single one stays. All columns are kept, whatever their names.
    """
    docs = file_backed(docs)
    position = F.struct("_metadata.file_path", "_metadata.row_index")
    marked = with_fingerprints(docs.select("doc_id", "text", position.alias("position")), shingle_words).select(
        "fingerprint", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "position").alias("row")
    )
    placed = with_roots(marked.groupBy("fingerprint").agg(F.min("row").alias("row")), distance)
    name = free_name(docs, "position")
    kept = staged(placed.groupBy("root").agg(F.min("row").alias("row")).select(F.col("row.position").alias(name)), "kept-rows")
    # The kept rows grow with the corpus, so they are never broadcast.
    return docs.withColumn(name, position).join(kept.hint("merge"), name, "left_semi").select(*[F.col(f"`{column}`") for column in docs.columns])
