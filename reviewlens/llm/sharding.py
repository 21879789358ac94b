"""Shards of near equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together. A
sample of these keys, drawn in proportion to document sizes, gives the
boundaries of many small ranges. Ranges that turn out overfull, as a text with
very many copies makes them, are subdivided by document into cells. The ranges
are then dealt to the shards, the largest first, each to the shard that is least
full; only a range that would fill half a shard is dealt cell by cell.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.expressions import draw
from reviewlens.llm.staging import staged

RANGES_PER_SHARD = 64
# A range is numbered in one task, so more rows make more ranges.
ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 20
OVERFULL = 2.0
ROW_BYTES = 8


@dataclass(frozen=True)
class Ranges:
    """``borders`` are the first keys of all ranges but the first; ``parts`` says into how many cells each is cut."""

    borders: np.ndarray
    parts: np.ndarray

    def cell(self, key: Column, within: Column) -> Column:
        """Number of the cell that a key falls in; ``within`` spreads the rows of a subdivided range."""
        borders, parts = self.borders, self.parts
        first = np.cumsum(parts) - parts

        @F.pandas_udf("long")
        def place(keys: pd.Series, spread: pd.Series) -> pd.Series:
            found = np.searchsorted(borders, keys.to_numpy(), side="right")
            return pd.Series(first[found] + (spread.to_numpy() * parts[found]).astype(np.int64))

        return place(key, within)


def choose_borders(sample: np.ndarray, n_ranges: int) -> np.ndarray:
    """Quantiles of the sampled keys. A key that fills more than one range gets a range of its own."""
    if not sample.size:
        return np.empty(0, np.int64)
    chosen = np.sort(sample)[np.arange(1, n_ranges) * sample.size // n_ranges]
    borders, times = np.unique(chosen, return_counts=True)
    heavy = borders[(times > 1) & (borders < np.iinfo(np.int64).max)]
    return np.union1d(borders, heavy + 1)


def deal(sizes: dict[int, int], ranges: dict[int, int], n_shards: int) -> dict[int, int]:
    """Shard of each cell: the largest range first, always to the shard with the fewest bytes.

    ``ranges`` names the range that a cell is a part of.
    """
    totals: dict[int, int] = defaultdict(int)
    for cell, size in sizes.items():
        totals[ranges[cell]] += size
    half = sum(sizes.values()) / n_shards / 2
    units: dict[tuple[int, int], list[int]] = defaultdict(list)
    for cell in sorted(sizes):
        units[ranges[cell], cell if totals[ranges[cell]] > half else -1].append(cell)
    fill = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for size, _, cells in sorted((-sum(map(sizes.__getitem__, cells)), unit, cells) for unit, cells in units.items()):
        total, shard = heapq.heappop(fill)
        placed |= dict.fromkeys(cells, shard)
        heapq.heappush(fill, (total - size, shard))
    return placed


def shard_documents(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    ``size`` is the text's UTF-8 length plus 8 (8 for a null text), and the shards have near equal sums
    of it: the law is ``bytes``. Copies of a text share a shard unless they would fill half of one.
    Slots number the rows of a shard without gaps from 0. A null text has the checksum of no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            draw("doc_id", F.lit(1)).alias("within"),
        ),
        "sized-documents",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_ranges = max(n_shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE)
    # A document stands in the sample as often as its share of all bytes asks for.
    times = F.col("size") * (n_ranges * SAMPLES_PER_RANGE / max(total, 1))
    copies = F.floor(times + draw("doc_id", F.lit(2))).cast("int")
    sample = rows.select("key", copies.alias("copies")).where("copies > 0").toPandas()
    borders = choose_borders(np.repeat(sample["key"].to_numpy(np.int64), sample["copies"].to_numpy(np.int64)), n_ranges)

    whole = Ranges(borders, np.ones(len(borders) + 1, np.int64))
    parts = whole.parts.copy()
    for row in rows.groupBy(whole.cell(F.col("key"), F.col("within")).alias("cell")).agg(F.sum("size"), F.count("*")).collect():
        fair = max(row[1] * n_ranges / total, row[2] / ROWS_PER_RANGE)
        parts[row[0]] = int(np.ceil(fair)) if fair > OVERFULL and row[2] > 1 else 1
    placed = staged(rows.withColumn("cell", Ranges(borders, parts).cell(F.col("key"), F.col("within"))), "placed-documents")

    cells = placed.groupBy("cell").agg(F.sum("size"), F.count("*")).collect()  # one row for each range, not for each document
    ranges = np.repeat(np.arange(len(parts)), parts)
    shards = deal({row[0]: row[1] for row in cells}, {row[0]: int(ranges[row[0]]) for row in cells}, n_shards)
    filled, table = [0] * n_shards, []
    for cell, _, n_rows in sorted(cells):
        table.append((cell, shards[cell], filled[shards[cell]]))
        filled[shards[cell]] += n_rows
    places = docs.sparkSession.createDataFrame(table, "cell long, shard int, first_slot long")
    number = F.row_number().over(Window.partitionBy("cell").orderBy("key", "doc_id", "size"))
    return (
        placed.withColumn("number", number)
        .join(places, "cell")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
