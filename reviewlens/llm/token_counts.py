"""Token counts of texts under a byte-level BPE vocabulary, without making any token ids.

Each word is a linked list of symbols and a heap of its mergeable neighbours.
The pair of lowest rank is popped and merged until none is left; the count is
the number of initial symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.splitting import split_words

# Words whose count a task keeps; beyond it the store starts afresh.
KEPT_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizers library does for one tokenizer file, its special strings included."""

    def __init__(self, tokenizer_file: bytes):
        spec = json.loads(tokenizer_file)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE files without a normalizer are counted here")
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self.letters = dict(enumerate(byte_letters()))
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        symbols = list(word.encode().decode("latin-1").translate(self.letters))
        initial, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, initial + 1)), list(range(-1, initial - 1))
        symbols.append("")  # what stands beyond either end merges with nothing
        rank_at = [rank_of(pair) for pair in zip(symbols, symbols[1:], strict=False)]
        rank_at.append(None)
        queue = [(rank, left) for left, rank in enumerate(rank_at) if rank is not None]
        heapq.heapify(queue)
        merges = 0
        while queue:
            rank, left = heapq.heappop(queue)
            if rank_at[left] != rank:
                continue  # one of the two has been merged since
            right, previous = after[left], before[left]
            merged = symbols[left] = symbols[left] + symbols[right]
            merges += 1
            rank_at[right] = None
            following = after[left] = after[right]
            if following < initial:
                before[following] = left
            rank_at[left] = ahead = rank_of((merged, symbols[following]))
            if ahead is not None:
                heapq.heappush(queue, (ahead, left))
            rank_at[previous] = behind = rank_of((symbols[previous], merged))
            if behind is not None:
                heapq.heappush(queue, (behind, previous))
        return initial - merges

    def count_plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        known, total = self.words, 0
        for match in split_words(text):
            count = known.get(match)
            if count is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                count = known[match] = self.count_word(match)
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        if self.special is None or not self.special.search(text):
            return self.count_plain(text)
        parts = self.special.split(text)
        return sum(map(self.count_plain, parts)) + len(parts) - 1


@lru_cache(maxsize=2)
def counter(tokenizer_file: bytes) -> TokenCounter:
    """One counter for each Python worker, with the words it has met."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every text.

    ``n_bytes`` is the text's UTF-8 length and ``over_limit`` tells texts of more than ``limit``
    tokens. Null texts count as empty; repeated rows give repeated rows.
    """
    with open(tokenizer_path, "rb") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(spec.value)
        for batch in batches:
            yield pd.Series([0 if t is None else counts.count(t) for t in batch], dtype="int64")

    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
