"""Byte-level BPE encoding and decoding by replaying the merges over a whole batch of words at once.

A text is cut into words by a split pattern. The distinct new words of a
stretch of the corpus are laid out in one row of symbols, and an inverted index
holds, for each merge that is possible somewhere, the positions where it
applies. The merges then run in rank order; each one visits only its own
positions and renews only the index entries of the two neighbours it touches.
Encoded words are kept for the following texts of the task.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import free_name
from reviewlens.llm.splitting import split_words

# Texts are gathered up to this many characters before their new words are encoded together.
STRETCH_CHARS = 1_000_000
# Encoded words that a task keeps; beyond it the store starts afresh.
KEPT_WORDS = 1_000_000
ID = np.dtype("<u4")
# Above every token id; marks of a border between words and of a symbol merged into its left neighbour.
BASE, WALL, GONE = 1 << 20, -1, -2


def read_ranks(path: str) -> bytes:
    """The rank file's content: one line of base64 token and rank for each token."""
    with open(path, "rb") as file:
        return file.read()


class MergeReplay:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.words: dict[str, bytes] = {}
        # Every pair of tokens that makes a third one, as left id * BASE + right id.
        self.merges = {
            left * BASE + right: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        }
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        self.byte_merges = np.array([[self.merges.get(a * BASE + b, -1) for b in self.byte_ids] for a in self.byte_ids.tolist()])

    def first_index(self, data: np.ndarray, walls: np.ndarray) -> dict[int, list[int]]:
        """For each merge that two neighbouring bytes allow, the ascending positions of the left one."""
        merge = self.byte_merges[data[:-1], data[1:]]
        merge[walls[walls < merge.size]] = -1
        merge[walls[walls > 0] - 1] = -1
        positions = np.flatnonzero(merge >= 0)
        positions = positions[np.argsort(merge[positions], kind="stable")]
        found, starts = np.unique(merge[positions], return_index=True)
        return dict(zip(found.tolist(), (part.tolist() for part in np.split(positions, starts[1:])), strict=False))

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as packed integers. All merges run over all words together, lowest rank first."""
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        walls = np.cumsum([len(word) + 1 for word in words]) - 1
        ids = self.byte_ids[data]
        ids[walls] = WALL
        symbols = ids.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        index = self.first_index(data, walls)
        queue = list(index)
        heapq.heapify(queue)
        merge_at = [-1] * len(symbols)  # the merge that a position allows with its right neighbour
        for merge, places in index.items():
            for place in places:
                merge_at[place] = merge
        merge_of = self.merges.get
        while queue:
            merge = heapq.heappop(queue)
            for left in sorted(index.pop(merge)):
                if merge_at[left] != merge:
                    continue  # an earlier merge took one of the two
                right = after[left]
                symbols[left], symbols[right], merge_at[right] = merge, GONE, -1
                following = after[left] = after[right]
                before[following] = left
                previous = before[left]  # -1 for the first symbol leads to the last wall
                ahead = merge_of(merge * BASE + symbols[following], -1)
                behind = merge_of(symbols[previous] * BASE + merge, -1)
                merge_at[left], merge_at[previous] = ahead, behind
                if ahead >= 0:
                    if ahead in index:
                        index[ahead].append(left)
                    else:
                        index[ahead] = [left]
                        heapq.heappush(queue, ahead)
                if behind >= 0:
                    if behind in index:
                        index[behind].append(previous)
                    else:
                        index[behind] = [previous]
                        heapq.heappush(queue, behind)
        ids = np.array(symbols)
        ends = np.cumsum(ids >= 0)[walls] * ID.itemsize
        packed = ids[ids >= 0].astype(ID).tobytes()
        return [packed[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def learn(self, words: set[str]) -> None:
        """Encode words not met before and keep them. A word that is itself a token needs no merge."""
        if len(self.words) + len(words) > KEPT_WORDS:
            self.words.clear()
        open_words = []
        for word in words:
            whole = self.ranks.get(word.encode())
            if whole is None:
                open_words.append(word)
            else:
                self.words[word] = whole.to_bytes(4, "little")
        if open_words:
            self.words.update(zip(open_words, self.replay([word.encode() for word in open_words]), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        for stretch in stretches(texts):
            cut = [split_words(text) for text in stretch]
            known = [list(map(self.words.get, words)) for words in cut]
            self.learn({
                word
                for words, found in zip(cut, known, strict=True)
                if None in found
                for word, ids in zip(words, found, strict=True)
                if ids is None
            })
            for words, found in zip(cut, known, strict=True):
                if None in found:
                    found = [self.words[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
                yield b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, ID).tolist()))


def stretches(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in runs of about ``STRETCH_CHARS`` characters; a longer text stands alone."""
    run, length = [], 0
    for text in texts:
        run.append(text)
        length += len(text)
        if length >= STRETCH_CHARS:
            yield run
            run, length = [], 0
    if run:
        yield run


@lru_cache(maxsize=2)
def replayer(rank_file: bytes) -> MergeReplay:
    """One encoder for each Python worker, with the words it has met."""
    return MergeReplay(rank_file)


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers (binary).

    Ids equal those of the tiktoken library without special tokens. A null text counts as empty and
    has no ids. A column named ``token_ids`` is replaced; all others stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = replayer(ranks.value)
        for batch in batches:
            yield pd.Series(list(encoder.encode(["" if t is None else t for t in batch])), dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text)))


def decode_ids(encoded: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the UTF-8 bytes that the ids stand for. Null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("binary")
    def back(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = replayer(ranks.value)
        for batch in batches:
            yield pd.Series([None if i is None else decoder.decode(i) for i in batch], dtype=object)

    return encoded.withColumn("decoded", back(F.col(ids)))


def encode_and_decode(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` as ``encode_texts`` gives them and ``decoded_sha256``, a digest of the bytes decoded from them.

    Both steps run in one pass, so the decoded bytes never leave the Python worker. Columns with the names
    of the two results are replaced; all others stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("token_ids binary, decoded_sha256 string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = replayer(ranks.value)
        for batch in batches:
            rows = [(ids, hashlib.sha256(encoder.decode(ids)).hexdigest()) for ids in encoder.encode(["" if t is None else t for t in batch])]
            yield pd.DataFrame(rows, columns=["token_ids", "decoded_sha256"])

    name = free_name(docs, "encoded")
    others = [F.col(f"`{column}`") for column in docs.columns if column.lower() not in ("token_ids", "decoded_sha256")]
    return docs.withColumn(name, both(F.col(text))).select(*others, f"{name}.*")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encode every text, decode its ids, digest both.

    Both steps run in one pass, so neither ids nor decoded bytes leave the Python worker.
    Null texts count as empty; repeated rows give repeated rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = replayer(ranks.value)
        for batch in batches:
            rows = [
                (len(ids) // ID.itemsize, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest())
                for ids in encoder.encode(["" if t is None else t for t in batch])
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")
