"""The words of many texts at once, as arrays of positions and 64-bit hashes, and fixed-size sets of hashes.

A hash only ever narrows down what is looked at; results rest on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, BREAK = 32, 10
# Texts are laid out together up to about this many characters; a longer text stands alone.
STRETCH_CHARS = 2_000_000
# Bytes hashed at a time, so that one very long text needs little more memory than its own size.
HASH_BLOCK = 1 << 18
FACTOR, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
# A set of hashes is a bitmap of this many bits (8 MB), however many hashes it holds.
SET_BITS = 26


def byte_table(breaks: bytes, keep: bytes) -> bytes:
    """A translation that lower-cases A-Z, makes ``breaks`` a border between pieces and all but ``keep`` a space."""
    kept = set(keep) | set(range(128, 256))
    table = bytearray(BREAK if byte in breaks else byte if byte in kept else SPACE for byte in range(256))
    for byte in range(ord("A"), ord("Z") + 1):
        if byte in kept:
            table[byte] = byte + 32
    return bytes(table)


#: Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS_AND_DIGITS = byte_table(b"", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def powers(factor: int) -> np.ndarray:
    factors = np.full(HASH_BLOCK, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSE_POWERS = powers(FACTOR), powers(INVERSE)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class WordArrays:
    """Words of some texts in order: the words, the piece and text each lies in, and their hashes."""

    words: list[bytes]
    piece: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def grams(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each position on; positions too near the end have none."""
        count = max(len(self.words) - length + 1, 0)
        total = np.full(count, length, np.uint64)
        for place in range(length):
            total = total * np.uint64(FACTOR) + self.hashes[place : place + count]
        return mixed(total)


def word_arrays(texts: Sequence[str | None], table: bytes) -> WordArrays:
    """Lay out the words of ``texts`` as ``table`` cuts them. Null texts have no words."""
    parts = [(text or "").encode().translate(table) for text in texts]
    joined = b"\n".join([*parts, b""])
    data = np.frombuffer(joined, np.uint8)
    inside = np.concatenate(([False], (data != SPACE) & (data != BREAK)))
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    return WordArrays(
        joined.split(),
        np.searchsorted(np.flatnonzero(data == BREAK), starts),
        np.searchsorted(text_ends, starts, side="right"),
        word_hashes(data, starts, ends),
    )


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, as the difference of a running sum over all bytes."""
    sums = np.zeros(2 * len(starts), np.uint64)
    places = np.stack([starts, ends], axis=1).ravel()
    carry, scale = np.uint64(0), 1
    for block in range(0, len(data), HASH_BLOCK):
        part = data[block : block + HASH_BLOCK]
        running = np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[: len(part)]) * np.uint64(scale) + carry
        low, high = np.searchsorted(places, [block + 1, block + len(part) + 1])
        sums[low:high] = running[places[low:high] - block - 1]  # the sum of all bytes before a place
        carry, scale = running[-1], scale * pow(FACTOR, HASH_BLOCK, 1 << 64) % (1 << 64)
    blocks = starts // HASH_BLOCK
    step = pow(INVERSE, HASH_BLOCK, 1 << 64)
    back = np.array([pow(step, int(block), 1 << 64) for block in range(int(blocks[-1]) + 1 if len(blocks) else 0)], np.uint64)
    shift = INVERSE_POWERS[starts % HASH_BLOCK] * (back[blocks] if len(blocks) else np.uint64(1))
    return mixed((sums[1::2] - sums[::2]) * shift)


def text_stretches(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` in order, each of about ``STRETCH_CHARS`` characters or one longer text."""
    start, length = 0, 0
    for place, text in enumerate(texts):
        length += len(text or "")
        if length >= STRETCH_CHARS:
            yield slice(start, place + 1)
            start, length = place + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def hash_set(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap that holds every hash of ``column``, and a few others by chance: at most 8 MB, built by Spark."""
    slot = F.col(column).cast("long").bitwiseAND(F.lit((1 << SET_BITS) - 1))
    parts = hashes.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
    bitmap = np.zeros((1 << SET_BITS - 15, 4096), np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def in_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64((1 << SET_BITS) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def common_start(one: Column, two: Column) -> Column:
    """How many elements two arrays share from the start."""
    same = F.zip_with(one, two, lambda a, b: F.coalesce(a == b, F.lit(False)))
    apart = F.array_position(same, F.lit(False))
    return F.when(apart == 0, F.size(same)).otherwise(apart - 1).cast("int")
