"""Cutting texts into the words that byte-level BPE encodes one by one."""

from __future__ import annotations

import re

import regex

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_by_property = regex.compile(SPLIT_PATTERN).findall
# The same pattern in the classes of the faster standard module. They differ from the Unicode properties only
# for characters that ``_special`` finds: number signs such as ², separator controls, and rarer scripts.
_by_class = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
_special = re.compile("[\x1c-\x1f²³¹¼-¾ɐ-῿⁰-\U0010ffff]").search


def split_words(text: str) -> list[str]:
    """The matches of ``SPLIT_PATTERN`` in order; together they are the whole text."""
    return _by_property(text) if _special(text) else _by_class(text)
