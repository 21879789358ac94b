"""Column expressions that several corpus jobs share. Words are runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
OTHER_SPACES = "\t\n\x0b\x0c\r"


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once for the row, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def word_list(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), OTHER_SPACES, " " * len(OTHER_SPACES))
    return F.array_remove(F.split(spaced, " ", -1), "")


def word_count(text: Column) -> Column:
    """Number of words of a text (long); a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(text: Column, characters: str) -> Column:
    """The text less the given characters."""
    return F.translate(text, characters, "")


def draw(*columns: Column | str | int) -> Column:
    """A number in [0, 1) that depends on the given values only, so that reruns agree."""
    parts = [F.lit(c) if isinstance(c, int) else c for c in columns]
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it, whatever its case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
