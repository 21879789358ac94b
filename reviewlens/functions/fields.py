"""Column expressions that turn raw review text into typed values.

Every function here returns a Spark ``Column`` built from built-in
expressions only, so it stays inside whole-stage code generation and never
raises on dirty input, whatever the session's ANSI setting: values that do
not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sentinel strings the review dumps use for a missing value.
UNKNOWN = "unknown"
ZERO_PRICE = "0.00"

# Seconds in a day, and the first epoch second after 9999-12-31T23:59:59Z.
SECONDS_PER_DAY = 86400
END_OF_YEAR_9999 = 253402300800

PRICE_TYPE = DecimalType(12, 2)

# Positions of the ten tab-separated fields of a review line.
REVIEW_FIELDS = (
    "product_id",
    "title",
    "price",
    "user_id",
    "profile_name",
    "helpfulness",
    "score",
    "review_time",
    "summary",
    "text",
)

_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_COUNT = r"^[0-9]+$"
_MAX_DOUBLE = 1.7976931348623157e308


def split_tabs(line: Column) -> Column:
    """Every tab-separated field of ``line``; no quoting, empty fields kept."""
    return F.split(line, "\t", -1)


def field_at(fields: Column, position: int) -> Column:
    """Field ``position`` (from 0) of a split line, NULL when the line is short."""
    return F.get(fields, position)


def known_user(raw: Column) -> Column:
    """The user ID, or NULL for the anonymous sentinel."""
    return F.when(raw != UNKNOWN, raw)


def parse_price(raw: Column) -> Column:
    """Price as DECIMAL(12,2); NULL for the sentinels or anything not a plain decimal."""
    return F.when(
        raw.rlike(_PLAIN_DECIMAL) & (raw != ZERO_PRICE), raw.try_cast(PRICE_TYPE)
    )


def parse_score(raw: Column) -> Column:
    """Score as a finite double after removing surrounding spaces, else NULL."""
    text = F.trim(raw)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)


def parse_epoch(raw: Column) -> Column:
    """An integer field such as the review time, NULL unless it is whole digits."""
    return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))


def vote_counts(helpfulness: Column) -> tuple[Column, Column]:
    """(helpful_votes, total_votes) from the first two '/'-separated parts.

    Both are NULL unless both parts are non-negative integers that fit a BIGINT.
    """
    parts = F.split(helpfulness, "/", -1)
    helpful, total = F.get(parts, 0), F.get(parts, 1)
    helpful_n, total_n = helpful.try_cast("bigint"), total.try_cast("bigint")
    ok = (
        helpful.rlike(_COUNT)
        & total.rlike(_COUNT)
        & helpful_n.isNotNull()
        & total_n.isNotNull()
    )
    return F.when(ok, helpful_n), F.when(ok, total_n)


def helpfulness_pct(helpful_votes: Column, total_votes: Column) -> Column:
    """(helpful / total) * 100 in double precision, dividing first; NULL without votes."""
    return F.when(
        helpful_votes.isNotNull() & (total_votes > 0),
        (helpful_votes.cast("double") / total_votes.cast("double")) * F.lit(100.0),
    )


def word_count(text: Column) -> Column:
    """Number of U+0020 spaces in ``text`` plus one; the text is not trimmed.

    Counting spaces by length difference avoids building a word array per row.
    """
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return (spaces + F.lit(1)).cast("bigint")


def looks_like_id(value: Column) -> Column:
    """True for exactly 10 UTF-8 bytes with no lower-case a-z; NULL counts as false."""
    return F.coalesce((F.octet_length(value) == 10) & ~value.rlike("[a-z]"), F.lit(False))


def valid_epoch(seconds: Column) -> Column:
    """True when ``seconds`` is a UTC epoch second in the years 1970 to 9999."""
    return seconds.isNotNull() & (seconds >= 0) & (seconds < F.lit(END_OF_YEAR_9999))


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch second, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def strip_blanks(value: Column) -> Column:
    """Remove surrounding spaces, tabs and carriage returns (Spark's trim only removes spaces)."""
    return F.regexp_replace(value, r"^[ \t\r]+|[ \t\r]+$", "")


def strip_whitespace(value: Column) -> Column:
    """Remove all surrounding white space, including tabs, CR, LF and form feeds."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")
