"""URL filters with exact answers from a cascade of Bloom filters.

The first filter holds the listed keys. Of all keys that the corpus has, those
that it lets through by mistake go into a second filter, the listed keys that
the second lets through into a third, and so on until no mistake is left. A key
is then listed exactly if the first filter that does not hold it has an odd
place. The filters are small constants in the expression that judges a URL, so
judging needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import bound
from reviewlens.llm.staging import staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """``words`` of 64 bits each; ``level`` makes the hashes of the filters differ."""

    level: int
    hashes: int
    words: tuple[int, ...]

    def places(self, key: Column) -> list[Column]:
        return _places(key, self.level, self.hashes, len(self.words))

    def holds(self, key: Column) -> Column:
        # One constant, whatever the size of the filter; Spark parses it once while it plans.
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        answer = F.lit(True)
        for place in self.places(key):
            word = F.get(table, F.floor(place / WORD_BITS).cast("int"))
            answer = answer & (F.getbit(word, (place % WORD_BITS).cast("int")) == 1)
        return answer


def _places(key: Column, level: int, hashes: int, n_words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_words * WORD_BITS)) for i in range(hashes)]


def build_filter(keys: DataFrame, count: int, level: int, mistakes: float) -> BloomFilter:
    """A filter of the ``count`` values of ``key`` with about the given share of mistakes."""
    hashes = max(1, round(log2(1 / mistakes)))
    n_words = max(1, ceil(count * log(1 / mistakes) / log(2) ** 2 / WORD_BITS))
    place = F.explode(F.array(*_places(F.col("key"), level, hashes, n_words)))
    bits = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / WORD_BITS).alias("word"))
    one = F.expr(f"shiftleft(1L, cast(place % {WORD_BITS} as int))")
    filled = {row[0]: row[1] for row in bits.agg(F.bit_or(one)).collect()}  # as large as the filter, not as the corpus
    return BloomFilter(level, hashes, tuple(filled.get(i, 0) for i in range(n_words)))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from all others in ``universe`` (both: distinct ``key``)."""
    inside = staged(listed.join(universe, "key", "left_semi"), "listed-keys")
    outside = staged(universe.join(listed, "key", "left_anti"), "other-keys")
    n_inside, n_outside = inside.count(), outside.count()
    # As many mistakes as listed keys keep all filters together smallest.
    mistakes = min(0.5, max(n_inside, 1) / max(n_outside, 1))
    filters: list[BloomFilter] = []
    hold, rest, size = inside, outside, n_inside
    while size or not filters:
        level = build_filter(hold, size, len(filters), mistakes)
        filters.append(level)
        hold, rest = staged(rest.where(level.holds(F.col("key"))), "mistaken-keys"), hold
        size, mistakes = hold.count(), 0.5
    return filters


def is_listed(key: Column, filters: list[BloomFilter]) -> Column:
    """Exact answer for every key of the universe that the cascade was built over."""
    answer = F.lit(len(filters) % 2 == 1)
    for place in reversed(range(len(filters))):
        answer = F.when(~filters[place].holds(key), F.lit(place % 2 == 1)).otherwise(answer)
    return answer


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (ASCII lower case) and ``path`` of ``url``; both empty for null or a url without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), CAPITALS, CAPITALS.lower()), "path": part(2)})


def rule_keys(path_lengths: list[int]) -> Column:
    """Every rule that could fit ``host`` and ``path``, longest first: the host or a parent domain, then a start of the path."""
    labels = F.split("host", r"\.", -1)
    domains = lambda parts: F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in path_lengths]), lambda s: s.isNotNull()
    )
    pairs = F.flatten(F.transform(bound(labels, domains), lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    longest_first = lambda a, b: F.when(F.char_length(a) > F.char_length(b), -1).when(F.char_length(a) < F.char_length(b), 1).otherwise(0)
    return F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(F.array_sort(pairs, longest_first))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``rules`` are (``allow`` or ``block``, host, path). A rule fits its host and all subdomains where
    the url's path starts with the rule's; the longest wins. Pages that no rule fits have a null
    ``rule`` and are allowed, null urls among them. Repeated rows stay repeated.
    """
    spark = pages.sparkSession
    lengths = sorted({len(path) for _, _, path in rules})
    found = with_host_and_path(pages.select("page_id", "url"))
    universe = staged(found.select("host", "path").select(F.explode(rule_keys(lengths)).alias("key")).distinct(), "url-keys")
    listed = spark.createDataFrame([(verdict, host + path) for verdict, host, path in rules], "verdict string, key string")
    filters = {v: build_cascade(listed.where(F.col("verdict") == v).select("key").distinct(), universe) for v in ("allow", "block")}
    fits = lambda key: is_listed(key, filters["allow"]) | is_listed(key, filters["block"])
    judged = found.withColumn("rule", F.get(F.filter(rule_keys(lengths), fits), F.lit(0)))
    blocked = F.col("rule").isNotNull() & is_listed(F.col("rule"), filters["block"])
    return judged.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))
