"""URL rules held in a cascade of Bloom filters.

The first filter holds the listed keys, the next one the corpus keys that the
first lets through by mistake, the next the listed keys that this one lets
through, and so on until no mistake is left.  Over the keys of the corpus the
answer is exact, and looking a URL up needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import ascii_lower, stored

WORD_BITS = 32
# A filter travels inside the query plan; a larger one is refused.
MOST_BITS = 1 << 28


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null or text without ``://``."""
    found = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _shape(rule: str) -> tuple[int, int]:
    """Host labels and path characters of a rule such as ``example.com/en/``."""
    host, slash, path = rule.partition("/")
    return host.count(".") + 1, len(slash + path)


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The texts a fitting rule could have, one per rule shape; null where the URL is too short for the shape."""
    keys = []
    for labels, chars in shapes:
        enough = (F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= chars)
        keys.append(F.when(enough, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars))))
    return F.array(*keys)


class Cascade:
    """Exact membership of corpus keys in ``listed``, after ``build``."""

    def __init__(self) -> None:
        self.levels: list[tuple[list[int], int, int]] = []

    def build(self, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have one column ``key`` of distinct texts; every key asked later must be in ``universe``."""
        inside, outside = listed, stored(universe.join(listed, "key", "left_anti"), "url-keys")
        n_in, n_out = inside.count(), outside.count()
        while n_in:
            # A first level this sharp leaves about as many mistakes as there are listed keys.
            chance = min(0.5, n_in / n_out / math.sqrt(2)) if not self.levels and n_out else 0.5
            level = self._filter(inside, n_in, chance, len(self.levels))
            self.levels.append(level)
            wrong = stored(outside.where(_maybe(F.col("key"), level, len(self.levels) - 1)), "url-keys")
            inside, outside, n_in, n_out = wrong, inside, wrong.count(), n_in
        return self

    @staticmethod
    def _filter(keys: DataFrame, n: int, chance: float, seed: int) -> tuple[list[int], int, int]:
        hashes = max(1, round(-math.log2(chance)))
        words = -(-max(WORD_BITS, math.ceil(n * hashes / math.log(2))) // WORD_BITS)
        if words * WORD_BITS > MOST_BITS:
            raise ValueError(f"{n} listed keys need a filter of over {MOST_BITS} bits")
        bits = keys.select(F.explode(F.array(*_bits(F.col("key"), words * WORD_BITS, hashes, seed))).alias("bit"))
        filled = bits.groupBy(F.floor(F.col("bit") / WORD_BITS).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(bit % {WORD_BITS} as int))")).alias("value")
        )
        values = [0] * words
        for r in filled.collect():
            values[r["word"]] = r["value"]
        return values, words * WORD_BITS, hashes

    def contains(self, key: Column) -> Column:
        """Whether a corpus key is listed: the first level that rejects it decides."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            verdict = F.when(_maybe(key, self.levels[i], i), verdict).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(key.isNotNull() & verdict, F.lit(False))


def _bits(key: Column, size: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(size)) for i in range(hashes)]


def _maybe(key: Column, level: tuple[list[int], int, int], seed: int) -> Column:
    values, size, hashes = level
    held = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    tests = [
        F.getbit(F.get(held, F.floor(b / WORD_BITS).cast("int")), (b % WORD_BITS).cast("int")) == 1
        for b in _bits(key, size, hashes, seed)
    ]
    return reduce(lambda a, b: a & b, tests)


def _fit(action: str) -> Callable[[Column], Column]:
    return lambda key: F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(action).alias("verdict"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps texts like ``example.com/en/`` to ``allow`` or ``block``.
    A rule fits its host and all subdomains if the path starts with the
    rule's; the longest fitting rule wins.  URLs that no rule fits, null and
    malformed ones included, are not listed and so allowed, with a null rule.
    Input columns with the names of the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(url))
    split = pages.select(F.struct(*[c for c in pages.columns if c not in new]).alias("row"), host.alias("host"), path.alias("path"))
    if not rules:
        return split.select("row.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    shapes = sorted({_shape(r) for r in rules})
    keyed = split.withColumn("keys", _keys(F.col("host"), F.col("path"), shapes))
    universe = stored(keyed.select(F.explode("keys").alias("key")).where("key is not null").distinct(), "url-keys")
    fits = []
    for action in sorted(set(rules.values())):
        listed = pages.sparkSession.createDataFrame([(r,) for r, a in rules.items() if a == action], "key string")
        held = F.filter("keys", Cascade().build(listed, universe).contains)
        fits.append(F.transform(held, _fit(action)))
    return keyed.withColumn("best", F.array_max(F.concat(*fits))).select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
