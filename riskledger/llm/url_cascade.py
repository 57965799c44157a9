"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys. A Bloom filter also lets some other
keys pass; since all keys that the corpus can ask for are known, these false
positives can be found, and a second filter holds them. Its own false
positives among the listed keys go to a third, and so on until a filter has
none. A key is listed if it passes an odd number of filters before one stops
it, which is exact for every key of the corpus. The filters are small
constants in the query: judging a URL needs neither a join nor a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.columns import lower_ascii
from riskledger.session import checkpoint_root


@dataclass(frozen=True)
class BloomFilter:
    """``hashes`` bits per key, drawn with ``seed``, in 64-bit ``words``."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @staticmethod
    def bit(key: Column, seed: int, n_words: int, i: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed * 64 + i), key), F.lit(64 * n_words))

    @classmethod
    def of(cls, keys: DataFrame, count: int, false_share: float, seed: int) -> BloomFilter:
        """A filter of the ``key`` column. Its size follows from ``count``, and
        only its non-zero words reach the driver."""
        hashes = max(1, math.ceil(-math.log2(false_share)))
        n_words = max(1, math.ceil(count * hashes / math.log(2) / 64))
        bits = keys.select(F.explode(F.array(*(cls.bit(F.col("key"), seed, n_words, i) for i in range(hashes)))).alias("bit"))
        found = bits.groupBy(F.floor(F.col("bit") / 64).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word")).collect()
        words = [0] * n_words
        for row in found:
            words[row["at"]] = row["word"]
        return cls(tuple(words), hashes, seed)

    def passes(self, key: Column) -> Column:
        words = F.from_json(F.lit(str([*self.words])), "array<bigint>")  # folded to a constant
        tests = None
        for i in range(self.hashes):
            bit = self.bit(key, self.seed, len(self.words), i)
            test = F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1
            tests = test if tests is None else tests & test
        return tests


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have a ``key`` column; repeated keys and
        listed keys outside the universe are fine, nulls are left out."""
        checkpoint_root(listed.sparkSession)
        inside = listed.filter("key IS NOT NULL").select("key").distinct().checkpoint()
        size = inside.count()
        if not size:
            return cls(())
        others = universe.filter("key IS NOT NULL").select("key")
        # So few false positives that the second filter is no larger than the first.
        share = min(0.5, size / max(1, others.count()))
        levels = [BloomFilter.of(inside, size, share, 0)]
        outside = others.filter(levels[0].passes(F.col("key"))).distinct().join(inside, "key", "left_anti").checkpoint()
        while size := outside.count():
            levels.append(BloomFilter.of(outside, size, 0.5, len(levels)))
            inside, outside = outside, inside.filter(levels[-1].passes(F.col("key"))).checkpoint()
        return cls(tuple(levels))

    def has(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.passes(key) & ~found
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = "://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit a URL, longest first: the host or a parent
    domain, followed by a start of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    lengths = F.array(*map(F.lit, path_lengths)).cast("array<int>")
    starts = F.transform(F.filter(lengths, lambda n: n <= F.char_length(path)), lambda n: F.substring(path, F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.char_length(k)).alias("rank"), k.alias("key"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(ranked["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` per row.

    ``rules`` has ``host, path, action`` (allow or block). A rule fits its host
    and all subdomains where the path starts with the rule's; the longest
    wins, and of a rule listed with both actions, block. URLs that no rule
    fits are allowed. A null URL or one without ``://`` has an empty host and
    path and fits no rule. Repeated rows are judged each; other columns are
    ignored.
    """
    rules = rules.select(F.concat("host", F.coalesce("path", F.lit(""))).alias("key"),
                         F.char_length(F.coalesce("path", F.lit(""))).alias("length"), "action")
    lengths = sorted(row[0] for row in rules.select("length").distinct().collect())  # at most one per path length
    host, path = url_parts(pages[url_column])
    parts = pages.select(pages[id_column].alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    listed = Cascade.of(rules, parts.select(F.explode("keys").alias("key")))
    blocked = Cascade.of(rules.filter("action = 'block'"), rules)
    judged = parts.withColumn("rule", F.get(F.filter("keys", listed.has), F.lit(0)))
    return judged.select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.when(F.col("rule").isNotNull() & blocked.has(F.col("rule")), "block").otherwise("allow").alias("verdict"))
