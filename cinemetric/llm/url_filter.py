"""URL rules applied through cascades of Bloom filters.

A Bloom filter of the listed keys never misses one but also lets some others
through.  When every key that will ever be asked is known, the wrongly passed
ones can be listed in a second filter, the listed keys that this one catches
by mistake in a third, and so on until a level makes no mistake.  A key is
listed if the first level that rejects it is an even one.  That is exact over
the key universe, here every host suffix and path prefix of the crawled URLs,
and needs no join with the list.

The first level's error rate is set so that about as many keys pass wrongly
as are listed.  So the cascade's size follows the list and only the logarithm
of the corpus; a list whose filters would not fit ``MAX_BITS`` is refused.
All work is in built-in column functions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.staging import Scratch

#: Bits of one filter that may be sent to every task (32 MB).
MAX_BITS = 1 << 28


class BloomFilter:
    """A bit array as 64-bit words, with its number of probes."""

    def __init__(self, level: int, bits: int, probes: int):
        self.level, self.bits, self.probes = level, bits, probes
        self.words = np.zeros(bits // 64, np.int64)

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(self.bits)).cast("int") for i in range(self.probes)]

    def fill(self, keys: DataFrame) -> BloomFilter:
        """Set the bits of a column ``key``; one row per word comes back."""
        place = keys.select(F.explode(F.array(*self.places(F.col("key")))).alias("p"))
        words = place.groupBy(F.floor(F.col("p") / 64).cast("int").alias("w")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p") % 64)).alias("bits")
        )
        for r in words.toLocalIterator():
            self.words[r["w"]] = r["bits"]
        return self

    def passes(self, key: Column) -> Column:
        words = F.lit(self.words)
        bits = [
            F.call_function("shiftrightunsigned", F.get(words, F.floor(p / 64).cast("int")), p % 64).bitwiseAND(F.lit(1).cast("long")) == 1
            for p in self.places(key)
        ]
        out = bits[0]
        for b in bits[1:]:
            out = out & b
        return out


def _sized(level: int, n: int, error: float) -> BloomFilter:
    bits = 64 * math.ceil(max(1, n) * 1.45 * math.log2(1 / error) / 64 + 1)
    if bits > MAX_BITS:
        raise ValueError(f"a filter of {n} keys takes {bits} bits; at most {MAX_BITS} are sent to every task")
    return BloomFilter(level, bits, max(1, round(math.log2(1 / error))))


class Cascade:
    """Exact membership of listed keys for every key of a universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame, scratch: Scratch):
        """Both tables have one column ``key``; repeats and nulls do no harm."""
        listed = listed.where("key is not null").distinct()
        n = listed.count()
        asked = universe.agg(F.approx_count_distinct("key")).first()[0]
        first = _sized(1, n, min(0.5, max(1, n) / max(1, asked) / math.sqrt(2))).fill(listed)
        self.levels = [first]
        # Keys that the first level passes: the listed ones and about as many others.
        passed = universe.where(first.passes(F.col("key"))).select("key", F.lit(False).alias("listed"))
        marked = passed.union(listed.select("key", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed"))
        marked = scratch.write(marked, "passed-keys")
        inside = False
        while True:
            wrong = marked.where(F.col("listed") == inside)
            for level in self.levels[1:]:
                wrong = wrong.where(level.passes(F.col("key")))
            n = wrong.count()
            if not n:
                break
            self.levels.append(_sized(len(self.levels) + 1, n, 0.5).fill(wrong.select("key")))
            inside = not inside
        scratch.drop(marked)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        out = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            out = F.when(~level.passes(key), F.lit(i % 2 == 1)).otherwise(out)
        return F.coalesce(out, F.lit(False))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit: host suffixes at dots, each with path prefixes of the rules' lengths."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's.  Adds a struct ``judged`` of ``host``, ``path``, ``rule`` (its
    host and path, null if none fits) and ``verdict``: the rule's, or
    ``allow`` for a URL without one.  A key listed both ways is blocked.  A
    URL that is null or has no ``://`` has an empty host and path and no rule.
    Rules with a null or empty host fit nothing.
    """
    scratch = Scratch(pages.sparkSession)
    rules = rules.where("host != ''").select(F.concat("host", F.coalesce("path", F.lit(""))).alias("key"), "path", "verdict")
    lengths = sorted(r[0] for r in rules.select(F.length(F.coalesce("path", F.lit("")))).distinct().toLocalIterator())
    if not lengths:
        lengths = [0]
    host, path = host_of(F.col(url)), path_of(F.col(url))
    universe = pages.select(F.explode(_keys(host, path, lengths)).alias("key"))
    blocked = Cascade(rules.where("verdict = 'block'").select("key"), universe, scratch)
    allowed = Cascade(rules.where("verdict = 'allow'").select("key"), universe, scratch)

    found = F.filter(_keys(host, path, lengths), lambda k: blocked.holds(k) | allowed.holds(k))
    longest = F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    judged = F.struct(host.alias("host"), path.alias("path"), longest.alias("rule"))
    out = pages.withColumn("judged", judged)
    rule = F.col("judged.rule")
    verdict = F.when(rule.isNotNull() & blocked.holds(rule), "block").otherwise("allow")
    return out.withColumn("judged", F.col("judged").withField("verdict", verdict))
