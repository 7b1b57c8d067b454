"""Judge addresses by rules and by a large list of hosts, held as a cascade of Bloom filters.

The first filter holds the listed hosts. A Bloom filter also hits some hosts that are not listed, so the
second holds those of the corpus's hosts that the first hits by mistake, the third the listed hosts that
the second hits, and so on until no mistake is left. All hosts of the corpus take part, so the answer is
exact for each of them, and a page is judged from its own row without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import stage

#: Bits of a filter for each key in it, and bits that a key sets.
KEY_BITS, PROBES = 10, 4
#: Keys of one cascade. With more, keys are dealt into several cascades, used one after the other.
CASCADE_KEYS = 1 << 24
#: Words in the names of hosts that a training corpus does not want: betting, pills, adult content, spam, advertising.
UNWANTED_NAMES = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def unwanted_hosts(hosts: DataFrame, names: Sequence[str] = UNWANTED_NAMES) -> DataFrame:
    """The rows of ``hosts`` (``host``) with one of ``names`` between dots and hyphens."""
    return hosts.filter(F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, names))))


def _places(key: str, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * PROBES + i), key), F.lit(bits)) for i in range(PROBES)]


def bloom_filter(keys: DataFrame, key: str, level: int, n: int) -> tuple[DataFrame, int]:
    """One row, ``words``: the bits that the ``n`` keys set, 64 in each number; and how many bits there are."""
    size = max(1, math.ceil(n * KEY_BITS / 64))
    place = keys.select(F.explode(F.array(*_places(key, level, 64 * size))).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(63).cast("int"))
    held = place.select(F.shiftright("place", 6).alias("word"), bit.alias("bits"))
    blank = keys.sparkSession.range(size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = held.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("w")).select(F.col("w.bits").alias("words"))
    return stage(row, "bloom_filter"), 64 * size


class Cascade:
    """Exact membership of every key in ``universe`` (``key``, ``listed``; each key once)."""

    def __init__(self, universe: DataFrame, key: str):
        self.key, self.levels = key, []
        encoded, others = universe.filter("listed").select(key), universe.filter("not listed").select(key)
        while n := encoded.count():
            level = len(self.levels)
            self.levels.append(bloom_filter(encoded, key, level, n))
            encoded, others = stage(others.filter(self._hit(level)), "false_positives"), encoded

    def _hit(self, level: int) -> Column:
        """True if the filter of ``level`` has all bits of the key."""
        table, bits = self.levels[level]
        words, found = table.select("words").scalar(), F.lit(True)
        for place in _places(self.key, level, bits):
            found = found & (F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1)
        return found

    def holds(self) -> Column:
        """True if the row's key is listed: the first filter that misses it decides."""
        found = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            found = F.when(self._hit(level), found).otherwise(F.lit(level % 2 == 1))
        return found


def mark_listed(rows: DataFrame, listed: DataFrame, key: str, cascade_keys: int = CASCADE_KEYS) -> DataFrame:
    """``rows`` with ``is_listed``: true if ``key`` stands in ``listed``. Null keys are not listed."""
    marks = listed.select(key).dropna().distinct().withColumn("listed", F.lit(True))
    universe = stage(
        rows.select(key).dropna().distinct().join(marks, key, "left").select(key, F.coalesce("listed", F.lit(False)).alias("listed")),
        "key_universe",
    )
    parts = max(1, math.ceil(universe.count() / cascade_keys))
    if parts == 1:
        return rows.withColumn("is_listed", F.coalesce(F.col(key).isNotNull() & Cascade(universe, key).holds(), F.lit(False)))
    part, result = F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)), None
    for number in range(parts):  # each is written before the next, so that tasks hold one cascade at a time
        cascade = Cascade(universe.filter(part == number), key)
        judged = stage(rows.filter(part == number).withColumn("is_listed", F.coalesce(F.col(key).isNotNull() & cascade.holds(), F.lit(False))), "judged")
        result = judged if result is None else result.unionByName(judged)
    return result


def judge_addresses(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict on every row of ``pages``, ``block`` or ``allow``.

    The longest fitting rule decides; without one, hosts in ``listed`` (``host``; by default those with an
    unwanted name) are blocked. Returns the id, ``host``, ``path``, ``rule`` (its host and path, or null)
    and ``verdict``. Null addresses and those without ``://`` have an empty host and path and are allowed.
    Repeated rows stay repeated; other columns are left out.
    """
    named = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    marked = mark_listed(named, unwanted_hosts(named.select("host").distinct()) if listed is None else listed, "host")
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    none = F.lit(None).cast("string")
    rule = F.coalesce(none, *(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.host + r.path)) for r in order))
    verdict = F.coalesce(none, *(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.verdict)) for r in order))
    return marked.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
