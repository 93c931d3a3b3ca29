"""Allow or block URLs by exact membership in large lists, without joins.

An entry is a host and a path prefix; it covers that host and its subdomains.
Whether the end of a URL's host and the beginning of its path are listed is answered by a
cascade of Bloom filters: the first level encodes the listed keys, the second
the keys of the corpus that the first lets through wrongly, the third the
listed keys that the second catches wrongly, and so on until a level errs for
no key.  As every key of the corpus took part, the answers for them are exact.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Level(NamedTuple):
    """Where one Bloom filter lies in the shared array of 64-bit words."""

    start: int
    bits: int
    hashes: int
    seed: int


def url_host(url: Column) -> Column:
    """Host (with any port) after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty where the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _positions(key: Column, level: Level) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level.seed + i)), F.lit(level.bits)) for i in range(level.hashes)]


def _passes(words: Column, key: Column, level: Level) -> Column:
    def bit(position: Column) -> Column:
        word = F.get(words, (F.shiftright(position, 6) + level.start).cast("int"))
        return F.getbit(word, position.bitwiseAND(63).cast("int")) == 1

    return reduce(Column.__and__, map(bit, _positions(key, level)))


def _words(keys: DataFrame, level: Level) -> DataFrame:
    """One row: the filter over ``keys`` as a dense array of 64-bit words."""
    n = math.ceil(level.bits / 64)
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level))).alias("p")).groupBy(F.shiftright("p", 6).alias("id"))
    filled = bits.agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("w"))
    dense = keys.sparkSession.range(n).join(filled, "id", "left").select("id", F.coalesce("w", F.lit(0)).alias("w"))
    return dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "w"))), lambda x: x["w"]).alias("words"))


class Cascade(NamedTuple):
    levels: list[Level]
    words: DataFrame

    def contains(self, words: Column, key: Column) -> Column:
        """Exact membership of ``key``; ``words`` holds this cascade's array."""
        return reduce(lambda later, level: _passes(words, key, level) & ~later, reversed(self.levels), F.lit(False))


def build_cascade(listed: DataFrame, universe: DataFrame, universe_rows: int, seed: int = 1) -> Cascade:
    """Filters that tell ``listed`` from every other key of ``universe`` (both with a column ``key``).

    The first level's error rate is set so that about as many foreign keys
    pass it as there are listed ones; each later level halves what is left.
    """
    encoded, others, rate = listed, None, min(0.5, 0.7 * listed.count() / max(1, universe_rows))
    levels, tables, start = [], [], 0
    while True:
        hashes = max(1, math.ceil(-math.log2(rate)))
        level = Level(start, max(64, math.ceil(encoded.count() * hashes / math.log(2))), hashes, seed + 100 * len(levels))
        tables.append(materialize(_words(encoded, level), "url-filter"))
        own = level._replace(start=0)
        rows = universe if others is None else others
        wrong = rows.select("key", tables[-1].scalar().alias("words")).where(_passes(F.col("words"), F.col("key"), own)).select("key")
        if others is None:
            wrong = wrong.distinct().join(listed, "key", "left_anti")
        wrong = materialize(wrong, "url-filter-errors")
        levels.append(level)
        start += math.ceil(level.bits / 64)
        if wrong.isEmpty():
            break
        encoded, others, rate = wrong, encoded, 0.5
    parts = [t.scalar() for t in tables]
    joined = listed.sparkSession.range(1).select(F.concat(*parts).alias("words"))
    return Cascade(levels, materialize(joined, "url-filter"))


def _written_as(labels: int, length: int) -> Column:
    """The end of the host and beginning of the path in the form of an entry; a shorter URL gives what it has."""
    return F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))


def add_longest(parts: DataFrame, entries: DataFrame, name: str, max_filter_bytes: int = 16 << 20) -> DataFrame:
    """``parts`` with a column ``name``: the longest of ``entries`` that covers the row's ``host`` and ``path``, or null.

    Both have columns ``host`` and ``path``; entries with a null are ignored.  The filters are carried to every
    task, so their size is estimated first; beyond ``max_filter_bytes`` the keys are joined instead.
    """
    entries = entries.select(F.translate("host", UPPER, LOWER).alias("host"), "path").dropna().distinct()
    entries = materialize(entries.withColumn("key", F.concat("host", "path")), "url-entries")
    # Entries are written in few forms: so many labels in the host, so many characters in the path.
    forms = entries.select(F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length")).distinct()
    forms = sorted(map(tuple, forms.collect()), reverse=True)
    if not forms:
        return parts.withColumn(name, F.lit(None).cast("string"))
    listed = entries.select("key").distinct()
    keys = F.array_distinct(F.array(*[_written_as(*form) for form in forms]))
    n, universe_rows = listed.count(), parts.count() * len(forms)
    if n * (1.5 * math.log2(max(2, universe_rows / n)) + 6) / 8 > max_filter_bytes:
        return _add_longest_by_join(parts, keys, listed, name)

    cascade = build_cascade(listed, parts.select(F.explode(keys).alias("key")), universe_rows)
    found = parts.withColumns({f"_key{i}": _written_as(*form) for i, form in enumerate(forms)}).withColumn("_words", cascade.words.scalar())

    def hit(i: int) -> Column:
        key = F.col(f"_key{i}")
        return F.when(cascade.contains(F.col("_words"), key), F.struct(F.length(key).alias("n"), key.alias("key")))

    best = F.greatest(*map(hit, range(len(forms)))) if len(forms) > 1 else hit(0)
    return found.select(*parts.columns, best["key"].alias(name))


def _add_longest_by_join(parts: DataFrame, keys: Column, listed: DataFrame, name: str) -> DataFrame:
    """The same for lists too large to carry along: distinct hosts and paths are joined with the list."""
    found = parts.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key")).join(listed, "key")
    best = found.groupBy("host", "path").agg(F.max(F.struct(F.length("key").alias("n"), "key"))["key"].alias(name))
    return parts.join(best, ["host", "path"], "left").select(*parts.columns, name)


def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Block URLs covered by ``blocklist`` (``host``, ``path``), unless ``rules`` (with ``verdict``) say otherwise.

    An entry covers its host and all subdomains where the URL's path starts with its own.  Of the rules that cover
    a URL the longest holds; of two equally long, the one that blocks.  Returns one row per input row: the id,
    ``host``, ``path``, ``rule`` (null if none covers the URL) and ``verdict`` (``allow`` or ``block``).  Null URLs
    and those without ``://`` have an empty host and path and are allowed.
    """
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = add_longest(parts, rules.where("verdict = 'allow'"), "_allow", max_filter_bytes)
    parts = add_longest(parts, rules.where("verdict = 'block'"), "_block", max_filter_bytes)
    parts = add_longest(parts, blocklist, "_listed", max_filter_bytes)
    blocks = F.coalesce(F.length("_block"), F.lit(-1)) >= F.coalesce(F.length("_allow"), F.lit(-1))
    rule = F.when(blocks, F.col("_block")).otherwise(F.col("_allow"))
    blocked = F.when(rule.isNotNull(), blocks).otherwise(F.col("_listed").isNotNull())
    return parts.select(id_col, "host", "path", rule.alias("rule"), F.when(blocked, "block").otherwise("allow").alias("verdict"))
