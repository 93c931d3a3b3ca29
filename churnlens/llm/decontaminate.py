"""Find benchmark items inside documents by greedy string tiling.

Runs of words that a document shares with a benchmark item point to the pairs
worth comparing.  For each, the longest common stretches are marked one after
another, none overlapping, so that an item whose sentences were put in another
order is still covered.  Stretches are found by running Karp-Rabin hashes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import ARROW

WORD = re.compile(r"\w+")
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BLOCK_WORDS = 1_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(max(n, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of every ``length`` successive tokens."""
    n = len(tokens)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens.astype(np.uint64) * _powers(BASE, n), dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * _powers(pow(BASE, -1, 1 << 64), n - length + 1)


def _common_run(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray) -> int:
    n = min(len(a), len(b))
    ends = np.flatnonzero((a[:n] != b[:n]) | ~free_a[:n] | ~free_b[:n])
    return int(ends[0]) if len(ends) else n


def _free_windows(free: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` successive places are all free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[: max(len(taken) - length, 0)])


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common stretches (place in item, place in text, length), longest first."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles, length = [], min(len(item), len(text))
    while length >= least:
        starts, hashes, places = _free_windows(free_item, length), window_hashes(item, length), defaultdict(list)
        for i, h in zip(starts.tolist(), hashes[starts].tolist()):
            places[h].append(i)
        # No stretch can be longer than the longest free part of the item.
        room = np.diff(np.flatnonzero(~np.concatenate([[False], free_item, [False]]))).max() - 1
        found, candidates = [], _free_windows(free_text, length) if len(starts) else starts
        in_text = window_hashes(text, length)[candidates]
        for k in np.flatnonzero(np.isin(in_text, hashes[starts])).tolist():
            j = int(candidates[k])
            for i in places[int(in_text[k])]:
                longer = i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]
                if not longer and (run := _common_run(item[i:], text[j : j + room], free_item[i:], free_text[j : j + room])) >= length:
                    found.append((-run, i, j))
            if found and -found[-1][0] == room:
                break
        again = bool(found) and -found[-1][0] == room
        for run, i, j in sorted(found):
            if free_item[i : i - run].all() and free_text[j : j - run].all():
                free_item[i : i - run] = free_text[j : j - run] = False
                tiles.append((i, j, -run))
            else:
                again = True  # what is left of it may still be long enough
        if not again:
            length = length // 2 if length >= 2 * least else least if length > least else 0
    return tiles


class BenchmarkIndex:
    """The words of benchmark items and where each run of ``seed`` words occurs in them."""

    def __init__(self, items: list[tuple[object, str]], seed: int):
        self.seed, self.ids, self.items, self.numbers = seed, [], [], {}
        self.short: dict[int, dict[int, list[object]]] = {}  # ids of items below the seed's length, by length and hash
        hashes, owners, places = [], [], []
        for item_id, text in items:
            words = words_of(text)
            tokens = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.int64)
            if 0 < len(words) < seed:
                self.short.setdefault(len(words), {}).setdefault(int(window_hashes(tokens, len(words))[0]), []).append(item_id)
            elif words:
                h = window_hashes(tokens, seed)
                hashes.append(h)
                owners.append(np.full(len(h), len(self.items)))
                places.append(np.arange(len(h)))
                self.ids.append(item_id)
                self.items.append(tokens)
        joined = [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (hashes, owners, places)]
        order = np.argsort(joined[0], kind="stable")
        self.hashes, self.owners, self.places = (x[order] for x in joined)

    def leaks(self, text: str | None, coverage: float) -> Iterator[tuple[object, float, int]]:
        """Items of which the text holds at least ``coverage``: id, coverage and number of stretches."""
        words = words_of(text)
        tokens = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        for length, ids in self.short.items():
            for h in np.unique(window_hashes(tokens, length)).tolist():
                yield from ((item_id, 1.0, 1) for item_id in ids.get(h, ()))
        seeds = np.unique(window_hashes(tokens, self.seed))
        first, last = np.searchsorted(self.hashes, seeds), np.searchsorted(self.hashes, seeds, side="right")
        shared = [np.arange(a, b) for a, b in zip(first[first < last], last[first < last])]
        if not shared:
            return
        shared = np.concatenate(shared)
        for k in np.unique(self.owners[shared]).tolist():
            item = self.items[k]
            starts = self.places[shared[self.owners[shared] == k]]
            reachable = np.zeros(len(item), bool)
            for i in range(self.seed):
                reachable[starts + i] = True
            if reachable.mean() >= coverage:
                tiles = greedy_tiles(item, tokens, self.seed)
                covered = sum(t[2] for t in tiles) / len(item)
                if covered >= coverage:
                    yield self.ids[k], covered, len(tiles)


def benchmark_blocks(benchmark: DataFrame, seed: int, item_col: str = "item_id") -> Iterator[BenchmarkIndex]:
    """The benchmark, the query set of the search, in blocks small enough to carry to every task."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").alias("words")).dropna(subset=["words"]).distinct()
    blocks = int((items.agg(F.sum(F.length("words") / 2)).first()[0] or 0) // BLOCK_WORDS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).orderBy("item", "words").collect()
        yield BenchmarkIndex([(r["item"], r["words"]) for r in rows], seed)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = 0.8,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Documents that hold at least ``coverage`` of the words of a benchmark item, in stretches of ``seed`` or more.

    One row per document row and item: the id, the item's id, ``coverage`` and ``stretches``.  Case and punctuation
    do not count.  Items of fewer than ``seed`` words are found where all their words stand in a row.  Null texts hold
    nothing, and null items and those without words are held by none.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_kind = dict(benchmark.dtypes)[item_col]
    schema, item_type = f"{id_col} {dict(slim.dtypes)['id']}, {item_col} {item_kind}, coverage double, stretches int", ARROW[item_kind]

    def search(index: BenchmarkIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *leak) for row, text in enumerate(batch.column(1).to_pylist()) for leak in index.leaks(text, coverage)]
                rows, items, covered, stretches = zip(*found) if found else [()] * 4
                arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, item_type), pa.array(covered, pa.float64()), pa.array(stretches, pa.int32())]
                yield pa.RecordBatch.from_arrays(arrays, [id_col, item_col, "coverage", "stretches"])

        return slim.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(search, benchmark_blocks(benchmark, seed, item_col)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed: int = 5, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds a benchmark item."""
    at = docs.columns.index(text_col)

    def clean(rows: DataFrame, index: BenchmarkIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([next(index.leaks(t, coverage), None) is None for t in batch.column(at).to_pylist()], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    return reduce(clean, benchmark_blocks(benchmark, seed, item_col), docs)
