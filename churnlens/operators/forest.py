"""Random forests for two classes, grown level by level over a distributed table.

Each feature is cut into a few bins.  For every level of all trees, tasks count
their own rows by node, bin and class, and the sums of these counts decide the
splits.  The size of the counts depends on the trees, not on the rows, so a pass
costs time for its rows alone.  All counts are whole numbers, and a hash of a row's key
says how often each tree draws it: the same rows give the same forest, however they are
stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from math import exp, factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import materialize

ROWS_AT_ONCE = 1 << 14  # whose bins and places fit in the cache of a core
TREES_AT_ONCE = 8  # whose counts are handed on together
CELLS = 500  # values that are closer than about a 500th, absolute or relative, can share a bin
NO_CUT = 255  # every bin is at most this, so that all rows go left
TOP = 6  # levels passed in one step: their 64 ends are the bits of a number

# How often a bootstrap draws a row, by 16 random bits.
DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(n) for n in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


class Forest(NamedTuple):
    """Complete binary trees, a row each; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    cuts: list[np.ndarray]  # of each feature, between its bins
    feature: np.ndarray  # that a node asks for
    cut: np.ndarray  # rows whose bin is at most this go left
    share: np.ndarray  # of the second class in each node of the last level

    def probability(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Mean share of the second class over all trees, for rows given by feature."""
        width, total = self.share.shape[1], 0.0
        rows = BinnedRows(binned(values, self.cuts), 1 + max(map(len, self.cuts)))
        ends = open_ends(self.feature, self.cut, width, len(self.cuts), rows.bins)
        for feature, cut, share, some in zip(self.feature, self.cut, self.share, ends):
            total = total + share[rows.reached(feature, cut, some, width)]
        return total / len(self.share)

    def column(self, features: Sequence[str]) -> Column:
        @F.pandas_udf("double")
        def probability(*values: pd.Series) -> pd.Series:
            return pd.Series(self.probability([v.to_numpy() for v in values]))

        return probability(*features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a table with one row per tree."""
        cuts = [c.tolist() for c in self.cuts]
        rows = [(i, cuts, *(array.tobytes() for array in tree)) for i, tree in enumerate(zip(self.feature, self.cut, self.share))]
        spark.createDataFrame(rows, "tree int, cuts array<array<double>>, feature binary, cut binary, share binary").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        arrays = [np.stack([np.frombuffer(row[name], dtype=kind) for row in rows]) for name, kind in (("feature", np.uint8), ("cut", np.uint8), ("share", np.float64))]
        return cls([np.array(c) for c in rows[0]["cuts"]], *arrays)


def binned(values: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values)]).astype(np.uint8)


def open_ends(feature: np.ndarray, cut: np.ndarray, width: int, features: int, bins: int) -> np.ndarray:
    """For each tree, feature and bin, which nodes that feature leaves open to a row, as bits of a number.

    The nodes are those of the level of ``width`` nodes, or of level ``TOP`` if that comes before.  A row comes to the
    only node that all its features leave open.
    """
    levels = min(width.bit_length() - 1, TOP)
    trees, places = np.arange(len(feature)), np.arange(bins)
    ends = np.full((len(feature), features, bins), (1 << (1 << levels)) - 1, dtype=np.uint64)
    for level in range(levels):
        half = 1 << (levels - level - 1)
        for node in range(1 << level):
            left = ((1 << half) - 1) << (2 * half * node)
            at = (1 << level) - 1 + node
            goes_right = places > cut[:, at, None]
            ends[trees, feature[:, at]] &= ~np.where(goes_right, np.uint64(left), np.uint64(left << half))
    return ends


class BinnedRows:
    """Rows as the bins of their features, to be sent down many trees."""

    def __init__(self, found: np.ndarray, bins: int):
        """``found`` has the bin of each feature (first axis) and row."""
        self.bins, self.size, self.flat = bins, found.shape[1], found.ravel()
        # Two features are looked up at once.
        self.pairs = [(found[i].astype(np.intp) * bins + found[i + 1]) if i + 1 < len(found) else found[i].astype(np.intp) for i in range(0, len(found), 2)]

    def reached(self, feature: np.ndarray, cut: np.ndarray, ends: np.ndarray, width: int, rows: np.ndarray | None = None) -> np.ndarray:
        """The node that each row, or each of ``rows``, comes to in the level of ``width`` nodes, counted from 0.

        ``ends`` are the tree's ``open_ends``.
        """
        # Most of the time of a fit goes into this and the counting; "clip" lets numpy skip its check of each place.
        left = None
        for i, pair in enumerate(self.pairs):
            table = (ends[2 * i, :, None] & ends[2 * i + 1]).ravel() if 2 * i + 1 < len(ends) else ends[2 * i]
            found = table.take(pair if rows is None else pair.take(rows, mode="clip"), mode="clip")
            left = found if left is None else np.bitwise_and(left, found, out=left)
        # One bit is left; those below it are as many as the nodes before this one.
        left -= np.uint64(1)
        node, top = np.bitwise_count(left).astype(np.intp), min(width.bit_length() - 1, TOP)
        if width >> top > 1:
            rows = np.arange(self.size) if rows is None else rows
            start = feature.astype(np.intp) * self.size
            node += (1 << top) - 1
            at, value, bound = np.empty_like(node), np.empty(len(node), dtype=np.uint8), np.empty(len(node), dtype=np.uint8)
            for _ in range(width.bit_length() - 1 - top):
                np.take(start, node, out=at, mode="clip")
                at += rows
                np.take(self.flat, at, out=value, mode="clip")
                np.take(cut, node, out=bound, mode="clip")
                node += node
                node += value > bound
                node += 1
            node -= width - 1
        return node


def draws(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """How often the tree with this ``salt`` draws each row."""
    mixed = keys ^ salt
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    mixed >>= np.uint64(48)
    return DRAWS.take(mixed.view(np.int64), mode="clip")


def feature_cuts(rows: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Values that cut each feature into at most ``bins`` parts of about equal size."""
    each = rows.select(F.posexplode(F.array(*features)).alias("feature", "value"))
    cells = each.groupBy("feature", F.round(F.asinh("value") * CELLS).alias("cell")).agg(F.max("value").alias("top"), F.count("*").alias("n"))
    found = []
    for _, cell in cells.toPandas().sort_values(["feature", "top"]).groupby("feature"):
        top, upto = cell["top"].to_numpy(), cell["n"].to_numpy().cumsum()
        if len(top) > bins:
            top = top[np.unique(np.append(np.searchsorted(upto, upto[-1] * np.arange(1, bins) / bins), len(top) - 1))]
        found.append(top[:-1])
    return found


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= ROWS_AT_ONCE:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def blocks_of(rows: DataFrame, features: Sequence[str], cuts: Sequence[np.ndarray]) -> DataFrame:
    """``rows`` in blocks of some thousand, with their keys, classes and bins as bytes, which every level can read at once."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            columns = chunk["key"].to_numpy(), chunk["label"].to_numpy().astype(np.uint8), binned([chunk[f].to_numpy() for f in features], cuts)
            yield pd.DataFrame({name: [column.tobytes()] for name, column in zip(("keys", "classes", "bins"), columns)})

    return materialize(rows.mapInPandas(pack, "keys binary, classes binary, bins binary"), "forest-blocks")


def best_splits(counts: np.ndarray, weights: np.ndarray, least_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The split of each node that lowers the Gini impurity most, from counts by node, feature, bin and class.

    Returns the feature's place, or -1 where no split helps, the last bin on the left, and the rows by side and class.
    """
    left = counts.cumsum(axis=2)
    sides = np.stack([left, left[:, :, -1:] - left], axis=3)
    weighted = sides * weights
    total = weighted.sum(axis=-1)
    # The impurity of a side, times its weight, is 2 a b / (a + b).
    impurity = (2 * weighted.prod(axis=-1) / np.maximum(total, 1e-300)).sum(axis=-1)
    whole = impurity[:, :1, -1:]
    allowed = (sides.sum(axis=-1) >= least_rows).all(axis=-1) & (impurity < whole * (1 - 1e-9))
    impurity = np.where(allowed, impurity, np.inf).reshape(len(counts), -1)
    best = impurity.argmin(axis=1)
    nodes = np.arange(len(counts))
    place, cut = np.divmod(best, counts.shape[2])
    return np.where(np.isfinite(impurity[nodes, best]), place, -1), cut, sides[nodes, place, cut]


def fit(
    frame: DataFrame, key: str, label: str, features: Sequence[str], weights: Sequence[float], trees: int, depth: int, bins: int, least_rows: int, seed: int
) -> Forest:
    """Fit ``trees`` trees to the rows of ``frame``, whose ``label`` is 0 or 1; ``weights`` are those of the two classes.

    Every tree draws as many rows as there are, with repeats, and every node chooses among as many features as the
    root of their number.  Nodes have at least ``least_rows`` drawn rows.
    """
    # Each row meets every tree, so even a small table is worth spreading over all cores.
    rows = frame.select(F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), *features)
    rows = materialize(rows.repartition(frame.sparkSession.sparkContext.defaultParallelism, "key"), "forest-rows")
    cuts = feature_cuts(rows, features, min(bins, NO_CUT))
    blocks = blocks_of(rows, features, cuts)
    bins, asked = 1 + max(map(len, cuts)), int(np.ceil(np.sqrt(len(features))))
    random, weights = np.random.default_rng(seed), np.array(weights)
    salts = random.integers(0, 1 << 64, trees, dtype=np.uint64)
    feature = np.zeros((trees, (1 << depth) - 1), dtype=np.uint8)
    cut = np.full(feature.shape, NO_CUT, dtype=np.uint8)
    share, growing = np.full((trees, 1), 0.5), np.ones((trees, 1), dtype=bool)

    for level in range(depth):
        width = 1 << level
        choice = random.random((trees, width, len(features))).argsort(axis=2)[:, :, :asked].astype(np.uint8)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros((trees, asked, width * bins * 2), dtype=np.int32)
            ends = open_ends(feature, cut, width, len(features), bins)
            for block in chain.from_iterable(batch.itertuples() for batch in batches):
                keys, classes = np.frombuffer(block.keys, dtype=np.uint64), np.frombuffer(block.classes, dtype=np.uint8)
                found = BinnedRows(np.frombuffer(block.bins, dtype=np.uint8).reshape(len(features), -1), bins)
                twice = found.flat.astype(np.uint16) * 2
                for tree in range(trees):
                    drawn = draws(keys, salts[tree])
                    some = np.flatnonzero(drawn > 0)  # over a third of the rows are not drawn
                    node, times = found.reached(feature[tree], cut[tree], ends[tree], width, some), drawn[some].astype(np.float64)
                    cell = node * (2 * bins)
                    cell += classes[some]
                    for place in range(asked):
                        at = (choice[tree, :, place].astype(np.intp) * len(keys)).take(node, mode="clip")
                        at += some
                        value = cell + twice.take(at, mode="clip")
                        counts[tree, place] += np.bincount(value, times, counts.shape[2]).astype(np.int32)
            for first in range(0, trees, TREES_AT_ONCE):
                some = range(first, min(first + TREES_AT_ONCE, trees))
                yield pd.DataFrame({"tree": some, "counts": [counts[tree].tobytes() for tree in some]})

        def split(part: pd.DataFrame) -> pd.DataFrame:
            counts = sum(np.frombuffer(c, dtype=np.int32).astype(np.int64) for c in part["counts"])
            counts = counts.reshape(asked, width, bins, 2).swapaxes(0, 1)
            place, last, sides = best_splits(counts, weights, least_rows)
            made = np.column_stack([place, last, sides.reshape(width, 4)]).astype(np.int64)
            return pd.DataFrame({"tree": part["tree"].iloc[:1], "splits": [made.tobytes()]})

        counted = blocks.mapInPandas(count, "tree int, counts binary")
        splits = counted.groupBy("tree").applyInPandas(split, "tree int, splits binary").collect()
        made = np.stack([np.frombuffer(s["splits"], dtype=np.int64).reshape(width, 6) for s in sorted(splits, key=lambda s: s["tree"])])
        place, last, sides = made[..., 0], made[..., 1], made[..., 2:].reshape(trees, width, 2, 2) * weights
        growing &= place >= 0
        level_nodes = slice(width - 1, 2 * width - 1)
        feature[:, level_nodes] = np.take_along_axis(choice, np.maximum(place, 0)[..., None], 2)[..., 0]
        cut[:, level_nodes] = np.where(growing, last, NO_CUT)
        # Where a tree stops growing, what lies below has the node's own share.
        shares = sides[..., 1] / np.maximum(sides.sum(axis=-1), 1e-300)
        share = np.where(growing[..., None], shares, share[..., None]).reshape(trees, 2 * width)
        growing = np.repeat(growing, 2, axis=1)
        if not growing.any():
            feature, cut = feature[:, : 2 * width - 1], cut[:, : 2 * width - 1]
            break
    return Forest(cuts, feature, cut, share)
