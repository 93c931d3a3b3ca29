"""Sums over a row's items of what a corpus-wide table says about each item.

Few items make up most of any text.  Those are carried to every task, up to a
fixed number; the rare ones are joined.  As no rare item is in many rows, the
join has no hot keys, and both ways give the same sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ITEMS_AT_ONCE = 1 << 17


def frequent_from(table: DataFrame, count_col: str, most: int) -> int:
    """The count from which on an item is frequent, so that at most ``most`` items are; 0 if all can be."""
    by_power = table.groupBy(F.floor(F.log2(F.col(count_col) + 1)).cast("int").alias("power")).agg(F.count("*").alias("items")).collect()
    items = 0
    for power, n in sorted(map(tuple, by_power), reverse=True):
        items += n
        if items > most:
            return 2 ** (power + 1) - 1
    return 0


class Frequent:
    """Figures of frequent items, carried to every task."""

    def __init__(self, table: DataFrame, figures: list[str]):
        """``table`` has one row per ``key``, a long; its size must have a bound."""
        carried = table.select("key", *figures).orderBy("key").toPandas()
        self.index = None  # built by each task
        self.shared = table.sparkSession.sparkContext.broadcast([carried[name].to_numpy() for name in carried])

    def sums(self, items: np.ndarray, edges: np.ndarray) -> tuple[list[np.ndarray], pa.ListArray]:
        """Each figure's sum over the items between two edges, and lists of the items that aren't frequent."""
        if self.index is None:
            self.index = pd.Index(self.shared.value[0])
        place = self.index.get_indexer(items)
        known, added = place >= 0, []
        for column in self.shared.value[1:]:
            figures = np.append(column, column.dtype.type(0))[place]  # -1, for an unknown item, is the 0 at the end
            total = np.add.reduceat(np.append(figures, column.dtype.type(0)), edges[:-1]) if len(edges) > 1 else figures
            total[edges[1:] == edges[:-1]] = 0
            added.append(total)
        left = np.concatenate([[0], np.cumsum(~known)])[edges].astype(np.int32)
        return added, pa.ListArray.from_arrays(pa.array(left), pa.array(items[~known]))


def summed(batches: Iterator[pa.RecordBatch], at: int, frequent: Frequent, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Look up the lists in column ``at``, about ``ITEMS_AT_ONCE`` items at a time: a batch of long lists has millions."""
    for batch in batches:
        sizes = batch.column(at).value_lengths().fill_null(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // ITEMS_AT_ONCE)) + 1).tolist(), len(batch)]
        for low, high in pairwise(cuts):
            part, edges = batch.slice(low, high - low), np.concatenate([[0], np.cumsum(sizes[low:high])])
            columns = list(part.columns)
            added, columns[at] = frequent.sums(part.column(at).flatten().to_numpy(), edges)
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, [np.diff(edges), *added])], names)


def sum_frequent(rows: DataFrame, items: str, frequent: Frequent, sums: str) -> DataFrame:
    """``rows`` with the columns of ``sums`` (names and types), one for each figure of ``frequent``.

    They add up the figures of the row's ``items``, an array of longs, of which only those that aren't frequent are left.
    Column ``n_<items>`` has the number of all.
    """
    at = rows.columns.index(items)
    schema = StructType(rows.schema.fields + StructType.fromDDL(f"n_{items} bigint, {sums}").fields)

    return rows.mapInArrow(lambda batches: summed(batches, at, frequent, schema.fieldNames()), schema)


def add_rare(rows: DataFrame, items: str, table: DataFrame, sums: dict[str, str]) -> DataFrame:
    """``rows`` with what ``table`` says about the items left over added to ``sums``.

    ``table`` has one row per ``key``.  Column ``_row`` tells rows apart and must be stored, not made anew on each read.
    """
    found = rows.select("_row", F.explode(items).alias("key")).join(table, "key").groupBy("_row")
    found = found.agg(*[F.sum(column).alias(f"_{name}") for name, column in sums.items()])
    joined = rows.drop(items).join(found, "_row", "left")
    return joined.withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}).drop(*[f"_{name}" for name in sums])
