"""Derive columns from texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}


def text_blocks(batch: pa.RecordBatch, at: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of its column ``at`` have about ``size`` bytes in each part, or one text more."""
    sizes = pc.binary_length(batch.column(at)).fill_null(0).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1).tolist(), len(batch)]
    for low, high in zip(edges, edges[1:]):
        yield batch.slice(low, high - low)


def derive(df: DataFrame, text_col: str, function: Callable[[list[str | None]], dict[str, Sequence]], schema: str, block: int = 1 << 40) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``function`` computes from a list of texts, in place of ``text_col``.

    ``block`` is about how many bytes of text it gets at once, where a batch has more.

    The other columns pass through untouched, whatever their type and nulls.
    """
    at = df.columns.index(text_col)
    new = StructType.fromDDL(schema)
    types = {f.name: ARROW[f.dataType.simpleString()] for f in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_blocks(batch, at, block) for batch in batches):
            found = function(batch.column(at).to_pylist())
            kept = [i for i in range(batch.num_columns) if i != at]
            arrays = [batch.column(i) for i in kept] + [pa.array(found[name], kind) for name, kind in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, [batch.schema.names[i] for i in kept] + list(types))

    return df.mapInArrow(run, StructType([f for i, f in enumerate(df.schema) if i != at] + new.fields))
