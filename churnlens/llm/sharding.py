"""Uniform shuffle of a corpus into shards of exact size.

How many rows each part of the input sends to each shard is drawn first, from
the hypergeometric law that a uniform random permutation of all rows implies.
Each part then permutes its own rows and deals them out by those counts, and
each shard permutes what it receives.  No global sort is needed and every
shard gets exactly its share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize

MAX_BROADCAST_RUNS = 2_000_000
MAX_DRAWS = 4_000_000
NUMPY_LIMIT = 10**9
ROW_BITS = 33  # monotonically_increasing_id(): partition above, row below


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement, for populations of any size.

    Above a billion items, where numpy draws no more, this inverts the distribution over twelve standard deviations around its mean;
    what lies beyond is less likely than a float can show.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    if total < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    mean = draws * good / total
    spread = 12 * (mean * bad / total * (total - draws) / max(1, total - 1)) ** 0.5 + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(weight, rng.random() * weight[-1], side="right").clip(0, len(k) - 1)])


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """Rows that each part sends to each target, with both margins exact."""
    rng = np.random.default_rng(seed)
    room = [int(x) for x in received]
    matrix = np.zeros((len(sent), len(room)), dtype=np.int64)
    for i, rows in enumerate(sent):
        left, space = int(rows), sum(room)
        for j, free in enumerate(room):
            space -= free
            matrix[i, j] = taken = hypergeometric(rng, free, space, left)
            room[j] -= taken
            left -= taken
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 7, rows_per_block: int = 100_000) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  Rows are never looked into, so
    nulls, repeated rows and empty texts are dealt like any others; columns
    named ``shard`` or ``slot`` are replaced.  A shard longer than
    ``rows_per_block`` is put in order block by block, so that no task holds a
    whole shard; the blocks take part in the draw like shards of their own.
    Blocks are longer where the draw would need more than ``MAX_DRAWS`` numbers.
    """
    docs = docs.drop("shard", "slot")
    permuted = docs.withColumn("_random", F.rand(seed)).sortWithinPartitions("_random").drop("_random")
    placed = materialize(permuted.withColumn("_at", F.monotonically_increasing_id()), "shuffle")
    part, place = F.shiftright("_at", ROW_BITS), F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    total = sum(sizes.values())

    targets = []  # (shard, first slot, rows)
    for shard in range(shards):
        rows = total // shards + (shard < total % shards)
        blocks = max(1, min(-(-rows // rows_per_block), MAX_DRAWS // (shards * max(1, len(sizes)))))
        edges = [rows * b // blocks for b in range(blocks + 1)]
        targets += [(shard, a, b - a) for a, b in zip(edges, edges[1:])]
    parts = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in parts], [t[2] for t in targets], seed)

    # A run is the stretch of a part's rows that goes to one target.  Parts are cut into
    # bins about as long as a run, so that the join meets one or two runs for each row.
    widths = [max(1, sizes[p] // len(targets)) for p in parts]
    runs = []
    for p, width, row in zip(parts, widths, matrix):
        end = 0
        for t, n in enumerate(row.tolist()):
            start, end = end, end + n
            if n:
                runs.append((p, width, start, end, t, *targets[t][:2]))
    spark = docs.sparkSession
    runs_df = spark.createDataFrame(runs, "_part long, _width long, _from long, _to long, _target int, shard int, _first long")
    bins = runs_df.withColumn("_bin", F.explode(F.expr("sequence(_from div _width, (_to - 1) div _width)")))
    widths_df = spark.createDataFrame(list(zip(parts, widths)), "_part long, _width long")
    if len(runs) <= MAX_BROADCAST_RUNS:
        bins, widths_df = F.broadcast(bins), F.broadcast(widths_df)
    rows = placed.withColumns({"_part": part, "_place": place}).join(widths_df, "_part")
    rows = rows.withColumn("_bin", F.expr("_place div _width")).drop("_width").join(bins.drop("_width"), ["_part", "_bin"])
    rows = rows.where("_place >= _from and _place < _to").withColumn("_random", F.rand(seed + 1))
    order = Window.partitionBy("_target").orderBy("_random", "_at")
    slot = F.col("_first") + F.row_number().over(order) - 1
    return rows.select(*docs.columns, "shard", slot.alias("slot"))


def shard_assignment(docs: DataFrame, shards: int, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document goes, without its text: id, ``size`` (UTF-8 bytes and an
    8-byte length field), CRC-32 of the text, ``shard`` and ``slot``.  A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(slim, shards, seed)
