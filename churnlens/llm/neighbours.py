"""Approximate nearest neighbours from balanced posting lists.

Vectors are stored in lists around centroids; one near a border is stored in
several.  A query walks the graph of centroids and reads the lists whose centroid
is at most so many times as far away as the nearest one.  Which ratio it takes
depends on how much the vectors cluster, so it is measured: some queries are
compared with all vectors, and the lists that hold their true neighbours show how
far the others have to look.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize

BLOCK_ROWS = 4_000  # vectors of a list that are compared at once
ROWS_AT_ONCE = 256
WALKS_AT_ONCE = 64
PRODUCTS_AT_ONCE = 1 << 22  # cosines with all centroids that are held at once
LEAST_DISTANCE = 0.1  # a query nearer to a centroid than this is taken to be this far away, so that ratios have a meaning


class CentroidGraph(NamedTuple):
    centroids: np.ndarray  # unit length
    links: np.ndarray  # the nearest other centroids of each
    entries: np.ndarray  # where searches start

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids of each unit vector that a walk over the graph finds: numbers and cosines, nearest first."""
        n = len(vectors)
        beam = np.broadcast_to(self.entries, (n, len(self.entries)))
        width, before = min(width, len(self.centroids)), None
        while True:
            around = np.concatenate([beam, self.links[beam].reshape(n, -1)], axis=1) if before is not None else beam
            around = np.sort(around, axis=1)
            cosines = np.einsum("nkd,nd->nk", self.centroids[around], vectors)
            cosines[:, 1:][around[:, 1:] == around[:, :-1]] = -np.inf
            order = np.argsort(-cosines, axis=1, kind="stable")[:, :width]
            beam, cosines = np.take_along_axis(around, order, 1), np.take_along_axis(cosines, order, 1)
            if before is not None and beam.shape == before.shape and (beam == before).all():
                return beam, cosines
            before = beam

    def relative_distances(self, vectors: np.ndarray, ratio: float, width: int = 16) -> np.ndarray:
        """Each unit vector's distance to every centroid that a walk meets, in distances to the nearest; infinite for others.

        The walk goes on from all centroids within ``ratio``, and from the ``width`` nearest, until it meets no new one.
        """
        lists = len(self.centroids)
        distance = np.full((len(vectors), lists), np.inf, dtype=np.float32)
        left = np.zeros(distance.shape, dtype=bool)
        met = left.copy()
        met[:, self.entries] = True
        while met.any():
            who, which = np.nonzero(met)
            cosines = np.einsum("pd,pd->p", self.centroids[which], vectors[who])
            distance[who, which] = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            nearest = np.maximum(distance.min(axis=1, keepdims=True), LEAST_DISTANCE)
            bound = np.maximum(ratio * nearest, np.partition(distance, min(width, lists) - 1, axis=1)[:, min(width, lists) - 1, None])
            who, which = np.nonzero((distance <= bound) & np.isfinite(distance) & ~left)
            left[who, which] = True
            met[:] = False
            met[who[:, None], self.links[which]] = True
            met &= np.isinf(distance)
        return distance / nearest


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length one, also those whose squares are too small or large for a float; zeros stay."""
    largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
    rows = rows / np.where(largest > 0, largest, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def _stacked(vectors: pd.Series) -> np.ndarray:
    return _unit(np.stack(vectors.to_list()).astype(np.float64))


def _cosines(rows: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """The cosines of ``rows`` with all centroids, a few rows at a time."""
    step = max(1, PRODUCTS_AT_ONCE // len(centroids))
    for start in range(0, len(rows), step):
        yield rows[start : start + step] @ centroids.T


def balanced_centroids(sample: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of groups of equal size, made by halving groups across their longest spread."""
    groups, made = [(-len(sample), 0, sample)], 1
    while len(groups) < lists and groups[0][0] < -1:
        group = heapq.heappop(groups)[2]
        axis = rng.standard_normal(group.shape[1]).astype(group.dtype)
        centred = group - group.mean(axis=0, dtype=np.float64).astype(group.dtype)
        for _ in range(8):
            axis = centred.T @ (centred @ axis)
            axis /= max(np.linalg.norm(axis), 1e-30)
        order = np.argsort(centred @ axis, kind="stable")
        for half in (group[order[: len(group) // 2]], group[order[len(group) // 2 :]]):
            heapq.heappush(groups, (-len(half), made, half))
            made += 1
    centroids = _unit(np.array([group.mean(axis=0, dtype=np.float64) for _, _, group in groups]))
    del groups
    for _ in range(3):
        nearest = np.concatenate([cosines.argmax(axis=1) for cosines in _cosines(sample, centroids.astype(sample.dtype))])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centroids)
    return centroids.astype(np.float32)


def _drawn(vectors: DataFrame, rows: int, most: int, seed: int, kind: type = np.float64) -> tuple[np.ndarray, np.ndarray]:
    """About ``most`` of the ``rows`` vectors, or all if there are fewer, in order of their id: ids and vectors at length one."""
    share = int(min(1.0, most / max(rows, 1)) * (1 << 40))
    drawn = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "rep"), F.lit(1 << 40)) < share).select("rep", "vector").toArrow()
    if not len(drawn):
        return np.empty(0, dtype=np.int64), np.empty((0, 0), dtype=kind)
    # Arrow keeps the numbers of all vectors in a row; as Python objects they would take eight times the memory.
    parts = []
    for batch in drawn.to_batches(max_chunksize=BLOCK_ROWS):
        if len(batch):
            numbers = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            parts.append(_unit(numbers.reshape(len(batch), -1).astype(np.float64)).astype(kind))
    ids = drawn.column("rep").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], np.concatenate(parts)[order]


def fit_graph(vectors: DataFrame, rows: int, list_rows: int, max_rows: int, links: int = 24, seed: int = 9) -> CentroidGraph:
    """Centroids for lists of about ``list_rows``, learnt from about ``max_rows`` vectors, drawn by a hash of the id, or from all if there are fewer."""
    sample = _drawn(vectors, rows, max_rows, seed, np.float32)[1]
    lists = max(1, min(-(-rows // list_rows), len(sample) // 4))
    rng = np.random.default_rng(seed)
    centroids = balanced_centroids(sample, lists, rng)
    near = np.concatenate([np.argpartition(-cosines, min(links, len(centroids) - 1), axis=1)[:, : links + 1].astype(np.int32) for cosines in _cosines(centroids, centroids)])
    entries = np.unique(np.linspace(0, len(centroids) - 1, 32).astype(np.int64))
    return CentroidGraph(centroids, near, entries)


def _storing_lists(graph: CentroidGraph, ratio: float, width: int):
    """Lists that store each vector: those whose distance is within ``ratio`` of the nearest centroid's.

    A list is left out if an already chosen centroid is nearer to its centroid than the vector is.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                near, cosines = graph.search(_stacked(part["vector"]).astype(np.float32), width)
                distance = np.sqrt(np.maximum(2 - 2 * cosines, 0))
                chosen = distance <= ratio * distance[:, :1] + 1e-6
                between = np.sqrt(np.maximum(2 - 2 * np.einsum("nkd,njd->nkj", graph.centroids[near], graph.centroids[near]), 0))
                for k in range(1, near.shape[1]):
                    chosen[:, k] &= ~(chosen[:, :k] & (between[:, k, :k] < distance[:, k : k + 1])).any(axis=1)
                who, which = np.nonzero(chosen)
                yield pd.DataFrame({"list": near[who, which], "rep": part["rep"].to_numpy()[who], "vector": part["vector"].to_numpy()[who]})

    return run


def _read_lists(graph: CentroidGraph, ratio: float):
    """The lists that each query reads: those within ``ratio`` of the nearest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), WALKS_AT_ONCE):
                part = batch.iloc[start : start + WALKS_AT_ONCE]
                who, which = np.nonzero(graph.relative_distances(_stacked(part["vector"]).astype(np.float32), ratio) <= ratio)
                yield pd.DataFrame({"list": which, "rep": part["rep"].to_numpy()[who], "vector": part["vector"].to_numpy()[who]})

    return run


def _best(score: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` largest scores of each row; of equal ones the first columns."""
    n = min(n, score.shape[1])
    least = np.partition(score, score.shape[1] - n, axis=1)[:, -n]
    who, which = np.nonzero(score >= least[:, None])
    order = np.lexsort((which, -score[who, which], who))
    who, which = who[order], which[order]
    kept = np.arange(len(who)) - np.searchsorted(who, who) < n
    return who[kept], which[kept]


def ratio_to_read(distinct: DataFrame, stored: DataFrame, asked: DataFrame, graph: CentroidGraph, k: int, recall: float, sample: int, seed: int = 9) -> float:
    """Up to how many times the nearest centroid's distance queries must read to find the share ``recall`` of their ``k`` nearest vectors.

    Measured on about ``sample`` of the queries, drawn by a hash, which are compared with all vectors.
    """
    reps, queries = _drawn(asked, asked.count(), sample, seed)
    if not len(reps):
        return 1.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["rep"].to_numpy()
            score = queries @ _stacked(batch["vector"]).T
            score[reps[:, None] == ids] = -np.inf
            who, which = _best(score, k)
            yield pd.DataFrame({"query": who, "rep": ids[which], "score": score[who, which]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    near = distinct.mapInPandas(run, "query int, rep long, score double").where("score >= -2")
    near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("query", "rep")
    held = stored.select("rep", "list").join(F.broadcast(near), "rep").toPandas()
    if not len(held):
        return 1.0
    all_lists = np.sqrt(np.maximum(2 - 2 * (queries.astype(np.float32) @ graph.centroids.T), 0))
    held["ratio"] = (all_lists / np.maximum(all_lists.min(axis=1, keepdims=True), LEAST_DISTANCE))[held["query"], held["list"]]
    needed = np.sort(held.groupby(["query", "rep"])["ratio"].min().to_numpy())
    return max(1.0, float(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])) + 1e-4


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    list_rows: int = 250,
    store_ratio: float = 1.15,
    recall: float = 0.99,
    measured_queries: int = 400,
    max_fit_rows: int = 100_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` by cosine for each row of ``queries``, other than the row itself.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, its cosine in double precision;
    equal scores go by the smaller id.  Null vectors, those of length zero, with null or non-finite components or
    of another dimension than most, and rows with a null id, take no part.  Equal vectors are indexed once.
    Every query reads the lists within a ratio of its nearest centroid's distance, such that ``measured_queries`` of them
    find the share ``recall`` of their true neighbours.
    """
    usable = f"id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable)

    rows = clean(embeddings)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    output = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], output)
    rows, asked = rows.where(F.size("vector") == sizes["n"]), clean(queries).where(F.size("vector") == sizes["n"])
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of anything.
    equal = Window.partitionBy("vector")
    first = rows.withColumn("n", F.row_number().over(equal.orderBy("id"))).where(F.col("n") <= k + 1)
    twins = materialize(first.withColumn("rep", F.min("id").over(equal)), "neighbours")
    distinct = twins.where("n = 1").select("rep", "vector")
    graph = fit_graph(distinct, distinct.count(), list_rows, max_fit_rows)

    kind = dict(distinct.dtypes)["vector"]
    schema = f"list long, rep long, vector {kind}"
    stored = materialize(distinct.mapInPandas(_storing_lists(graph, store_ratio, 8), schema), "neighbours")
    named = materialize(asked.join(distinct, "vector", "left").select(F.col("id").alias("query_id"), F.coalesce("rep", "id").alias("rep"), "vector"), "neighbours")
    probes = named.groupBy("rep").agg(F.first("vector").alias("vector"))
    ratio = ratio_to_read(distinct, stored, probes, graph, k, recall, measured_queries)
    probes = probes.mapInPandas(_read_lists(graph, ratio), schema)
    # A long list is cut into blocks, and its queries go to all of them.
    blocks = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    stored = stored.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int")).drop("blocks")
    probes = probes.join(blocks, "list").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"rep": [], "near": [], "score": []}).astype({"rep": "int64", "near": "int64"})
        held = held.sort_values("rep")
        b, ids = _stacked(held["vector"]), held["rep"].to_numpy()
        out = []
        for start in range(0, len(asked), ROWS_AT_ONCE):
            part = asked.iloc[start : start + ROWS_AT_ONCE]
            score = _stacked(part["vector"]) @ b.T
            who, which = _best(score, k + 1)
            out.append(pd.DataFrame({"rep": part["rep"].to_numpy()[who], "near": ids[which], "score": score[who, which]}))
        return pd.concat(out)

    grouped = probes.groupBy("list", "block").cogroup(stored.groupBy("list", "block"))
    hits = grouped.applyInPandas(compare, "rep long, near long, score double").groupBy("rep", "near").agg(F.max("score").alias("score"))
    order = Window.partitionBy("rep").orderBy(F.desc("score"), "near")
    hits = hits.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")
    pairs = named.select("query_id", "rep").join(hits, "rep").drop("rep").join(twins.select(F.col("rep").alias("near"), "id"), "near").where("id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
