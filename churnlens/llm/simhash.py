"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Fingerprints within a few bits of each other are found without comparing all
pairs: the 64 bits are split into parts, and two fingerprints that differ in at
most ``max_bits`` must agree within some part's threshold, for any thresholds
that sum to ``max_bits - parts + 1``.  Bits that tend to agree go into the same
part, and every fingerprint gets the thresholds that promise it the fewest
candidates, -1 leaving a part out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import derive
from churnlens.llm.components import connected_components
from churnlens.session import materialize

SEED = 42
BITS = 64
SPACE = re.compile(rb"[ \t-\r]")
TEXT_BLOCK = 1 << 20
CHUNK_BITS = 11  # of the histograms that candidate counts are estimated from
CROWDED = 64  # distinct fingerprints that share a part's value, from which links are found by neighbourhood


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + TEXT_BLOCK)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes have it.

    A-Z are lower-cased; a text of fewer words than ``width`` is one shingle; one without
    words (or null) has fingerprint 0.  Long texts are read in blocks.
    """
    ones, n, words = np.zeros(BITS, dtype=np.int64), 0, []
    blocks = _word_blocks((text or "").encode("utf-8", "surrogatepass").lower())

    def add(shingles) -> int:
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        ones[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return len(hashes)

    for block in blocks:
        words = words + block
        if len(words) >= width:
            n += add(map(b" ".join, zip(*(words[i:] for i in range(width)))))
            words = words[len(words) - width + 1 :]
    if not n and words:
        n = add([b" ".join(words)])
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns ``others``, and ``fp``, the fingerprint as a signed 64-bit number."""

    def run(texts: list[str | None]) -> dict:
        return {"fp": np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64)}

    return derive(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *others), "text", run, "fp long")


def group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Split bits into parts of near-equal size, putting together those that agree most often beyond chance."""
    left, groups = set(range(len(agreement))), []
    for i in range(parts):
        size = len(agreement) // parts + (i < len(agreement) % parts)
        group = [max(left, key=lambda b: (sum(agreement[b, c] for c in left if c != b), -b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (agreement[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def _gather(fps: np.ndarray, bits: list[int]) -> np.ndarray:
    out = np.zeros(len(fps), dtype=np.int64)
    for i, bit in enumerate(bits):
        out |= ((fps >> bit) & 1) << i
    return out


def _flips(width: int, distance: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), distance)], dtype=np.int64)


def _agreement(distinct: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all fingerprints."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS), dtype=np.int64)
        for batch in batches:
            bits = ((batch["fp"].to_numpy()[:, None] >> np.arange(BITS)) & 1).astype(np.float64)
            total[:BITS] += (bits.T @ bits).astype(np.int64)
            total[BITS, 0] += len(bits)
        yield pd.DataFrame({"row": np.arange(BITS + 1), "counts": list(total)})

    sums = distinct.select("fp").mapInPandas(run, "row int, counts array<long>").select("row", F.posexplode("counts").alias("col", "n"))
    cells = np.zeros((BITS + 1, BITS))
    for r in sums.groupBy("row", "col").agg(F.sum("n").alias("n")).collect():
        cells[r["row"], r["col"]] = r["n"]
    both = cells[:BITS] / max(1.0, cells[BITS, 0])
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))


class Allocation:
    """Estimates candidates for each part and threshold, and allots thresholds by dynamic programming."""

    def __init__(self, distinct: DataFrame, rows: int, groups: list[list[int]], max_bits: int):
        self.groups, self.max_bits, self.rows = groups, max_bits, rows
        chunks = [(i, g[a : a + CHUNK_BITS]) for i, g in enumerate(groups) for a in range(0, len(g), CHUNK_BITS)]
        self.chunks = [(part, bits, self._within(np.zeros(1 << len(bits)))) for part, bits in chunks]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = [np.zeros(1 << len(bits), dtype=np.int64) for _, bits in chunks]
            for batch in batches:
                for total, (_, bits) in zip(counts, chunks):
                    total += np.bincount(_gather(batch["fp"].to_numpy(), bits), minlength=len(total))
            for k, total in enumerate(counts):
                at = np.flatnonzero(total)
                yield pd.DataFrame({"chunk": k, "value": at, "n": total[at]})

        counts = [np.zeros(1 << len(bits)) for _, bits in chunks]
        seen = distinct.select("fp").mapInPandas(run, "chunk int, value int, n long").groupBy("chunk", "value").agg(F.sum("n").alias("n"))
        for r in seen.collect():
            counts[r["chunk"]][r["value"]] = r["n"]
        self.chunks = [(part, bits, self._within(total / max(1, rows))) for (part, bits), total in zip(chunks, counts)]

    def _within(self, share: np.ndarray) -> list[np.ndarray]:
        """Share of fingerprints at distance 0, 1, ... from each value of a chunk."""
        values, width = np.arange(len(share)), int(np.log2(len(share)))
        return [sum((share[values ^ flip] for flip in _flips(width, d)), np.zeros(len(share))) for d in range(self.max_bits + 1)]

    def costs(self, fps: np.ndarray) -> np.ndarray:
        """[part, threshold + 1, fingerprint]: keys to look up and candidates to expect."""
        out = np.zeros((len(self.groups), self.max_bits + 2, len(fps)))
        for i, group in enumerate(self.groups):
            at = np.zeros((self.max_bits + 1, len(fps)))
            at[0] = 1
            for part, bits, within in self.chunks:
                if part == i:
                    here = _gather(fps, bits)
                    at = np.array([sum(at[d - e] * within[e][here] for e in range(d + 1)) for d in range(self.max_bits + 1)])
            keys = np.cumsum([len(_flips(len(group), d)) for d in range(self.max_bits + 1)])
            out[i, 1:] = np.cumsum(at, axis=0) * self.rows + keys[:, None]
        return out

    def thresholds(self, fps: np.ndarray) -> np.ndarray:
        """[part, fingerprint]: the cheapest thresholds that sum to ``max_bits - parts + 1``."""
        costs, parts = self.costs(fps), len(self.groups)
        # Thresholds are counted from -1, so that they are choices 0, 1, ... with sum max_bits + 1.
        best, choices = np.full((self.max_bits + 2, len(fps)), np.inf), []
        best[0] = 0
        for i in range(parts):
            options = np.full((self.max_bits + 2, self.max_bits + 2, len(fps)), np.inf)
            for total in range(self.max_bits + 2):
                for choice in range(total + 1):
                    options[total, choice] = best[total - choice] + costs[i, choice]
            choices.append(options.argmin(axis=1))
            best = options.min(axis=1)
        left, out, row = np.full(len(fps), self.max_bits + 1), np.zeros((parts, len(fps)), dtype=np.int64), np.arange(len(fps))
        for i in reversed(range(parts)):
            taken = choices[i][left, row]
            out[i], left = taken - 1, left - taken
        return out


def _entries(distinct: DataFrame, plan: Allocation) -> DataFrame:
    """Each fingerprint under its value in every part (``probe`` false), and under the values it looks up."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy()
            thresholds = plan.thresholds(fps)
            for i, group in enumerate(plan.groups):
                values = _gather(fps, group)
                yield pd.DataFrame({"part": i, "value": values, "fp": fps, "probe": False})
                for distance in range(plan.max_bits + 1):
                    who = thresholds[i] >= distance
                    flips = _flips(len(group), distance)
                    found = (values[who][:, None] ^ flips).ravel()
                    yield pd.DataFrame({"part": i, "value": found, "fp": np.repeat(fps[who], len(flips)), "probe": True})

    return distinct.select("fp").mapInPandas(run, "part int, value long, fp long, probe boolean")


def _neighbourhood_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """All links among ``crowded`` fingerprints, in time proportional to their number.

    Two fingerprints differ in at most two bits exactly if some value lies within one bit of both.
    Every fingerprint names the values within one bit; those that name the same one are linked.
    An odd ``max_bits`` also leaves one bit out of the comparison.  As fingerprints are distinct,
    few can name the same value.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = np.int64(1) << np.arange(BITS, dtype=np.int64)
        for batch in batches:
            fps = batch["fp"].to_numpy()
            for left_out in range(BITS) if max_bits % 2 else [-1]:
                base = fps & ~one[left_out] if max_bits % 2 else fps
                near = np.concatenate([base[:, None], base[:, None] ^ one], axis=1) if max_bits >= 2 else base[:, None]
                yield pd.DataFrame({"left_out": left_out, "value": near.ravel(), "fp": np.repeat(fps, near.shape[1])})

    named = crowded.select("fp").mapInPandas(run, "left_out int, value long, fp long")
    shared = named.groupBy("left_out", "value").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return shared.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct()


def near_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` (0 to 3) of each other.

    Where many fingerprints share a part's value, a chain of links stands for the pairs among them.
    """
    rows = distinct.count()
    parts = max_bits + 1
    while parts > 2 and rows >> (BITS // parts) > 8:  # more fingerprints need longer parts
        parts -= 1
    groups = group_bits(_agreement(distinct), parts)
    entries = materialize(_entries(distinct, Allocation(distinct, rows, groups, max_bits)), "simhash")
    stored = entries.where("not probe").drop("probe")
    crowded = materialize(stored.groupBy("part", "value").count().where(F.col("count") > CROWDED).drop("count"), "simhash")
    members = entries.join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
    rest = entries.join(crowded, ["part", "value"], "left_anti")
    probes = rest.where("probe").select("part", "value", F.col("fp").alias("a"))
    pairs = probes.join(rest.where("not probe").select("part", "value", F.col("fp").alias("b")), ["part", "value"])
    close = pairs.where(F.col("a") != F.col("b")).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return close.select("a", "b").unionByName(_neighbourhood_links(members, max_bits))


def _components(docs: DataFrame, width: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """One row per input row: ``id``, ``fp``, the ``root`` that names its group, and the group's smallest id as ``component_id``."""
    marks = materialize(fingerprints(docs, width, id_col, text_col), "simhash")
    distinct = materialize(marks.groupBy("fp").agg(F.min("id").alias("id")), "simhash")
    roots = connected_components(near_links(distinct, max_bits)) if max_bits else None
    groups = distinct.withColumn("root", F.col("fp"))
    if roots is not None:
        groups = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "id", F.coalesce("root", "fp").alias("root"))
    least = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    named = groups.join(least, "root").select("fp", "root", "component_id")
    return marks.join(named, "fp").select("id", "fp", "root", "component_id")


def simhash_groups(docs: DataFrame, width: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    One row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in the group.  Null and wordless texts have fingerprint 0 and are grouped like any
    other; null ids are never a ``component_id`` unless the whole group has none.
    """
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return _components(docs, width, max_bits, id_col, text_col).select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that share an id, or have none, are told apart by their fingerprints, so each group keeps exactly one row.
    """
    groups = materialize(_components(docs, width, max_bits, id_col, text_col), "simhash")
    surplus = groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    unclear = materialize(groups.groupBy("id").count().where("count > 1 or id is null").select(F.col("id").alias(id_col)), "simhash")
    if unclear.isEmpty():
        return docs.join(surplus, id_col, "left_anti").select(*docs.columns)
    single = docs.where(F.col(id_col).isNotNull()).join(unclear, id_col, "left_anti").join(surplus, id_col, "left_anti").select(*docs.columns)
    first = groups.where("id <=> component_id").groupBy("root").agg(F.min("fp").alias("fp"), F.first("component_id").alias("kept_id"))
    rows = docs.join(unclear, id_col, "left_semi").select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
    marked = fingerprints(rows.withColumn("_row", F.struct(*docs.columns)), width, id_col, text_col, ["_row"])
    chosen = marked.join(first, "fp").where("id <=> kept_id").dropDuplicates(["fp"])
    return single.unionByName(chosen.select("_row.*"))
