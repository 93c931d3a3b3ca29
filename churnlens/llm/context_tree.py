"""Score texts by context-tree weighting: how likely is each next byte, given the bytes before it?

Each byte is eight binary decisions.  For every decision and every context of
0 to ``DEPTH`` bytes, the training texts say how often it went either way, from
which Krichevsky and Trofimov estimate the next one.  A context's weight against
the longer ones that end in it follows from how well it coded the training
texts, so all depths are mixed without any setting to tune.

Counting and mixing are Spark jobs over the distinct sequences of ``DEPTH`` + 1
bytes, split by the last two bytes of the context; only figures for contexts of
one byte at most, of which there are 256, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.llm.columns import text_blocks
from churnlens.llm.lookup import Frequent, add_rare, frequent_from
from churnlens.session import materialize

DEPTH = 5
END = b"\xff"  # no UTF-8 text has this byte
TEXT_BLOCK = 1 << 20
HASHES_KEPT = 200_000
PIECES_KEPT = 2_000_000


class _Hashes(dict):
    """64-bit hashes of words, as signed numbers."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        self[word] = value = value - (1 << 64) if value >> 63 else value
        return value

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        """The tokens of all texts: their words, and after each text its end, which is the empty word."""
        if len(self) > HASHES_KEPT:
            self.clear()
        return np.array([self[word] for words in texts for word in (*words, b"")], dtype=np.int64)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _sequences(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and of their ends after its context, nearest byte first, as one number; and where texts begin."""
    joined = [b" ".join(words) for words in texts]
    data = np.frombuffer(END * DEPTH + b"".join([text + END * DEPTH for text in joined]), dtype=np.uint8).astype(np.int64)
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back : len(data) - back] << 8 * (DEPTH + 1 - back)
    sizes = np.array([len(text) + 1 for text in joined], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + DEPTH - 1)])[:-1]
    padding = ((starts + sizes)[:, None] + np.arange(DEPTH - 1)).ravel()
    return np.delete(keys, padding), np.concatenate([[0], np.cumsum(sizes)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows in blocks of about a megabyte of text, which is the last column, with the words of each text."""
    for batch in batches:
        for block in text_blocks(batch, batch.num_columns - 1, TEXT_BLOCK):
            yield block, [_words(text) for text in block.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()]


class _Tally:
    """Counts by key, from sorted pieces that are merged now and then."""

    def __init__(self):
        self.pieces, self.size = [], 0

    def add(self, keys: np.ndarray, known: bool) -> None:
        keys, uses = np.unique(keys, return_counts=True)
        self.pieces.append((keys, uses * known, uses))
        self.size += len(keys)
        if self.size > PIECES_KEPT:
            self.pieces = [self.merged()]
            self.size = len(self.pieces[0][0])

    @property
    def full(self) -> bool:
        """Whether even merged counts take much memory."""
        return len(self.pieces) == 1 and self.size > PIECES_KEPT // 2

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, n, uses = map(np.concatenate, zip(*self.pieces)) if self.pieces else [np.zeros(0, dtype=np.int64)] * 3
        keys, place = np.unique(keys, return_inverse=True)
        return keys, *(np.bincount(place, counts, len(keys)).astype(np.int64) for counts in (n, uses))


def count_contexts(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Each word (``kind`` word) and each sequence (``kind`` bytes) of all texts, with its ``uses`` there.

    ``n`` counts those in training texts only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tallies = _Hashes(), {"word": _Tally(), "bytes": _Tally()}

        def taken(kind: str) -> pa.RecordBatch:
            keys, n, uses = tallies[kind].merged()
            tallies[kind] = _Tally()
            return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), *map(pa.array, (keys, n, uses))], ["kind", "key", "n", "uses"])

        for batch, texts in _blocks(batches):
            learnt = batch.column(0).to_pylist()
            for known in (True, False):
                part = [words for words, training in zip(texts, learnt) if training == known]
                tallies["word"].add(hashes.of(part), known)
                tallies["bytes"].add(_sequences(part)[0], known)
            yield from [taken(kind) for kind, tally in tallies.items() if tally.full]
        yield from map(taken, tallies)

    rows = docs.select(F.coalesce(training, F.lit(False)).alias("training"), text_col)
    found = rows.mapInArrow(run, "kind string, key long, n long, uses long")
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, eight steps up, where it is exact to double precision."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - sum(np.log(x + k) for k in range(8))


class _Level(NamedTuple):
    """Decisions in contexts of one length: their keys, counts, log probability of the training texts, and own weight."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    weight: np.ndarray

    def next_one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def _level(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> _Level:
    """``longer`` is the log probability under the longer contexts together, None at full depth."""
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    if longer is None:
        return _Level(keys, zeros, ones, own, np.ones(len(keys)))
    weighted = np.logaddexp(own, longer) - np.log(2)
    return _Level(keys, zeros, ones, weighted, np.exp(own - np.log(2) - weighted))


def _shorter(level: _Level) -> tuple[_Level, np.ndarray]:
    """The level of contexts one byte shorter, and where each decision of ``level`` is in it."""
    keys, place = np.unique(level.keys >> 16 << 8 | level.keys & 255, return_inverse=True)
    zeros, ones, longer = (np.bincount(place, weights, len(keys)) for weights in (level.zeros, level.ones, level.log_weighted))
    return _level(keys, zeros, ones, longer), place


def _decisions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each sequence's last byte, given the bits before, and how each went."""
    bit = np.arange(8)
    byte = (keys & 255)[:, None]
    return (keys >> 8 << 8)[:, None] | (1 << bit) | byte >> (8 - bit), byte >> (7 - bit) & 1


def _deep_levels(keys: np.ndarray, n: np.ndarray) -> tuple[list[_Level], list[np.ndarray], np.ndarray]:
    """Levels of contexts of ``DEPTH`` to 2 bytes, where each decision is in the next level, and how decisions went."""
    decisions, went = _decisions(keys)
    nodes, place = np.unique(decisions, return_inverse=True)
    place, times = place.ravel(), np.repeat(n, 8)
    zeros, ones = (np.bincount(place, times * (went.ravel() == way), len(nodes)) for way in (0, 1))
    levels, places = [_level(nodes, zeros, ones, None)], [place]
    for _ in range(DEPTH - 2):
        level, place = _shorter(levels[-1])
        levels.append(level)
        places.append(place)
    return levels, places, went


def _shallow_mix(totals: pd.DataFrame) -> np.ndarray:
    """Per decision in a context of one byte: the mixed probability of a one so far, and the weight left for longer contexts."""
    one = _level(totals["key"].to_numpy(), *(totals[c].to_numpy(dtype=float) for c in ("zeros", "ones", "longer")))
    none, place = _shorter(one)
    mix = np.zeros((2, 1 << 16))
    left = (1 - none.weight)[place]
    mix[0, one.keys] = (none.weight * none.next_one())[place] + left * one.weight * one.next_one()
    mix[1, one.keys] = left * (1 - one.weight)
    return mix


def sequence_scores(counts: DataFrame) -> DataFrame:
    """``counts`` (``key``, ``n``, ``uses``) of sequences with the ``log10`` of their last byte's probability after the others."""
    pair = F.shiftright("key", 8 * (DEPTH - 1)).alias("pair")

    def totals(group: pd.DataFrame) -> pd.DataFrame:
        two = _deep_levels(group["key"].to_numpy(), group["n"].to_numpy())[0][-1]
        return pd.DataFrame({"key": two.keys >> 16 << 8 | two.keys & 255, "zeros": two.zeros, "ones": two.ones, "longer": two.log_weighted})

    summed = counts.groupBy(pair).applyInPandas(totals, "key long, zeros double, ones double, longer double")
    mix = counts.sparkSession.sparkContext.broadcast(_shallow_mix(summed.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas()))

    def score(group: pd.DataFrame) -> pd.DataFrame:
        levels, places, went = _deep_levels(group["key"].to_numpy(), group["n"].to_numpy())
        one, left = mix.value[:, levels[-1].keys >> 16 << 8 | levels[-1].keys & 255]
        for level, place in zip(reversed(levels), reversed(places)):
            one, left = one + left * level.weight * level.next_one(), left * (1 - level.weight)
            one, left = one[place], left[place]
        chance = np.where(went.ravel() == 1, one, 1 - one).reshape(-1, 8)
        return pd.DataFrame({"key": group["key"], "uses": group["uses"], "log10": np.log10(chance).sum(axis=1)})

    return counts.groupBy(pair).applyInPandas(score, "key long, uses long, log10 double")


def score_texts(docs: DataFrame, training: Column, most_carried: int = 250_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``training`` holds; one row per row of ``docs``.

    A text is its words, A to Z in lower case, split by ASCII white space and joined by one space, and its end.
    ``score`` is by context-tree weighting over these bytes.  ``base_score`` takes words for independent: each of the
    ``n_tokens`` tokens (words and end) has the probability (c + 0.5) / (N + 0.5 (V + 1)), where c counts it among the N
    (``train_tokens``) training tokens, of which V are distinct; ``n_known`` tokens have c > 0.

    Null and empty texts are an end alone.  Ids pass through, null or repeated; other columns are left out.  Words are told
    apart by a 64-bit hash.  ``most_carried`` words and sequences at most are carried to every task, rarer ones are
    joined; memory grows with the longest text.
    """
    counts = materialize(count_contexts(docs, training, text_col), "context-counts")
    words = counts.where("kind = 'word'").select("key", "uses", F.log10(F.expr("(n + 0.5) / 0.5")).alias("gain"), F.expr("cast(n > 0 as bigint)").alias("known"))
    n, v = counts.where("kind = 'word'").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    sequences = materialize(sequence_scores(counts.where("kind = 'bytes'").drop("kind")), "sequence-scores")
    least = [frequent_from(table, "uses", most_carried) for table in (words, sequences)]
    known_words = Frequent(words.where(F.col("uses") >= least[0]), ["known", "gain"])
    known_sequences = Frequent(sequences.where(F.col("uses") >= least[1]), ["log10"])
    figures = "n_tokens long, n_known long, gain double, score double, rare_words array<bigint>, rare_sequences array<bigint>"
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(figures).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch, texts in _blocks(batches):
            tokens = np.array([len(words) + 1 for words in texts], dtype=np.int64)
            (known, gain), rare_words = known_words.sums(hashes.of(texts), np.concatenate([[0], np.cumsum(tokens)]))
            (score,), rare_sequences = known_sequences.sums(*_sequences(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (tokens, known, gain, score)), rare_words, rare_sequences], schema.fieldNames())

    found = docs.select(id_col, text_col).mapInArrow(run, schema)
    if any(least):
        found = materialize(found.withColumn("_row", F.monotonically_increasing_id()), "text-scores")
        found = add_rare(found, "rare_words", words.where(F.col("uses") < least[0]), {"n_known": "known", "gain": "gain"})
        found = add_rare(found, "rare_sequences", sequences.where(F.col("uses") < least[1]), {"score": "log10"})
    base = F.col("n_tokens") * math.log10(0.5 / (n + 0.5 * (v + 1))) + F.col("gain")
    return found.select(id_col, "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
