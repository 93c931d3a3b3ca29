"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text falls into groups; inside a group, tokens are linked if
their byte ranges overlap.  Links counted over a corpus tell which tokens of
one vocabulary stand for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import derive
from churnlens.llm.lookup import Frequent, add_rare, frequent_from, sum_frequent
from churnlens.session import materialize

# How byte-level BPE cuts a text into words before it merges bytes: contractions, letters, digits, others, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# No token of either kind joins a space to a character before it that is no white space, so texts can be cut there.
STRETCH = re.compile(r" (?:[^ ]+|(?<=\s) | \Z)*")
# What a task remembers and what it aligns at once are small, as every core of an executor holds its own.
TEXT_BLOCK = 1 << 17
STRETCHES_KEPT = 50_000


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of texts that begin with a space; ``spell`` has the bytes of each id, ``length`` their number."""

    encode: Callable[[list[str]], list[list[int]]]
    spell: list[bytes]
    length: np.ndarray


class Alignment(NamedTuple):
    """``a`` and ``b`` are ids; ``ends_a`` and ``ends_b`` say where in them each group ends; ``links`` pairs positions in them."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=2)
def byte_level_bpe(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary in a JSON file; strings of special tokens are ordinary text."""
    import tiktoken

    # Bytes that print stand for themselves in such files; the others, in order, for the characters from 256 on.
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printing)))}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    ids = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    spell = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        spell[i] = token
    encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
    return Tokenizer(lambda texts: list(map(encoding.encode_ordinary, texts)), spell, np.array(list(map(len, spell))))


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> Tokenizer:
    """A BPE model of pieces, with single bytes to fall back on, that puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    pieces = [(i, file.id_to_piece(i)) for i in range(file.get_piece_size())]
    spell = [bytes([int(piece[3:-1], 16)]) if file.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]
    return Tokenizer(lambda texts: file.encode([text[1:] for text in texts], num_threads=1), spell, np.array(list(map(len, spell))))


def ranks_among(short: list[int], long: list[int]) -> list[int]:
    """For each number of ``short`` how many of ``long`` are smaller; both ascend.

    From the last rank on, steps double until they pass the number; a binary search then covers the last step.
    """
    ranks, low, size = [], 0, len(long)
    for number in short:
        high, step = low, 1
        while high < size and long[high] < number:
            low, high, step = high + 1, high + step, 2 * step
        if high > low:
            low = bisect_left(long, number, low, min(high, size))
        ranks.append(low)
    return ranks


def align(a: list[int], b: list[int], length_a: np.ndarray, length_b: np.ndarray) -> Alignment:
    """Align two lists of ids that spell the same bytes, given each id's number of bytes.

    The list with fewer tokens is searched for in the other.  A token overlaps those from where the token before it ended
    to its own end's rank.
    """
    if len(a) > len(b):
        found = align(b, a, length_b, length_a)
        return Alignment(found.b, found.a, found.ends_b, found.ends_a, found.links[::-1])
    a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
    short, long = length_a[a].cumsum(), length_b[b].cumsum()
    rank = np.array(ranks_among(short.tolist(), long.tolist()), dtype=np.int64)
    shared = long[rank] == short
    after = rank + shared
    first = np.concatenate([[0], after[:-1]])
    spans = rank - first + 1
    i = np.repeat(np.arange(len(a)), spans)
    j = np.arange(len(i)) - np.repeat(spans.cumsum() - spans - first, spans)
    return Alignment(a, b, np.flatnonzero(shared) + 1, after[shared], (i, j))


@lru_cache(maxsize=2)
def _numbers(size: int) -> list[str]:
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def groups_text(found: Alignment, size: int) -> str:
    """The groups' ids as ``a1,a2|b1;a3|b2,b3``; ids are below ``size``."""
    marked = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    group_a, group_b = (np.searchsorted(ends, np.arange(len(ids)), "right") for ends, ids in ((found.ends_a, found.a), (found.ends_b, found.b)))
    before_b = np.concatenate([[0], found.ends_b])
    marked[np.arange(len(found.a)) + before_b[group_a]] = found.a
    marked[np.arange(len(found.b)) + found.ends_a[group_b]] = found.b
    marked[found.ends_a - 1 + before_b[:-1]] += size
    marked[found.ends_b - 1 + found.ends_a] += 2 * size
    return "".join(map(_numbers(size).__getitem__, marked.tolist()))[:-1]


class Part(NamedTuple):
    """What a stretch of text adds to the figures of its document; a link is ``first id << 32 | second id``, in eight bytes."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns texts in stretches, of which each distinct one is encoded once, as most of a text recurs."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.a, self.b, self.known = a, b, {}

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches in one go: both tokenizers end a token where a stretch ends."""
        self.known.update(dict.fromkeys(stretches))
        ids = [
            (stretch, a, b)
            for stretch, a, b in zip(stretches, self.a.encode(stretches), self.b.encode(stretches))
            if b"".join([self.a.spell[i] for i in a]) == stretch.encode() == b"".join([self.b.spell[i] for i in b])
        ]
        if not ids:
            return
        sizes = np.cumsum([(len(a), len(b)) for _, a, b in ids], axis=0)
        found = align(*(list(chain.from_iterable(row[side] for row in ids)) for side in (1, 2)), self.a.length, self.b.length)
        groups = groups_text(found, max(len(self.a.spell), len(self.b.spell))).split(";")
        i, j = found.links
        links = (found.a[i] << 32 | found.b[j]).tobytes()
        group = link = 0
        for (stretch, a, b), next_group, next_link in zip(ids, np.searchsorted(found.ends_a, sizes[:, 0], "right").tolist(), (8 * np.searchsorted(i, sizes[:, 0])).tolist()):
            self.known[stretch] = Part(len(a), len(b), next_group - group, ";".join(groups[group:next_group]), links[link:next_link])
            group, link = next_group, next_link

    def parts(self, texts: list[str | None]) -> list[list[Part]]:
        """The parts of each text; none if it is null or empty, or if a tokenizer doesn't give its bytes back."""
        cut = [STRETCH.findall(" " + text) if text else [] for text in texts]
        self._learn([stretch for stretch in dict.fromkeys(chain.from_iterable(cut)) if stretch not in self.known])
        found = [list(map(self.known.__getitem__, stretches)) for stretches in cut]
        if len(self.known) > STRETCHES_KEPT:
            self.known.clear()
        return [[] if None in parts else parts for parts in found]


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(byte_level_bpe(path_a), piece_bpe(path_b))


FIGURES = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"


def link_tokens(docs: DataFrame, path_a: str, path_b: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the alignment of its tokens in place of the text.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups; ``groups_sha256`` is of the groups as text,
    ``a1,a2|b1;a3|b2``; ``links`` has the pair of ids of each link as ``first << 32 | second``.  Texts that are
    null, empty or changed by a tokenizer have no tokens: zeros, an empty checksum and no links.
    """

    def run(texts: list[str | None]) -> dict:
        aligner, rows = _aligner(path_a, path_b), []
        for parts in aligner.parts(texts):
            n_a, n_b, n_groups, groups, links = zip(*parts) if parts else [()] * 5
            checksum = hashlib.sha256(";".join(groups).encode()).hexdigest() if parts else ""
            rows.append((sum(n_a), sum(n_b), sum(n_groups), checksum, np.frombuffer(b"".join(links), dtype=np.int64)))
        return dict(zip(["n_a", "n_b", "n_groups", "groups_sha256", "links"], zip(*rows) if rows else [[]] * 5))

    return derive(docs, text_col, run, FIGURES, TEXT_BLOCK)


def alignment_figures(docs: DataFrame, path_a: str, path_b: str, most_carried: int = 250_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text aligns under a byte-level BPE (``path_a``) and a piece BPE (``path_b``), one row per row of ``docs``.

    Beside the figures of ``link_tokens``: a pair of ids counts as often as all texts link it; ``count_sum`` adds this
    up over the text's ``n_links`` links, and ``n_best`` counts those whose pair counts most among the pairs of its second
    id (ties included).  Ids pass through, null or repeated; other columns are left out.  Memory grows with the longest
    text; ``most_carried`` pairs at most are carried to every task, rarer ones are joined.
    """
    rows = docs.select(id_col, text_col)
    rows = materialize(link_tokens(rows, path_a, path_b, text_col).withColumn("_row", F.monotonically_increasing_id()), "alignment")
    pairs = materialize(rows.select(F.explode("links").alias("key")).groupBy("key").agg(F.count("*").alias("links")), "token-links")
    second = F.expr("key & 4294967295")
    # One row per id of the second vocabulary.
    highest = pairs.groupBy(second.alias("b")).agg(F.max("links").alias("highest"))
    pairs = pairs.join(F.broadcast(highest), second == F.col("b")).select("key", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))
    least = frequent_from(pairs, "links", most_carried)
    frequent = Frequent(pairs.where(F.col("links") >= least), ["links", "best"])
    found = sum_frequent(rows, "links", frequent, "count_sum bigint, n_best bigint")
    if least:
        found = add_rare(found, "links", pairs.where(F.col("links") < least), {"count_sum": "links", "n_best": "best"})
    return found.select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
