"""Periodic runs of words: stretches such as a sentence that a page repeats over and over.

Every run has a Lyndon word of its period's length at its root, under the
alphabet's order or the reverse one.  The first phase of Baier's suffix sorter
yields the longest Lyndon word at each position; those are stretched to both
sides by longest common extensions, which gives all runs and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Run = tuple[int, int, int]  # start, length, period

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each position.

    Suffixes are grouped by a common beginning, and groups handled from the
    highest to the lowest.  A suffix of a lower group that is followed by
    members of the handled group begins with its own group's word and theirs,
    so it moves to a new group right above its own.  When a group's turn comes,
    its word is the longest Lyndon word of its members.
    """
    order = sorted(range(len(codes)), key=codes.__getitem__)
    place, group, before, found = [0] * len(codes), [0] * len(codes), [-1] * len(codes), [1] * len(codes)
    size, width = {}, {}
    for at, member in enumerate(order):
        place[member] = at
        first = at if at == 0 or codes[member] != codes[order[at - 1]] else first
        group[member], width[first], size[first] = first, 1, size.get(first, 0) + 1
    end = len(codes)
    while end:
        handled = group[order[end - 1]]
        followers: dict[int, int] = {}
        for member in sorted(order[handled:end]):
            found[member], lower = width[handled], member - 1
            while lower >= 0 and group[lower] >= handled:
                lower = before[lower]
            before[member] = lower
            if lower >= 0:
                followers[lower] = followers.get(lower, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for member, times in followers.items():
            moves.setdefault((times, group[member]), []).append(member)
        for (times, old), members in sorted(moves.items(), reverse=True):
            new = old + size[old] - len(members)
            for at, member in enumerate(members, new):
                other = order[at]
                order[place[member]], order[at] = other, member
                place[other], place[member] = place[member], at
                group[member] = new
            width[new], size[old] = width[old] + times * width[handled], size[old] - len(members)
            size[new] = len(members)
        end = handled
    return found


def _block_names(codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number per position that tells blocks of that length apart."""
    names = [codes]
    while 2 ** len(names) <= len(codes):
        half, last = 2 ** (len(names) - 1), names[-1]
        names.append(np.unique(last[:-half] * len(codes) + last[half:], return_inverse=True)[1])
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How far equal words follow positions ``a`` and ``b`` (a < b), or precede them."""
    length = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(names))):
        i, j = (a - length - 2**k, b - length - 2**k) if back else (a + length, b + length)
        inside = np.flatnonzero((i >= 0) & (j < len(names[k])))
        equal = names[k][i[inside]] == names[k][j[inside]]
        length[inside[equal]] += 2**k
    return length


def _runs_within(codes: np.ndarray, times: int, least: int) -> np.ndarray:
    """Start, end and period of the runs of a stretch, one row each."""
    ranks = np.unique(codes, return_inverse=True)[1]
    names, found = _block_names(ranks), []
    for order in (ranks, ranks.max() - ranks):
        period = np.array(lyndon_lengths(order.tolist()))
        root = np.flatnonzero(period * times <= len(codes))
        period = period[root]
        start = root - _common(names, root, root + period, back=True)
        end = root + period + _common(names, root, root + period, back=False)
        fits = (end - start >= times * period) & (end - start >= least)
        found.append(np.stack([start, end, period], axis=1)[fits])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(codes: np.ndarray, times: int, least: int) -> list[tuple[int, int]]:
    """Stretches that hold all runs.

    Each word of a run recurs within a period, and ``times`` periods fit into the
    stretch between words that are in no run; words that don't are in no run either.
    """
    n, at = len(codes), np.arange(len(codes))
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    after, before = np.full(n, n), np.full(n, n)
    after[order[again]], before[order[again + 1]] = order[again + 1], order[again]
    alive = np.ones(n, dtype=bool)
    while True:
        stretch = np.append(np.where(alive, np.cumsum(~alive), -1), -2)
        size = np.bincount(stretch[:-1][alive], minlength=n + 1)[stretch[:-1]]
        near = [(stretch[other] == stretch[:-1]) & (np.abs(other - at) * times <= size) for other in (after, before)]
        left = alive & (near[0] | near[1]) & (size >= least)
        if (left == alive).all():
            edges = np.flatnonzero(np.diff(np.concatenate([[0], alive, [0]])))
            return list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        alive = left


def find_runs(words: list, times: int = 2, least: int = 2) -> list[Run]:
    """All runs of ``words``: start, length and smallest period, by start, then period.

    A run is a stretch whose items one period apart are equal, which no
    neighbour extends, of ``times`` (2 or more) periods and ``least`` items at least.
    """
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    codes = np.array(list(map(numbers.__getitem__, words)), dtype=np.int64)
    if len(codes) == len(numbers):
        return []
    runs = []
    for first, last in _stretches(codes, times, least):
        runs += [(first + start, end - start, period) for start, end, period in _runs_within(codes[first:last], times, least).tolist()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[Run]) -> list:
    """``words`` less those that a run holds after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return words if keep.all() else [words[i] for i in np.flatnonzero(keep)]


def collapse_repeats(docs: DataFrame, times: int = 4, least: int = 6, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length, period, in words from 0) and ``collapsed`` in place of the text.

    Words are what ASCII white space separates.  ``collapsed`` keeps the first
    period of each run and joins the words left by one space.  A null or empty
    text has no runs and collapses to an empty one; rows that repeat are
    treated alike, and all other columns pass through untouched, except that
    columns named like the two new ones are replaced.
    """
    rest = [f for f in docs.schema if f.name not in (text_col, "runs", "collapsed")]
    schema = StructType(rest + StructType.fromDDL(f"runs {RUNS}, collapsed string").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                runs.append(find_runs(words, times, least))
                collapsed.append(b" ".join(without_repeats(words, runs[-1])))
            columns = batch.columns[:-1] + [pa.array(runs, ARROW_RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return docs.select(*[docs[f.name] for f in rest], docs[text_col]).mapInArrow(run, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """The result of ``collapse_repeats`` in fixed width: ``runs`` and ``collapsed`` give way to figures and checksums.

    ``n_runs`` counts the runs.  ``start``, ``length``, ``period`` and ``exponent_milli`` (periods, in thousandths)
    are those of the run with the most periods, the first of equals; null without runs.  ``runs_sha256`` is of the
    lines ``start,length,period`` of all runs, ``collapsed_sha256`` of the collapsed text.
    """
    most = F.expr("""aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    kept = [c for c in found.columns if c not in ("runs", "collapsed")]
    best = found.withColumns({"_most": most, "_lines": lines})
    return best.select(
        *kept,
        F.size("runs").cast("long").alias("n_runs"),
        "_most.start",
        "_most.length",
        "_most.period",
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
