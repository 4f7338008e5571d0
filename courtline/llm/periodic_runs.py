"""Find stretches of a text that repeat themselves word by word, and collapse them.

A run is a stretch of consecutive words in which words a period apart are equal, and
which can't be extended on either side. The suffixes of a text, sorted by their words,
form a tree of intervals, each with the number of words (depth) that its suffixes share.
Two suffixes of an interval with different words in front of them are a maximal pair if
they part at the interval's depth; when they start at most that depth apart, the stretch
they cover is a run with their distance as period. No run is missed, and none has to be
found by extending a match.

The tree is walked from the bottom. Each interval keeps its starts in order, cut into
lists of one class, the word in front, so equal classes are passed over in one step.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.batches import text_slices

#: Fewest words of a run; it also repeats its period at least once in full.
LEAST_WORDS = 12
#: Characters of the texts that are worked on together (a longer text is on its own).
TEXT_CHARS = 4_000_000


def _ranked(keys: np.ndarray) -> np.ndarray:
    """Each key's rank among the distinct ones, from 1."""
    return np.unique(keys, return_inverse=True)[1] + 1


class SortedSuffixes:
    """All suffixes of some texts, given as numbered words with the texts' numbers.
    Suffixes of different texts share nothing."""

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        # ranks by the first 1, 2, 4, ... words, until all differ; 0 is beyond the end
        ranks = _ranked(text_of.astype(np.int64) << 32 | words)
        self.ranks, span = [np.append(ranks, 0)], 1
        while len(ranks) and ranks.max() < len(ranks):
            later = np.zeros(len(ranks), np.int64)
            later[:-span] = ranks[span:]
            ranks, span = _ranked(ranks << 32 | later), span * 2
            self.ranks.append(np.append(ranks, 0))
        self.order = np.argsort(ranks)

    def shared(self) -> np.ndarray:
        """Words that each suffix in order shares with the one before it (the first: 0)."""
        one, two = self.order[:-1].copy(), self.order[1:].copy()
        total = np.zeros(len(one), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            ranks = self.ranks[level]
            equal = ranks[one] == ranks[two]
            step = equal.astype(np.int64) << level
            total, one, two = total + step, one + step, two + step
        return np.append(0, total)


class _Starts:
    """Starts of one interval's suffixes in order, and those of them that begin a list
    of starts with the same word in front."""

    def __init__(self, start: int):
        self.all, self.heads = [start], [start]

    def add(self, start: int, front: np.ndarray) -> None:
        place = bisect_left(self.all, start)
        before = front[self.all[place - 1]] if place else None
        if before != front[start]:
            insort(self.heads, start)
        if place < len(self.all):
            after = self.all[place]
            was_head, is_head = before != front[after], front[start] != front[after]
            if is_head and not was_head:
                insort(self.heads, after)
            elif was_head and not is_head:
                del self.heads[bisect_left(self.heads, after)]
        self.all.insert(place, start)

    def apart(self, start: int, most: int, front: np.ndarray) -> Iterator[int]:
        """Starts at most ``most`` away with another word in front than ``start``."""
        place, end = bisect_left(self.all, start - most), bisect_right(self.all, start + most)
        while place < end:
            other = self.all[place]
            if front[other] != front[start]:
                yield other
                place += 1
            else:
                head = bisect_right(self.heads, other)
                if head == len(self.heads):
                    return
                place = bisect_left(self.all, self.heads[head])


def _maximal_pairs(starts: list[int], shared: list[int],
                   front: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, distance, shared words) of the maximal pairs of some suffixes, in order,
    whose distance is at most the number of words they share. ``shared[i]`` is what
    suffix i shares with the one before."""
    intervals, depths = [_Starts(starts[0])], []

    def join() -> Iterator[tuple[int, int, int]]:
        depth, small, large = depths.pop(), intervals.pop(), intervals.pop()
        if len(small.all) > len(large.all):
            small, large = large, small
        for start in small.all:
            for other in large.apart(start, depth, front):
                yield min(start, other), abs(start - other), depth
        for start in small.all:
            large.add(start, front)
        intervals.append(large)

    for start, depth in zip(starts[1:], shared[1:]):
        while depths and depths[-1] > depth:
            yield from join()
        intervals.append(_Starts(start))
        depths.append(depth)
    while depths:
        yield from join()


def _texts_with_repeats(words: np.ndarray, text_of: np.ndarray, front: np.ndarray,
                        span: int) -> np.ndarray:
    """Numbers of the texts in which ``span`` words seem to occur again behind another
    word, judged by hashes: the others can't have a run."""
    hashed = text_of.astype(np.uint64)
    for i in range(min(span, len(words))):
        hashed = (hashed ^ hashed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        hashed[:len(words) - i] += words[i:].astype(np.uint64)
    again = np.flatnonzero(pd.Series(hashed).duplicated(keep=False))
    again = again[np.lexsort((front[again], hashed[again]))]
    new = (hashed[again][1:] == hashed[again][:-1]) & (front[again][1:] != front[again][:-1])
    return np.unique(text_of[again[1:][new]])


def periodic_runs(words: np.ndarray, text_of: np.ndarray,
                  least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (place, length, period) of all runs, by place and period, in the numbered
    ``words`` of some texts, laid end to end; ``text_of`` is each word's text."""
    # a run's two maximal suffixes share at least its period and all of ``least`` but it
    span = -(-least // 2)
    front = np.append(-1, words[:-1])
    front[np.diff(text_of, prepend=-1) != 0] = -1
    places = np.flatnonzero(np.isin(text_of, _texts_with_repeats(words, text_of, front, span)))
    if not len(places):
        return np.empty((0, 3), np.int64)
    front = front[places]
    suffixes = SortedSuffixes(words[places], text_of[places])
    order, shared = suffixes.order, suffixes.shared()

    # below this depth no interval has runs: what is left are trees of their own
    roots = np.flatnonzero(shared < span)
    sizes = np.diff(np.append(roots, len(order)))
    fronts = front[order]
    inside = np.where(shared < span, 0, shared)
    by_place = np.lexsort((order, np.repeat(np.arange(len(roots)), sizes)))
    gaps = np.diff(order[by_place], prepend=0)
    gaps[roots] = len(order)
    useful = ((np.minimum.reduceat(fronts, roots) != np.maximum.reduceat(fronts, roots))
              & (np.minimum.reduceat(gaps, roots) <= np.maximum.reduceat(inside, roots)))
    periods: dict[tuple[int, int], int] = {}
    for root, size in zip(roots[useful].tolist(), sizes[useful].tolist()):
        for start, distance, depth in _maximal_pairs(order[root:root + size].tolist(),
                                                     shared[root:root + size].tolist(), front):
            if distance + depth >= least:  # multiples of a period cover the same stretch
                stretch = start, distance + depth
                periods[stretch] = min(distance, periods.get(stretch, distance))
    runs = np.array([(*stretch, period) for stretch, period in periods.items()],
                    np.int64).reshape(-1, 3)
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_and_rest(texts: pa.StringArray) -> pa.StructArray:
    """(runs, collapsed) of whole texts, as :func:`collapse_runs` describes them."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    real = pc.binary_length(split.values).to_numpy() > 0
    ends = np.append(0, np.cumsum(real))[split.offsets.to_numpy()]
    words = split.values.filter(pa.array(real))
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends))
    runs = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text_of)

    place, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, place + period, 1)
    np.add.at(change, place + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_ends = np.append(0, np.cumsum(kept))[ends]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept))), " ")
    rows = pa.StructArray.from_arrays(
        [pa.array(place - ends[text_of[place]]), pa.array(length), pa.array(period)],
        ["start", "length", "period"])
    run_ends = np.searchsorted(place, ends)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), rows), collapsed],
        ["runs", "collapsed"])


def collapse_runs(df: DataFrame, text: str = "text", runs: str = "runs",
                  collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of every whole text and the text without their repetitions.

    ``runs`` is an array of (start, length, period) in words, by start and period: every
    stretch of 12 words or more that holds its smallest period twice or more often.
    ``collapsed`` are the words, joined by one space, that no run contains after its
    first period. Words are parted by ASCII white space. A null text or one without
    words has no runs and an empty rest. Columns that already have these names are
    replaced; rows are handled where they lie, without a shuffle.
    """
    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        parts = [runs_and_rest(texts[rows]) for rows in text_slices(texts, TEXT_CHARS)]
        return pa.concat_arrays(parts or [runs_and_rest(texts)])

    both = found(F.col(text))
    return df.withColumns({runs: both["runs"], collapsed: both["collapsed"]})


def run_digests(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text with its number of runs, the longest run (ties: the first,
    then the smallest period; nulls without one), how often that holds its period in
    thousandths, and digests of all runs and of the collapsed text: ``key``, n_runs,
    start, length, period, exponent_milli, runs_sha256, collapsed_sha256."""
    found = collapse_runs(df.select(key, text)).withColumn("longest", F.array_max(F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("minus_start"),
                                   (-r["period"]).alias("minus_period")))))
    listed = F.transform("runs", lambda r: F.concat_ws(
        ",", *[r[name].cast("string") for name in ("start", "length", "period")]))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.minus_start")).alias("start"), "longest.length",
        (-F.col("longest.minus_period")).alias("period"),
        F.expr("1000 * longest.length div -longest.minus_period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
