"""Runs of words that repeat with a fixed period, such as looping model output.

A run is a stretch of words with smallest period q (words q apart are equal) that
holds at least two periods and that no neighbouring word extends.  Two places i < j
of a text form a maximal pair if the words before them differ and l words after them
agree, but no more.  Where the distance d = j - i is at most l, the l + d words from i
on repeat with period d, and neither side can be extended: that pair is a run.

Pairs are read off the tree of intervals of the suffix array that share l words,
from the deepest up.  Each interval keeps its places in lists by the word before
them, so that only places with different words before them are paired.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run.
SHORTEST = 12
#: Texts up to this many words are first tested for any repeated stretch at all.
TESTED_WORDS = 1 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def suffix_order(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many words each shares with the one before it."""
    numbers: dict[bytes, int] = {}
    rank = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    levels, width, n = [], 1, len(words)
    while True:
        levels.append(np.append(rank, -1).astype(np.int32))
        if width >= n or rank.max() == n - 1:
            break
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank)
    one, other = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(levels))):
        shared += (levels[level][one + shared] == levels[level][other + shared]).astype(np.int64) << level
    return order, np.append(0, shared)


class Places:
    """Places in order; adding one beyond either end is quick, however many there are."""

    def __init__(self, first: int):
        self.first = first
        self.above = [first]
        self.below: list[int] = []  # negated, so that it grows at its end

    def __iter__(self) -> Iterator[int]:
        yield from (-place for place in self.below)
        yield from self.above

    def add(self, place: int) -> None:
        if place < self.first:
            insort(self.below, -place)
        else:
            insort(self.above, place)

    def within(self, low: int, high: int) -> Iterator[int]:
        yield from self.above[bisect_left(self.above, low) : bisect_right(self.above, high)]
        yield from (-place for place in self.below[bisect_left(self.below, -high) : bisect_right(self.below, -low)])


class Interval:
    """Places whose suffixes share their first words, by the word before them."""

    def __init__(self, place: int, before: bytes | None):
        self.size = 1
        self.places = Places(place)
        self.by_word = {before: Places(place)}

    def partners(self, place: int, before: bytes | None, shared: int) -> Iterator[int]:
        """Places at most ``shared`` words away that another word precedes."""
        low, high = place - shared, place + shared
        if len(self.by_word) <= 2 * shared:
            for word, places in self.by_word.items():
                if word != before:
                    yield from places.within(low, high)
        else:
            same = self.by_word.get(before)
            skipped = set(same.within(low, high)) if same else ()
            yield from (other for other in self.places.within(low, high) if other not in skipped)

    def add(self, place: int, before: bytes | None) -> None:
        self.size += 1
        self.places.add(place)
        if before in self.by_word:
            self.by_word[before].add(place)
        else:
            self.by_word[before] = Places(place)


def maximal_pairs(words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """Place, distance and shared words of maximal pairs that share ``least`` words and at least their distance."""
    order, shared = suffix_order(words)
    open_intervals: list[tuple[int, Interval]] = []

    def join(one: Interval, other: Interval, depth: int) -> Generator[tuple[int, int, int], None, Interval]:
        large, small = (one, other) if one.size >= other.size else (other, one)
        members = [(place, word) for word, places in small.by_word.items() for place in places]
        for place, word in members:
            for partner in large.partners(place, word, depth):
                yield min(place, partner), abs(place - partner), depth
        for place, word in members:
            large.add(place, word)
        return large

    # Suffixes that share enough words with neither neighbour are left out.
    deep = np.append(shared, 0) >= least
    for at in np.flatnonzero(deep[:-1] | deep[1:]).tolist():
        place = int(order[at])
        interval = Interval(place, words[place - 1] if place else None)
        depth = int(shared[at + 1]) if at + 1 < len(order) else 0
        while open_intervals and open_intervals[-1][0] >= depth:
            above, first = open_intervals.pop()
            interval = yield from join(first, interval, above)
        if depth >= least:
            open_intervals.append((depth, interval))


def periodic_runs(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``shortest`` words, in order."""
    least = (shortest + 1) // 2
    if len(words) < shortest:
        return []
    if len(words) <= TESTED_WORDS:
        stretches = zip(*(words[i:] for i in range(least)))
        if len(set(stretches)) == len(words) - least + 1:
            return []
    periods: dict[tuple[int, int], int] = {}
    for start, distance, shared in maximal_pairs(words, least):
        if distance + shared >= shortest:
            run = (start, distance + shared)
            periods[run] = min(distance, periods.get(run, distance))
    return sorted(((*run, period) for run, period in periods.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, less all but the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def judged(text: Column, shortest: int = SHORTEST) -> Column:
    """``runs`` and ``collapsed`` of a text, as a struct."""

    @F.arrow_udf(FOUND)
    def judge(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()
            found = periodic_runs(words, shortest)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(collapse(words, found))
        return pa.StructArray.from_arrays([pa.array(runs, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return judge(text)


def find_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start) and ``collapsed`` to every document.

    Words are separated by ASCII white space and numbered from 0.  A null text counts as
    empty: no runs, and an empty text.  Rows are judged one by one, repeated or not, and
    columns of these names in the input are replaced.
    """
    found = documents.withColumn("_found", judged(F.col("text"), shortest))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of several longest runs, the first is named, and then the one with the smallest period.
    """
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return (
        find_runs(documents)
        .withColumn("_longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("_longest.col2")).alias("start"),
            F.col("_longest.length").alias("length"),
            (-F.col("_longest.col3")).alias("period"),
            F.call_function("div", F.col("_longest.length") * -1000, F.col("_longest.col3")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
