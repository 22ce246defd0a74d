"""Stretches of text that repeat with a period, such as looping model output, and texts without them.

A run is a stretch of words in which every word equals the one a period earlier, at
least two periods long, and which no neighbouring word would extend. Most text is
ruled out by counting. In a run of at least 12 words, some six words in a row around
every word occur again in the same run. So words that occur once in a segment split
it, then words that occur once together with their neighbours, and the parts are
counted again by themselves until nothing more splits.

The segments left are scanned by lag: for every possible period at once, how far do
the words around a segment's middle equal those one period on? The halves follow in
the same way, so a segment of n words takes about n log n comparisons, each of two
stretches of any length by their ranks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from linktrail.llm.arrow import map_rows

WORD = re.compile(r"[^ \t-\r]+")
LEAST_WORDS = 12


def pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs only."""
    return np.unique(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1].astype(np.int32)


def stretch_ranks(words: np.ndarray, width: int) -> np.ndarray:
    """A number for the ``width`` words from each place on, equal for equal words only."""
    ranks, covered = words, 1
    while covered < width:
        step = min(covered, width - covered)
        ranks, covered = pair_ranks(ranks[:-step], ranks[step:]), covered + step
    return ranks


def split_by_frequency(ranks: np.ndarray, segments: np.ndarray, width: int, least: int) -> np.ndarray:
    """Cut words out of segments (rows of start and end) that no repeated stretch covers, until none is left.

    ``ranks`` has a number for the ``width`` words from each place on. Parts of fewer
    than ``least`` words are dropped.
    """
    while len(segments):
        lengths = segments[:, 1] - segments[:, 0]
        segment = np.repeat(np.arange(len(segments)), lengths)
        place = np.arange(len(segment)) + np.repeat(segments[:, 0] - (np.cumsum(lengths) - lengths), lengths)
        inside = np.flatnonzero(place + width <= segments[segment, 1])
        keys = segment[inside] * (int(ranks.max()) + 1) + ranks[place[inside]]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        steps = np.zeros(len(place) + 1, np.int64)
        again = inside[counts[which] > 1]
        np.add.at(steps, again, 1)
        np.add.at(steps, again + width, -1)
        covered = np.flatnonzero(np.cumsum(steps[:-1]))
        if len(covered) == len(place):
            break
        new = np.flatnonzero((np.diff(covered, prepend=-2) > 1) | (np.diff(segment[covered], prepend=-1) > 0))
        ends = np.append(new[1:], len(covered)) - 1
        parts = np.stack([place[covered[new]], place[covered[ends]] + 1], axis=1) if len(covered) else segments[:0]
        segments = parts[parts[:, 1] - parts[:, 0] >= least]
    return segments


class Matches:
    """How far a text goes on equally from two places, forwards or backwards."""

    def __init__(self, words: np.ndarray):
        self.size, self.ranks = len(words), [words.astype(np.int32)]
        while 2 << len(self.ranks) <= 2 * len(words):
            half, last = 1 << (len(self.ranks) - 1), self.ranks[-1]
            self.ranks.append(pair_ranks(last[:-half], last[half:]))

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, or before them; ``a`` is less than ``b``."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            width, ranks = 1 << level, self.ranks[level]
            at = (a + done, b + done) if forward else (a - done - width, b - done - width)
            fits = np.flatnonzero((at[0] >= 0) & (at[1] + width <= self.size))
            done[fits[ranks[at[0][fits]] == ranks[at[1][fits]]]] += width
        return done


def scan_lags(words: np.ndarray, least: int) -> dict[tuple[int, int], int]:
    """All runs of a segment: start and end, with the smallest period."""
    matches, found = Matches(words), {}
    bounds = np.array([[0, len(words)]])
    while len(bounds):
        middle = bounds.sum(axis=1) // 2
        lags = (bounds[:, 1] - bounds[:, 0]) // 2
        lag = np.arange(lags.sum()) - np.repeat(np.cumsum(lags) - lags, lags) + 1
        centre = np.repeat(middle, lags)
        # A run across the middle has a whole period after it or before it.
        first = np.concatenate([centre - 1, centre - lag])
        lag = np.concatenate([lag, lag])
        fits = np.flatnonzero((first >= 0) & (first + lag < len(words)))
        fits = fits[words[first[fits]] == words[first[fits] + lag[fits]]]
        first, lag = first[fits], lag[fits]
        start = first - matches.reach(first, first + lag, forward=False)
        end = first + lag + matches.reach(first, first + lag, forward=True)
        long = np.flatnonzero(end - start >= np.maximum(least, 2 * lag))
        for s, e, q in zip(start[long].tolist(), end[long].tolist(), lag[long].tolist()):
            found[s, e] = min(q, found.get((s, e), q))
        halves = np.concatenate([np.stack([bounds[:, 0], middle], 1), np.stack([middle, bounds[:, 1]], 1)])
        bounds = halves[halves[:, 1] - halves[:, 0] > 1]
    return found


def find_runs(words: list[str], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``least`` words, in order."""
    if len(words) < least:
        return []
    numbers: dict[str, int] = {}
    text = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
    segments = split_by_frequency(text, np.array([[0, len(text)]]), 1, least)
    runs = []
    if len(segments):
        around = (least + 1) // 2
        for start, end in split_by_frequency(stretch_ranks(text, around), segments, around, least).tolist():
            runs += [(start + s, e - s, q) for (s, e), q in scan_lags(text[start:end], least).items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words outside runs and the first period of each run."""
    if not runs:
        return " ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of each document and its text without their repeats: ``doc_id, runs, text``.

    ``runs`` lists start (a word number from 0), length and period in words, by start,
    then period. In ``text``, single spaces join the words left. Null texts are empty.
    One row comes back for each row of ``docs``; other columns are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = WORD.findall(text or "")
            runs = find_runs(words, least_words)
            listed = [dict(zip(("start", "length", "period"), r)) for r in runs]
            yield doc_id, listed, without_repeats(words, runs)

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return map_rows(docs.select("doc_id", "text"), run, schema)
