"""Finding passages that repeat themselves: the same words over and over, with a fixed period.

A *run* is a stretch of consecutive words with smallest period q (words q apart are equal) that
holds at least three periods and ``min_words`` words, and that no neighbouring word extends.
Such runs come from broken generators, scraped tables and padded pages.

Every run of period p holds three neighbouring multiples of p. So the search looks, for each p, at
the grid 0, p, 2p, ... only: n/p places for period p, about n ln n for a text of n words. Where a
few words at a place repeat after p words, the place is extended as far as possible both ways.

How far two places of a text agree is answered in constant time (:class:`CommonPrefixes`). Only the
places whose number modulo 13 is 0, 1, 3 or 9 are sorted. Any two places reach two such sorted
ones after the same number of words, at most 12; those words are compared one by one, and the rest
is the smallest value between the two in a table of neighbours' common prefixes.

A text is worked on in one piece, in memory that grows with its words. Spark spreads the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import WORD, replacing, unused_name

MIN_WORDS = 24
MIN_PERIODS = 3
MODULUS = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 lies between two of these
GRID_BLOCK = 1 << 20  # grid places that are looked at together
ROWS_AT_ONCE = 500  # texts whose results leave a task together

_find_words = re.compile(WORD).findall


def _shifts() -> np.ndarray:
    """For residues a and b: the fewest steps after which both are in the cover."""
    return np.array(
        [[next(s for s in range(MODULUS) if {(a + s) % MODULUS, (b + s) % MODULUS} <= set(COVER)) for b in range(MODULUS)] for a in range(MODULUS)]
    )


SHIFTS = _shifts()


class CommonPrefixes:
    """Lengths of the common prefixes of any two suffixes of a sequence of numbers >= 0."""

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        self.padded = np.concatenate([numbers, np.full(2 * MODULUS, -1, numbers.dtype)])
        places = np.arange(n + 1)
        places = places[np.isin(places % MODULUS, COVER)]
        index = np.full(n + 1 + MODULUS, len(places))  # a place beyond the end has the last index
        index[places] = np.arange(len(places))
        follower = np.append(index[places + MODULUS], len(places))

        # levels[k] names what stands in the 2**k blocks of 13 words from each sorted place on.
        blocks = np.lib.stride_tricks.sliding_window_view(self.padded, MODULUS)[places]
        _, names = np.unique(blocks, axis=0, return_inverse=True)
        names = np.append(names.reshape(-1) + 1, 0)
        levels, jumps = [names], [follower]
        while names.max() < len(places):
            _, names = np.unique(names * (len(places) + 1) + names[follower], return_inverse=True)
            follower = follower[follower]
            levels.append(names)
            jumps.append(follower)

        order = np.argsort(names[:-1])
        self.rank = np.zeros(n + 1 + MODULUS, dtype=np.int64)
        self.rank[places[order]] = np.arange(len(places))
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), dtype=np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = (levels[k][left] == levels[k][right]) & (left < len(places)) & (right < len(places))
            shared[same] += 1 << k
            left[same], right[same] = jumps[k][left[same]], jumps[k][right[same]]
        self.minima, width = [shared], 1  # minima[k][i] is the smallest of the 2**k values from i on
        while 2 * width <= len(shared):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _extend(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the next ``limit`` words are equal, compared one by one."""
        length = np.zeros(len(i), dtype=np.int64)
        for step in range(MODULUS):
            equal = (length == step) & (step < limit) & (self.padded[i + step] == self.padded[j + step])
            if not equal.any():
                break
            length[equal] += 1
        return length

    def between(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common prefix lengths of the suffixes from ``i`` and from ``j``, all i < j."""
        shift = SHIFTS[i % MODULUS, j % MODULUS]
        length = self._extend(i, j, shift)
        going = np.flatnonzero(length == shift)
        a, b = i[going] + shift[going], j[going] + shift[going]
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(going), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            shared[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        shared *= MODULUS
        length[going] += shared + self._extend(a + shared, b + shared, np.full(len(going), MODULUS))
        return length


def _grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods p where i, i + p and i + 2p lie in a text of n words, i a multiple of p."""
    periods = np.arange(1, n // MIN_PERIODS + 1)
    counts = (n - 1) // periods - 1
    block = np.cumsum(counts) // GRID_BLOCK
    for chosen in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(block)) + 1):
        times = counts[chosen]
        p = np.repeat(periods[chosen], times)
        first = np.repeat(np.cumsum(times) - times, times)
        yield (np.arange(len(p)) - first) * p, p


def find_runs(numbers: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence of numbers >= 0: rows of start, length and period, in that order."""
    n = len(numbers)
    nothing = np.zeros((0, 3), dtype=np.int64)
    if n < max(min_words, MIN_PERIODS):
        return nothing
    found, forward, backward = [nothing], None, None
    for i, p in _grid(n):
        # From the first grid place of a run on, more than p words repeat after p words.
        for step in (0, n, 1, 2, 3):
            near = np.minimum(step, p)
            same = numbers[i + near] == numbers[i + p + near]
            i, p = i[same], p[same]
        if not len(i):
            continue
        forward = forward or CommonPrefixes(numbers)
        backward = backward or CommonPrefixes(numbers[::-1].copy())
        start = i - backward.between(n - i - p, n - i)
        length = i + p + forward.between(i, i + p) - start
        run = length >= np.maximum(min_words, MIN_PERIODS * p)
        found.append(np.stack([start[run], length[run], p[run]], axis=1))
    rows = np.concatenate(found)
    # A stretch of period q has the periods 2q, 3q, ... too: the smallest counts.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[first]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, str]:
    """The runs of a text, and the text with only the first period of each."""
    words = _find_words(text or "")
    if len(words) < min_words:
        return np.zeros((0, 3), dtype=np.int64), " ".join(words)
    runs = find_runs(pd.factorize(np.array(words, dtype=object))[0], min_words)
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return runs, " ".join(words)


def collapse_runs(documents: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``.

    ``runs`` lists the start (word number from 0), length and period of every run, by start and
    then period. ``collapsed`` is the text's words joined by one space, without those that repeat
    the first period of a run. NULL and empty texts have no runs and collapse to the empty text.
    Rows and all other columns stay; columns that already have the added names are replaced.
    """
    schema = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"

    @F.pandas_udf(schema)
    def collapsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                rows = [collapse(t, min_words) for t in texts[at : at + ROWS_AT_ONCE]]
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in found.tolist()] for found, _ in rows]
                yield pd.DataFrame({"runs": runs, "collapsed": [t for _, t in rows]})

    found = unused_name(documents, "found")
    rows = replacing(documents.withColumn(found, collapsed(F.col(text_col))), "runs", "collapsed")
    return rows.select("*", F.col(found)["runs"].alias("runs"), F.col(found)["collapsed"].alias("collapsed")).drop(found)
