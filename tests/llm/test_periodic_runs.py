"""Runs of repeated words against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import periodic_runs


def smallest_period(words: list) -> int:
    return next(p for p in range(1, len(words) + 1) if words[p:] == words[:-p] or p == len(words))


def runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = set()
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(min_words, 3 * p) and smallest_period(words[start:end]) == p:
                found.add((start, end - start, p))
            start = end - p + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(draw: random.Random) -> list[int]:
    """Invented sequences: random stretches between repeated ones, some nested."""
    words: list[int] = []
    for _ in range(draw.randint(1, 5)):
        unit = [draw.randrange(draw.choice((1, 2, 3, 50))) for _ in range(draw.randint(1, 12))] * draw.randint(1, 3)
        words += (unit * draw.randint(1, 9))[: draw.randint(1, 120)]
        words += [draw.randrange(60) for _ in range(draw.randrange(30))]
    return words


@pytest.mark.parametrize("min_words", [3, 24])
def test_runs_equal_those_of_trying_every_period(min_words):
    draw = random.Random(min_words)
    for _ in range(250):
        words = made_up_words(draw)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words), min_words).tolist()] == runs(words, min_words), words


def test_common_prefixes():
    draw = random.Random(1)
    for n in (1, 2, 12, 13, 14, 90):
        words = [draw.randrange(2) if draw.random() < 0.1 else 0 for _ in range(n)]
        pairs = [(i, j) for i in range(n + 1) for j in range(i + 1, n + 1)]
        i, j = np.array(pairs).T
        expected = [next((k for k in range(n - b) if words[a + k] != words[b + k]), n - b) for a, b in pairs]
        assert periodic_runs.CommonPrefixes(np.array(words)).between(i, j).tolist() == expected


def test_only_the_first_period_stays(spark):
    line = "one two three four five six seven eight"
    texts = {
        0: None, 1: "", 2: "a  b\n", 3: "x " * 23, 4: "x " * 24, 5: f"so {line} {line}\n{line} one two end",
        6: f"{line} {line}", 7: "word " * 50_000,
    }
    rows = spark.createDataFrame([(i, t, "old", 1) for i, t in texts.items()], "doc_id int, text string, runs string, found int")
    done = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(rows).collect()}
    assert done == {
        0: ([], ""), 1: ([], ""), 2: ([], "a b"), 3: ([], ("x " * 23).strip()), 4: ([(0, 24, 1)], "x"),
        5: ([(1, 26, 8)], f"so {line} end"), 6: ([], f"{line} {line}"), 7: ([(0, 50_000, 1)], "word"),
    }
    assert set(periodic_runs.collapse_runs(rows).columns) == {"doc_id", "text", "found", "runs", "collapsed"}
    assert periodic_runs.collapse_runs(rows.limit(0)).count() == 0
