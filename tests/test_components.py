"""Connected components against a union-find, with nodes that have very many links."""

from __future__ import annotations

import random

import pytest

from tillroll.operators import components


def _brute(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def _links():
    draw = random.Random(3)
    star = [(500, x) for x in range(1000, 1400)]  # the middle isn't the smallest node
    chain = [(x, x + 1) for x in range(2000, 2100)]
    pairs = [(draw.randrange(3000, 3600), draw.randrange(3000, 3600)) for _ in range(250)]
    return [*star, (7, 1399), *chain, *pairs, (2, 1), (1, 2), (9, 9), (None, 4), (5, None)]


@pytest.mark.parametrize("hot_share", [1, 20, 5_000])
def test_components_match_union_find(spark, monkeypatch, hot_share):
    monkeypatch.setattr(components, "HOT_SHARE", hot_share)
    found = components.connected_components(spark.createDataFrame(_links(), "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _brute(_links())


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
