"""Announced against received files, and deliveries against the rows they would replace. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from zlib import crc32

import pytest

from tests.fixtures import FACT_SCHEMA, HEADER, feed, files
from tillroll.operators import deliveries
from tillroll.plans import pipeline
from tillroll.sources.facts import FactTable
from tillroll.sources.tables import TableStore

RUN = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 5)


def line(i, price="50", customer="Ann", product="TV", quantity="2", day="2024-01-05"):
    return [i, customer, product, quantity, price, day]


def crc(*lines):
    return sum(crc32("|".join(x or "" for x in fields).encode()) for fields in lines)


def test_every_outcome(spark):
    good, other = line("1"), line("2", "7.50")
    unpriced, bad = line("3", None, "Zoë"), line("x")
    lines = [
        ("good.csv", 2, good), ("good.csv", 3, other), ("good.csv", 3, other), ("good.csv", 4, bad),
        ("reordered.csv", 2, other), ("reordered.csv", 3, good),
        ("unannounced.csv", 2, good), ("short.csv", 2, good), ("long.csv", 2, good), ("long.csv", 3, other),
        ("changed.csv", 2, line("1", "51")), ("twice.csv", 2, good), ("twice.csv", 3, good),
        ("no sum.csv", 2, unpriced), ("header.csv", 2, good),
    ]
    names = ["good.csv", "reordered.csv", "unannounced.csv", "short.csv", "long.csv", "changed.csv", "twice.csv", "no sum.csv", "empty.csv", "emptied.csv"]
    listed = files(spark, [(n, HEADER) for n in names] + [("header.csv", "a;b")])
    manifests = spark.createDataFrame([
        ("good.csv", 3, crc(good, other, bad)), ("reordered.csv", 2, crc(good, other)), ("short.csv", 2, crc(good)),
        ("long.csv", 1, crc(good)), ("changed.csv", 1, crc(good)), ("twice.csv", 2, 2 * crc(good)), ("no sum.csv", 1, None),
        ("header.csv", 1, crc(good)), ("lost.csv", 4, 1), ("empty.csv", 0, 0), ("emptied.csv", 0, 5),
    ], "file_name string, line_count int, content_sum bigint")
    store, facts = (kind(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for kind in (TableStore, FactTable))
    result = pipeline.load_verified_deliveries(store, facts, feed(spark, lines), listed, manifests, RUN)
    assert {r.file_name: tuple(r)[1:] for r in result.table.collect()} == {
        "good.csv": ("verified", 3, 3 - 0, 2, Decimal("115.00")),
        "reordered.csv": ("verified", 2, 2, 2, Decimal("115.00")),
        "unannounced.csv": ("no_manifest", None, 1, 1, Decimal("100.00")),
        "short.csv": ("truncated", 2, 1, 0, None),
        "long.csv": ("surplus", 1, 2, 0, None),
        "changed.csv": ("altered", 1, 1, 0, None),
        "twice.csv": ("failed", 2, 2, 0, None),
        "no sum.csv": ("verified", 1, 1, 1, None),
        "header.csv": ("failed", 1, 1, 0, None),
        "lost.csv": ("not_arrived", 4, 0, 0, None),
        "empty.csv": ("verified", 0, 0, 0, None),
        "emptied.csv": ("altered", 0, 0, 0, None),
    }
    assert result.counts["verified"] == 4
    assert facts.read().count() == 6 and facts.read().select("id").distinct().count() == 6


def test_the_fact_table_stays_when_a_verified_load_fails(spark, monkeypatch):
    store, facts = (kind(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for kind in (TableStore, FactTable))
    manifests = spark.createDataFrame([], "file_name string, line_count int, content_sum bigint")

    def load(name):
        rows = feed(spark, [(name, 2, line("1"))])
        pipeline.load_verified_deliveries(store, facts, rows, files(spark, [(name, HEADER)]), manifests, RUN)

    load("first.csv")
    monkeypatch.setattr(FactTable, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load("second.csv")
    assert [r.source_file for r in facts.read().collect()] == ["first.csv"]


def test_content_changes(spark):
    def stored(name, *rows):
        return [(0, i, name, c, p, 2, Decimal(price) if price else None, DAY, None) for i, c, p, price in rows]

    sale = (1, "Ann", "TV", "50")
    old = spark.createDataFrame(
        stored("same", sale, (2, None, "TV", None)) + stored("case", sale) + stored("repeated", sale, sale, sale)
        + stored("missing", sale, (2, "Bo", "TV", "1")) + stored("not again", sale) + stored("listed only", sale) + stored("rejected", sale),
        FACT_SCHEMA,
    )
    lines = feed(spark, [
        ("same", 9, line("2", "", "")), ("same", 2, line(" 1", "50.00", quantity="2.0")), ("same", 2, line(" 1", "50.00", quantity="2.0")),
        ("case", 2, line("1", customer="ann")),
        ("repeated", 2, line("1")), ("repeated", 3, line("1")),
        ("missing", 2, line("1")), ("new", 2, line("1")), ("rejected", 2, line("x")),
    ])
    found = deliveries.content_changes(old, lines, files(spark, [("listed only", HEADER), ("unknown", HEADER)]))
    assert {r.source_file: tuple(r)[1:] for r in found.collect()} == {
        "same": (2, 2, 2, False), "case": (1, 1, 0, True), "repeated": (3, 2, 2, True), "missing": (2, 1, 1, True),
        "listed only": (1, 0, 0, True), "rejected": (1, 0, 0, True),
    }
