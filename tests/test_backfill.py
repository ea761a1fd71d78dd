"""Catching up month by month, and taking bad deliveries back. All deliveries are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, multiset
from tests.fixtures import FILES_SCHEMA, HEADER, feed, golden_fact
from tillroll.operators import deliveries, ingest
from tillroll.plans import feed as jobs
from tillroll.plans import pipeline
from tillroll.plans import reference_sql as ref
from tillroll.sources.facts import FactTable
from tillroll.sources.tables import TableStore, read_input

RUN = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def _files(spark, specs):
    return spark.createDataFrame([(name, at, header, "s") for name, at, header in specs], FILES_SCHEMA)


def _start(spark):
    store, facts = (kind(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for kind in (TableStore, FactTable))
    facts.replace_all(golden_fact(spark), facts.state())
    return store, facts


def test_the_feed_is_typed_once_for_all_months(spark, monkeypatch):
    sale = lambda i: [str(i), "Ann", "Robot", "1", "10", "2024-05-05"]
    lines = feed(spark, [("a", 2, sale(1)), ("b", 2, sale(2)), ("c", 2, sale(3))])
    listed = _files(spark, [(n, dt.datetime(2025, k, 1, tzinfo=UTC), HEADER) for k, n in enumerate("abc", 1)])
    marked_lines, calls = ingest.marked_lines, []
    monkeypatch.setattr(ingest, "marked_lines", lambda rows: calls.append(1) or marked_lines(rows))
    store, facts = _start(spark)
    rows = pipeline.backfill_warehouse(store, facts, lines, listed, RUN).table.orderBy("run_month").collect()
    assert [(r.files_loaded, r.fact_rows) for r in rows] == [(1, 10), (1, 11), (1, 12)]
    assert len(calls) == 1 and not facts.state().kept


def test_bad_deliveries_are_taken_back(spark):
    sale = lambda i, price="50": [str(i), "Ann", "TV", "1", price, "2024-05-05"]
    lines = feed(spark, [("sales_data.csv", 2, sale(1)), ("new bad", 2, sale(1)), ("new good", 2, sale(1)), ("unannounced", 2, sale(1)), ("dup", 2, sale(1)), ("dup", 3, sale(1))])
    listed = _files(spark, [(n, dt.datetime(2025, 1, 1, k, tzinfo=UTC), HEADER) for k, n in enumerate(["sales_data.csv", "new bad", "new good", "unannounced", "dup"])])
    manifests = spark.createDataFrame(
        [("sales_data.csv", 9, None), ("new bad", 1, 5), ("new good", 1, None), ("dup", 7, None)], "file_name string, line_count int, content_sum bigint"
    )
    store, facts = _start(spark)
    before = facts.state()
    assert pipeline.incremental_feed_load(facts, lines, listed, None, RUN).table.count() == 4
    outcomes = deliveries.delivery_outcomes(ingest.assess_feed(lines, listed), listed, manifests)
    for _ in range(2):  # the second time changes nothing
        result = pipeline.withdraw_deliveries(store, facts, outcomes, before)
        rows = result.table.collect()
        assert sorted((r.source_file, r.restored) for r in rows) == [("new good", False)] + [("sales_data.csv", True)] * 9 + [("unannounced", False)]
        old = [r for r in rows if r.restored]
        assert multiset(r[1:-1] for r in sorted(old, key=lambda r: r.id)) == multiset(
            tuple(r)[0:2] + tuple(r)[3:] for r in golden_fact(spark).collect()
        )
    assert {r.source_file: r.outcome for r in store.read("withdrawn_deliveries").collect()} == {"sales_data.csv": "truncated", "new bad": "altered"}


def test_withdrawn_files_might_as_well_never_have_landed(spark, sf001):
    found = jobs.withdraw_bad_deliveries(spark, sf001)
    outcomes = jobs.load_verified_deliveries(spark, sf001)
    bad = {r.file_name for r in outcomes.where("outcome in ('truncated', 'surplus', 'altered')").collect()}
    assert bad
    others = read_input(spark, sf001, "feed_files").where(~F.col("file_name").isin(bad))
    facts = FactTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).start_with(f"{sf001}/store_transactions.parquet")
    expected = pipeline.incremental_feed_load(facts, read_input(spark, sf001, "sale_feed_rows"), others, None, RUN).table
    assert multiset(found.drop("restored").collect()) == multiset(expected.select(*ingest.FACT_COLUMNS).collect())
    assert multiset(found.where("not restored").select("source_file").distinct().collect()).keys().isdisjoint({(b,) for b in bad})


def test_the_last_run_leaves_what_one_load_does(spark, sf0001):
    runs = jobs.backfill_warehouse(spark, sf0001).orderBy("run_month").collect()
    assert runs[-1].fact_rows == len(duck_rows(sf0001, ref.INCREMENTAL_FEED_LOAD)) and len(runs) > 1
