"""Laws that hold on any input, checked on the tables with NULLs, repeats and hot keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.operators import ingest, masterdata as md, quality as qc, revenue as rv
from tillroll.plans.inputs import Inputs


@pytest.fixture(scope="module")
def odd(spark):
    return Inputs(spark, os.path.join(data_root(), "odd"))


def test_master_counts_cover_named_rows(odd):
    tx = odd.transactions
    named = tx.where(F.col("customer_name").isNotNull()).count()
    assert md.master_customers(tx).agg(F.sum("record_count")).collect()[0][0] == named
    golden = md.golden_records(md.master_customers(tx), "customer_key")
    assert golden.agg(F.sum("record_count")).collect()[0][0] == named
    counts = md.name_counts(tx).groupBy("entity").agg(F.sum("record_count")).collect()
    assert {r[1] for r in counts} == {tx.count()}


def test_enrichment_keeps_rows_and_reports_balance(odd):
    tx = odd.transactions
    enriched = rv.enrich_transactions(tx)
    assert enriched.count() == tx.count()
    assert enriched.select("id").distinct().count() == tx.count()
    master_join = rv.enrich_transactions(tx, md.master_customers(tx), md.master_products(tx))
    cols = ["id", *rv.ENRICHED_COLUMNS]
    assert master_join.select(*cols).exceptAll(enriched.select(*cols)).count() == 0
    rec = qc.revenue_reconciliation(tx, rv.revenue_reports(rv.with_revenue(enriched))).collect()[0]
    assert rec.balanced


def test_load_covers_every_line_once(odd):
    assessed = ingest.assess_feed(odd.feed_rows, odd.feed_files)
    lines = ingest.distinct_lines(odd.feed_rows).count()
    loaded = ingest.loaded_rows(assessed)
    assert loaded.count() + ingest.quarantined_lines(assessed).count() == lines
    assert loaded.select("transaction_id", "source_file").distinct().count() == loaded.count()
    report = ingest.file_load_report(assessed, odd.feed_files)
    assert report.agg(F.sum("lines_loaded")).collect()[0][0] == loaded.count()


def test_valid_rows_are_numbered_without_gaps(odd):
    valid = qc.valid_transactions(odd.transactions, odd.catalog)
    n = valid.count()
    assert valid.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).collect()[0] == (1, n, n)
