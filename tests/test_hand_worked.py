"""Reports over the nine made-up sales of the fixtures, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from hashlib import md5

import pytest

from tests.fixtures import FACT_SCHEMA, HEADER, LOADED_AT, catalog, feed, files, golden_fact
from tillroll.operators import ingest, masterdata as md, quality as qc, revenue as rv
from tillroll.plans import pipeline
from tillroll.sources.facts import FactTable
from tillroll.sources.tables import TableStore

D, day = Decimal, dt.date
RUN = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def tx(spark):
    return golden_fact(spark).cache()


@pytest.fixture(scope="module")
def enriched(tx):
    return rv.with_revenue(rv.enrich_transactions(tx))


def test_calendar_reports(tx):
    by_year = rv.monthly_revenue_by_year(tx)
    assert rows(by_year) == {
        (2024, 1, D("2000.00")), (2024, 2, D("350.00")), (2024, 3, D("410.00")), (2024, 4, None), (2024, 12, D("400.00")),
        (2025, 1, D("500.50")), (None, None, D("1500.00")),
    }
    assert rows(rv.daily_revenue(tx)) == {
        (day(2024, 1, 15), 1, 2, D("2000.00")), (day(2024, 2, 10), 1, 1, D("50.00")), (day(2024, 2, 29), 1, 3, D("300.00")),
        (day(2024, 3, 1), 1, 5, D("350.00")), (day(2024, 3, 2), 1, 1, D("60.00")), (day(2024, 4, 1), 1, None, None),
        (day(2024, 12, 31), 1, 2, D("400.00")), (day(2025, 1, 3), 1, 1, D("500.50")), (None, 1, 1, D("1500.00")),
    }
    growth = {(r.year, r.month): (r.prev_revenue, r.growth) for r in rv.month_over_month_growth(by_year).collect()}
    assert growth == {
        (2024, 1): (None, None), (2024, 2): (D("2000.00"), pytest.approx(-0.825)), (2024, 3): (D("350.00"), pytest.approx(60 / 350)),
        (2024, 4): (D("410.00"), None), (2024, 12): (None, None), (2025, 1): (D("400.00"), pytest.approx(0.25125)),
    }


def test_trailing_thirty_days(tx):
    found = {r.day: tuple(r)[1:] for r in rv.trailing_30_day_revenue(tx).collect()}
    assert len(found) == 355 and min(found) == day(2024, 1, 15) and max(found) == day(2025, 1, 3)
    assert found[day(2024, 3, 1)] == (350, 700, 3)
    assert found[day(2024, 3, 10)] == (0, 760, 4)
    assert found[day(2024, 3, 11)] == (0, 710, 3)
    assert found[day(2024, 6, 1)] == (0, 0, 0)


def test_product_and_source_reports(spark, tx, enriched):
    assert rows(rv.revenue_by_category(tx, catalog(spark))) == {("Electronics", D("4760.50"), 14, 8), (None, D("400.00"), 2, 1)}
    prices = {r.product_code: tuple(r)[2:] for r in rv.price_vs_list(tx, catalog(spark)).collect()}
    assert prices == {
        "P0": (3, pytest.approx(1600.49 / 3), pytest.approx(2 / 3)), "P1": (1, 70, 1), "P2": (1, 60, 1), "P3": (2, 75, 0.5), "P4": (1, 1500, 1),
    }
    months = {r.product_name: {k: v for k, v in r.asDict().items() if v is not None} for r in rv.product_month_revenue(enriched).collect()}
    assert months["Laptop"] == {"product_name": "Laptop", "m01": D("2500.50"), "total": D("2500.50")}
    assert months["Smartphone"] == {"product_name": "Smartphone", "total": D(1500)} and months[None] == {"m12": D(400), "total": D(400)}
    assert rows(rv.revenue_by_source_file(tx)) == {
        ("sales_data.csv", 9, D("5160.50"), day(2024, 1, 15), day(2025, 1, 3), LOADED_AT, LOADED_AT)
    }


def test_row_counts_and_declared_lengths(spark, tx):
    assert {r.table_name: r.row_count for r in qc.row_counts(tx).collect()} == {
        "transactions": 9, "master_customers": 7, "master_products": 6, "data_quality_summary": 2, "revenue_per_product": 6,
        "monthly_revenue": 6, "customer_revenue": 6,
    }
    long = [(i, 1, f, c, p, 1, None, None, None) for i, (f, c, p) in enumerate([("é" * 100, "é" * 255, None), ("f" * 101, "c" * 256, "é" * 300)])]
    assert rows(qc.domain_violations(spark.createDataFrame(long, FACT_SCHEMA))) == {
        (1, "source_file", 101), (1, "customer_name", 256), (1, "product_name", 300),
    }


def test_master_audit(spark):
    at = LOADED_AT
    prior = spark.createDataFrame([
        (1, key("ANN"), "ann", "Ann", at, at, 1), (2, key("ANN"), "ann", "ANN", at, at, 1), (3, "0" * 32, "bo", None, at, at, 1),
    ], "customer_id long, customer_key string, original_name string, standardized_name string, created_at timestamp, updated_at timestamp, record_count int")
    assert rows(md.master_key_audit(prior)) == {
        (2, "name_mismatch", "ann"), (2, "repeated_spelling", "ann"), (3, "key_mismatch", "bo"), (3, "missing_name", "bo"),
    }


def test_feed_reports(spark):
    good = lambda i, price="50": [str(i), "Ann", "TV", "2", price, "2024-01-04"]
    lines = feed(spark, [
        ("a.csv", 2, good(1)), ("a.csv", 3, good(2, "")), ("a.csv", 4, good("x")), ("b.csv", 2, good(1)), ("b.csv", 3, good(1)), ("ghost.csv", 2, good(1)),
    ])
    listed = files(spark, [("a.csv", HEADER), ("b.csv", HEADER), ("c.csv", HEADER)])
    assessed = ingest.assess_feed(lines, listed)
    assert rows(ingest.duplicate_transaction_keys(lines)) == {(1, "b.csv", 2, 2, 3)}
    assert rows(ingest.rejected_lines_by_reason(assessed)) == {
        ("store-1", "transaction_id", 1, 1), ("store-1", "duplicate_id", 2, 1), (None, "unknown_file", 1, 1),
    }
    assert rows(ingest.store_monthly_sales(assessed)) == {("store-1", 2024, 1, 2, 4, D("100.00"))}
    hours = dt.timedelta(hours=2)
    assert rows(ingest.feed_freshness(assessed, listed)) == {("store-1", 3, LOADED_AT, LOADED_AT + hours, 1.0, day(2024, 1, 4))}


def test_guards_stop_what_follows(spark, tx):
    """No sales, or no names at all: the run fails there and writes nothing that comes later."""
    def store():
        return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    empty, kept = tx.where("id < 0"), store()
    with pytest.raises(qc.CheckFailed):
        pipeline.build_master_data(kept, empty)
    assert not kept.exists("master_customers")
    with pytest.raises(qc.CheckFailed):
        qc.require_transactions(empty).collect()
    assert qc.require_transactions(tx).first()[0] == 9
    unnamed = tx.selectExpr(*[f"cast(null as string) {c}" if c.endswith("_name") else c for c in tx.columns])
    with pytest.raises(qc.CheckFailed):
        pipeline.build_master_data(store(), unnamed)
    run, facts = store(), FactTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rejected = feed(spark, [("a.csv", 2, ["x", "Ann", "TV", "1", "5", ""])])
    with pytest.raises(qc.CheckFailed):
        pipeline.run_daily_sales_job(run, facts, rejected, files(spark, [("a.csv", HEADER)]), RUN)
    assert run.exists("feed_file_report") and not run.exists("revenue_reports")
