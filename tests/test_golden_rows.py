"""Master data, revenue and dashboard figures over nine hand-checked sales."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import catalog, golden_fact
from tillroll.operators import masterdata as md
from tillroll.operators import quality as qc
from tillroll.operators import revenue as rv


def _enriched(spark):
    return rv.with_revenue(rv.enrich_transactions(golden_fact(spark)))


def test_masters(spark):
    tx = golden_fact(spark)
    customers = md.master_customers(tx).collect()
    assert len(customers) == 7
    assert len({r.customer_key for r in customers}) == 5
    keys = {r.original_name: r.customer_key for r in customers}
    assert keys["Ann Lee"] == keys["  ann lee "] == keys["ANN LEE"] != keys["Ann  Lee"]
    assert {r.original_name: r.standardized_name for r in customers}["mary-jo kim"] == "Mary-jo Kim"
    products = {r.original_name: r for r in md.master_products(tx).collect()}
    assert len(products) == 6 and products["Laptop"].record_count == 2 and products["TV"].record_count == 2
    assert products["TV"].standardized_name == "Tv"
    assert sum(r.record_count for r in customers) == 8


def test_golden_records(spark):
    tx = golden_fact(spark)
    gc = md.golden_records(md.master_customers(tx), "customer_key").collect()
    gp = md.golden_records(md.master_products(tx), "product_key").collect()
    assert len(gc) == 5 and len(gp) == 5
    ann = [r for r in gc if r.standardized_name == "Ann Lee"][0]
    assert (ann.original_name, ann.record_count, ann.spelling_count) == ("Ann Lee", 4, 3)
    assert [r.record_count for r in gp if r.original_name == "Laptop"] == [3]


def test_quality_summary(spark):
    rows = {r.entity_type: tuple(r)[1:] for r in md.data_quality_summary(golden_fact(spark)).collect()}
    assert rows == {"customers": (9, 8, 1, 8), "products": (9, 7, 2, 7)}


def test_quality_summary_of_empty_table(spark):
    empty = golden_fact(spark).limit(0)
    rows = {r.entity_type: tuple(r)[1:] for r in md.data_quality_summary(empty).collect()}
    assert rows == {"customers": (0, 0, 0, 0), "products": (0, 0, 0, 0)}


def test_revenue_reports(spark):
    e = _enriched(spark)
    products = {r.product_name: r.total_revenue for r in rv.revenue_per_product(e).collect()}
    assert products == {
        "Laptop": Decimal("2500.50"), "Smartphone": Decimal("1500.00"), None: Decimal("400.00"),
        "Tablet": Decimal("350.00"), "Tv": Decimal("350.00"), "Headphones": Decimal("60.00"),
    }
    months = {r.month: r.monthly_revenue for r in rv.monthly_revenue(golden_fact(spark)).collect()}
    assert months == {
        None: Decimal("1500.00"), 1: Decimal("2500.50"), 2: Decimal("350.00"), 3: Decimal("410.00"),
        4: None, 12: Decimal("400.00"),
    }
    customers = {r.customer_name: r.total_revenue for r in rv.customer_revenue(e).collect()}
    assert customers == {
        "Ann Lee": Decimal("2850.50"), "Ann  Lee": Decimal("1500.00"), "Sam Roy Md": Decimal("400.00"),
        "Mary-jo Kim": Decimal("350.00"), None: Decimal("60.00"), "": None,
    }


def test_stacked_reports_match_single_reports(spark):
    stacked = rv.revenue_reports(_enriched(spark))
    totals = {r.report: r.t for r in stacked.groupBy("report").agg(F.sum("total_revenue").alias("t")).collect()}
    assert totals == {"product": Decimal("5160.50"), "customer": Decimal("5160.50"), "month": Decimal("5160.50")}
    rec = qc.revenue_reconciliation(golden_fact(spark), stacked).collect()[0]
    assert rec.balanced and rec.fact_total == Decimal("5160.50")


def test_failed_rules(spark):
    rows = {r.id: r.failed_rule for r in qc.validate_transactions(golden_fact(spark), catalog(spark)).collect()}
    assert rows == {
        1: None, 2: "product_name", 3: None, 4: None, 5: None,
        6: "customer_name", 7: "product_name", 8: "sale_date", 9: "customer_name",
    }
