"""Customers who stopped buying lose their names, not their sales. All names are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.fixtures import FACT_SCHEMA
from tillroll.functions.names import entity_key
from tillroll.operators import revenue as rv
from tillroll.plans import masterdata, pipeline
from tillroll.plans.inputs import Inputs
from tillroll.sources.facts import FactTable
from tillroll.sources.tables import TableStore

NEWEST = dt.date(2025, 12, 31)
RUN = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def tables(spark, sales):
    """A fact table with (id, customer, days before the newest sale) and a store, in new folders."""
    rows = [(i, i, f"f{i % 2}", name, "TV", 1, Decimal(10), None if ago is None else NEWEST - dt.timedelta(ago), RUN) for i, name, ago in sales]
    store, facts = (kind(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for kind in (TableStore, FactTable))
    facts.replace_all(spark.createDataFrame(rows, FACT_SCHEMA), facts.state())
    return store, facts


SALES = [
    (1, "Ann", 0), (2, "old", 11), (3, " OLD ", 400), (4, "Old", None), (5, "edge", 10), (6, "undated", None),
    (7, None, 500), (8, "", 30), (9, "older", 12),
]


def test_who_loses_the_name(spark):
    store, facts = tables(spark, SALES)
    result = pipeline.anonymize_inactive_customers(store, facts, 10)
    rows = {r.id: r for r in result.table.collect()}
    assert {i: r.customer_name for i, r in rows.items() if r.customer_name is not None} == {1: "Ann", 5: "edge", 6: "undated"}
    names = {i: r.pseudonym for i, r in rows.items() if r.pseudonym}
    assert set(names) == {2, 3, 4, 8, 9} and names[2] == names[3] == names[4] and len(set(names.values())) == 3
    assert result.counts == {"customers_anonymized": 3, "versions_left": 0}
    assert {r.original_name for r in store.read("master_customers").collect()} == {"Ann", "edge", "undated"}
    assert {r.customer_name for r in store.read("customer_revenue").collect()} == {None, "Ann", "Edge", "Undated"}


def test_pseudonyms_stay(spark):
    """Through another call, a merge of the same sale and a load of another file."""
    store, facts = tables(spark, SALES)
    first = {r.id: r.pseudonym for r in pipeline.anonymize_inactive_customers(store, facts, 10).table.collect()}
    columns = "transaction_id long, source_file string, customer_name string, product_name string, quantity int, price decimal(10,2), sale_date date"
    new = [(5, "f1", "edge", "TV", 1, Decimal(10), NEWEST), (11, "f1", "New", "TV", 1, Decimal(10), NEWEST + dt.timedelta(5))]
    pipeline.upsert_fact_by_key(facts, spark.createDataFrame(new, columns), RUN)
    second = {r.transaction_id: r.pseudonym for r in pipeline.anonymize_inactive_customers(store, facts, 4).table.collect()}
    assert {i: p for i, p in second.items() if i in first and first[i]} == {i: p for i, p in first.items() if p}
    assert second[1] and not second[5 + 6] and len({p for p in second.values() if p}) > len({p for p in first.values() if p})


def test_old_versions_with_the_names_are_gone(spark):
    store, facts = tables(spark, SALES)
    pipeline.build_master_data(store, facts.read())
    pipeline.build_revenue_reports(store, facts.read())
    pipeline.anonymize_inactive_customers(store, facts, 10)
    for root in (store.root, facts.folder.root):
        for folder, _, files in os.walk(root):
            for file in files:
                if file.endswith(".parquet"):
                    text = spark.read.parquet(os.path.join(folder, file))
                    assert text.where(F.lower(F.to_json(F.struct("*"))).contains("old")).isEmpty(), folder


def test_no_sales_and_no_dates(spark):
    for sales in ([], [(1, "Ann", None), (2, None, None)]):
        store, facts = tables(spark, sales)
        result = pipeline.anonymize_inactive_customers(store, facts, 0)
        assert result.table.count() == len(sales) and result.counts["customers_anonymized"] == 0


def test_laws(spark, sf0001):
    """Customers stay countable, revenue per product and month stays, and other columns don't change."""
    for folder in (sf0001, os.path.join(data_root(), "odd")):
        before = Inputs(spark, folder).transactions
        after = masterdata.anonymize_inactive_customers(spark, folder).cache()
        key = entity_key(F.col("customer_name"))
        left = after.select(key).where("customer_name is not null").distinct().count()
        hidden = after.where("pseudonym is not null").select("pseudonym").distinct().count()
        assert hidden and left + hidden == before.where("customer_name is not null").select(key).distinct().count()
        assert after.where("customer_name is not null and pseudonym is not null").isEmpty()
        now = before.drop("customer_name").join(after, "id")
        assert now.count() == before.count() == after.count()
        reports = [rv.revenue_reports(rv.with_revenue(rv.enrich_transactions(t))).where("report <> 'customer'") for t in (before, now)]
        assert reports[0].exceptAll(reports[1]).isEmpty() and reports[1].exceptAll(reports[0]).isEmpty()
