"""Plan shape: pruned scans, pushed filters, no Python in the core jobs, bounded windows."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import multiset
from tests.fixtures import HEADER, LOADED_AT, feed, files, golden_fact
from tillroll.functions.parsing import INTEGER_FORM, ISO_DATE_FORM
from tillroll.operators import ingest
from tillroll.operators import masterdata as md
from tillroll.operators import quality as qc
from tillroll.operators import revenue as rv
from tillroll.plans import pipeline
from tillroll.plans.inputs import Inputs
from tillroll.sources.facts import FactTable
from tillroll.sources.tables import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def long_file_list(spark):
    """Plan as if the list of files were too long for Spark to broadcast it unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, previous)


def test_revenue_reports_scan_only_needed_columns(spark, sf001):
    tx = Inputs(spark, sf001).transactions
    plan = _plan(rv.revenue_reports(rv.with_revenue(rv.enrich_transactions(tx))))
    assert "ReadSchema: struct<customer_name:string,product_name:string,quantity:int,price:decimal(10,2),sale_date:date>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1, "three reports share one shuffle"


def test_master_pushes_null_filter_and_aggregates_partially(spark, sf001):
    tx = Inputs(spark, sf001).transactions
    plan = _plan(md.master_customers(tx))
    assert "PushedFilters: [IsNotNull(customer_name)]" in plan
    assert "partial_count" in plan


def test_masters_and_quality_read_the_sales_once(spark, sf0001, monkeypatch):
    plans, write = {}, TableStore.write

    def noting(self, df, name):
        plans[name] = _plan(df)
        return write(self, df, name)

    monkeypatch.setattr(TableStore, "write", noting)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pipeline.build_master_data(store, Inputs(spark, sf0001).transactions)
    assert set(plans) == {"master_customers", "master_products", "data_quality_summary"}
    assert not [name for name, plan in plans.items() if "store_transactions" in plan]


def test_masters_of_missing_and_repeated_names(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    sales = golden_fact(spark)
    tx = sales.unionByName(sales)
    pipeline.build_master_data(store, tx)
    for name, table in {"master_customers": md.master_customers, "master_products": md.master_products, "data_quality_summary": md.data_quality_summary}.items():
        assert multiset(store.read(name).collect()) == multiset(table(tx).collect())
    with pytest.raises(qc.CheckFailed, match="no transactions"):
        pipeline.build_master_data(store, tx.limit(0))
    with pytest.raises(qc.CheckFailed, match="empty"):  # sales, but no customer has a name
        pipeline.build_master_data(store, tx.where("customer_name IS NULL"))


def test_each_field_of_a_line_is_parsed_once(spark):
    # Made-up lines with missing, blank and faulty fields.
    good = ["1", "Ann", "TV", "1", "50", "2024-01-05"]
    bad = {0: None, 3: " ", 4: "1e3", 5: "2024-02-30"}
    lines = [good, *[[*good[:k], v, *good[k + 1 :]] for k, v in bad.items()], good[:5], ["1", None, "", "2", None, " "]]
    typed = ingest.typed_lines(feed(spark, [("a.csv", n, line) for n, line in enumerate(lines)]))
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(form) for form in (ISO_DATE_FORM, INTEGER_FORM)] == [1, 1]
    assert [r.reject_reason for r in typed.orderBy("line_no").collect()] == [
        None, "transaction_id", "quantity", "price", "sale_date", "malformed", None,
    ]


def test_judging_lines_does_not_move_them(spark, long_file_list):
    landed = files(spark, [("a.csv", HEADER)])
    lines = pipeline._lines_of(landed, feed(spark, [("a.csv", 2, ["1", "Ann", "TV", "1", "50", "2024-01-05"])]))
    judged = ingest.judge_lines(ingest.marked_lines(lines), landed)
    assert "SortMergeJoin" not in _plan(judged)
    assert [r.loaded for r in judged.collect()] == [True]


def test_reading_sales_with_replaced_files_does_not_move_them(spark, long_file_list):
    facts = FactTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = facts.put_files(golden_fact(spark), facts.state())
    second = facts.put_files(golden_fact(spark).limit(1), first)
    assert second.incomplete and "SortMergeJoin" not in _plan(facts.read(second))
    assert facts.read(second).count() == 1


def test_marking_restored_sales_does_not_move_them(spark, long_file_list):
    facts = FactTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    before = facts.put_files(golden_fact(spark), facts.state())
    landed = files(spark, [("sales_data.csv", HEADER)])
    lines = feed(spark, [("sales_data.csv", 2, ["1", "Ann", "TV", "1", "50", "2024-01-05"])])
    pipeline.incremental_feed_load(facts, lines, landed, None, LOADED_AT)
    outcomes = spark.createDataFrame([("sales_data.csv", "truncated")], "file_name string, outcome string")
    corrected = pipeline.withdraw_deliveries(store, facts, outcomes, before).table
    assert "SortMergeJoin" not in _plan(corrected)
    assert [r.restored for r in corrected.collect()] == [True] * 9
