"""Small generic operators: duplicate keys, row counts, name listing, reject split, audit columns."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.fixtures import golden_fact
from tillroll.operators import ingest, masterdata as md, quality as qc
from tillroll.sources.tables import TableStore


def test_duplicate_keys_ignore_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "a")], "t long, f string")
    assert [tuple(r) for r in qc.duplicate_keys(df, ["t", "f"]).collect()] == [(1, "a", 2)]


def test_count_rows_and_names(spark):
    tx = golden_fact(spark)
    counts = {r.table_name: r.row_count for r in qc.count_rows({"tx": tx, "masters": md.master_customers(tx)}).collect()}
    assert counts == {"tx": 9, "masters": 7}
    assert md.distinct_names(tx, "customer_name").count() == 7
    lookup = md.master_lookup(md.master_products(tx), "product")
    assert lookup.columns == ["product_name", "standardized_product_name", "product_key"]


def test_split_rejects_and_audit(spark):
    rows = spark.createDataFrame(
        [("f", 2, "1", "A", "TV", "1", "5", "2024-01-01", 6), ("f", 3, "x", "A", "TV", "1", "5", "2024-01-01", 6)],
        "source_file string, line_no int, transaction_id string, customer_name string, product_name string, "
        "quantity string, price string, sale_date string, field_count int",
    )
    accepted, rejected = ingest.split_rejects(ingest.coerce_feed_rows(rows))
    assert (accepted.count(), rejected.count()) == (1, 1)
    run = dt.datetime(2025, 1, 1)
    stamped = ingest.with_audit_columns(accepted, run).collect()[0]
    assert (stamped.source_file, stamped.created_at) == ("f", run)
    unnamed = accepted.withColumn("source_file", F.lit(None).cast("string"))
    assert ingest.with_audit_columns(unnamed, run).collect()[0].source_file == "sales_data.csv"


def test_clear_publishes_empty_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.write(spark.range(3), "t")
    assert store.clear("t", "id long").count() == 0 and store.read("t").count() == 0
