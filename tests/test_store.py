"""The versioned table store replaces tables whole."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.sources.tables import TableStore


def test_write_read_and_failed_write_keeps_old_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert not store.exists("t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error("boom")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert store.read("t").count() == 5
    store.write(spark.range(3), "t")
    assert store.read("t").count() == 3


def test_empty_table_round_trips(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    back = store.write(spark.range(4).where("id < 0"), "empty")
    assert back.count() == 0 and back.columns == ["id"]


def test_tables_written_together_fail_one_by_one(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, second = store.write_all({"a": spark.range(3), "b": spark.range(5)})
    assert (first.count(), second.count()) == (3, 5)
    broken = spark.range(4).selectExpr("assert_true(id < 2) as id")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.write_all({"a": broken, "b": spark.range(7)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 7)
    assert store.write_all({}) == []
