"""Validity periods of customer names, worked out by hand. All names are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.fixtures import FACT_SCHEMA
from tillroll.operators import masterdata as md
from tillroll.plans.inputs import Inputs


def _tx(spark, loads: list[tuple[int, str | None, int]]):
    """Sales from (day of January, customer, number of sales); they load late in the evening, UTC."""
    at = lambda day: dt.datetime(2025, 1, day, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(1, 1, "f", name, "TV", 1, None, None, at(day)) for day, name, n in loads for _ in range(n)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_periods(spark):
    loads = [
        (1, "ann", 1), (2, "Ann", 1), (3, "ann", 1), (4, "Ann", 3), (4, " ANN", 1), (6, "ann", 9), (9, "ann", 1),
        (5, None, 2), (5, "", 1), (7, "bo", 2), (7, "Bo", 2),
    ]
    day = lambda n: dt.date(2025, 1, n)
    rows = md.customer_master_history(_tx(spark, loads)).drop("customer_key").collect()
    assert sorted(tuple(r) for r in rows if r.valid_to) == [
        ("Ann", "Ann", day(2), day(3)), ("Ann", "Ann", day(4), day(6)), ("ann", "Ann", day(1), day(2)), ("ann", "Ann", day(3), day(4)),
    ]
    assert sorted(tuple(r)[:3] for r in rows if not r.valid_to) == [("", "", day(5)), ("Bo", "Bo", day(7)), ("ann", "Ann", day(6))]


def test_laws(spark):
    """One current row per key, with its golden name; periods without gaps or overlaps."""
    tx = Inputs(spark, os.path.join(data_root(), "odd")).transactions
    history = md.customer_master_history(tx).cache()
    golden = md.golden_records(md.master_customers(tx), "customer_key")
    current = history.where("valid_to is null")
    columns = ["customer_key", "original_name", "standardized_name"]
    assert current.count() == golden.count()
    assert current.select(*columns).exceptAll(golden.select(*columns)).isEmpty()
    ends = history.where("valid_to is not null").select("customer_key", F.col("valid_to").alias("day"))
    starts = history.select("customer_key", F.col("valid_from").alias("day"))
    assert starts.exceptAll(ends).count() == golden.count(), "each period starts where another ends, but for the first"
    assert ends.exceptAll(starts).isEmpty() and starts.distinct().count() == starts.count()
