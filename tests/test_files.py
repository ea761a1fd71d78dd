"""CSV round trips, partitioned export and the synthetic feed generator."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import multiset
from tests.fixtures import  catalog
from tillroll.operators import quality as qc
from tillroll.operators.generate import generate_sales

# Made-up names with quotes, commas, padding, tabs, no-break spaces and accents.
ODD_NAMES = ['Lee, "Al"', "  padded  ", "tab\there", "no break", "Zoë", "", None, "x" * 300]


def test_generated_sales_are_valid_and_repeatable(spark):
    cat = catalog(spark)
    a = generate_sales(spark, cat, 500, seed=3, as_of=dt.date(2025, 6, 30))
    b = generate_sales(spark.newSession(), cat.repartition(5), 500, seed=3, as_of=dt.date(2025, 6, 30))
    assert multiset(a.collect()) == multiset(b.repartition(9).collect())
    assert a.select("transaction_id").distinct().count() == 500
    fact = a.select(F.col("transaction_id").alias("id"), "*", F.lit("g.csv").alias("source_file"))
    assert qc.validate_transactions(fact, cat).where(F.col("failed_rule").isNotNull()).count() == 0
    dates = a.agg(F.min("sale_date"), F.max("sale_date")).collect()[0]
    assert dates[0] >= dt.date(2024, 6, 30) and dates[1] <= dt.date(2025, 6, 30)
    assert a.select("product_name").distinct().count() == 5
    c = generate_sales(spark, cat, 500, seed=4, as_of=dt.date(2025, 6, 30))
    assert multiset(a.collect()) != multiset(c.collect())
