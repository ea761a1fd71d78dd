"""Cases that a report must get right at its limits, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import generate, revenue as rv

TX = (
    "id long, transaction_id long, source_file string, customer_name string, product_name string, "
    "quantity int, price decimal(10,2), sale_date date, created_at timestamp"
)
CATALOG = "product_code string, product_name string, category string, list_price decimal(10,2), launched_on date, retired_on date"


def _sales(spark, prices, customer="Ada Farrow"):
    day = dt.date(2025, 3, 1)
    rows = [
        (i, i, "f.csv", customer, "Lamp", 1, Decimal(p), day + dt.timedelta(days=i), dt.datetime(2025, 6, 1))
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, TX)


def test_rollup_of_no_sales_is_the_total(spark):
    catalog = spark.createDataFrame([], CATALOG)
    rows = rv.revenue_rollup(_sales(spark, ["1.00"]).limit(0), catalog).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, None, 0)]


def test_generator_draws_from_a_large_catalogue(spark):
    catalog = spark.range(5000).selectExpr("concat('Product ', id) as product_name")
    rows = generate.generate_sales(spark, catalog, 20_000, seed=1, as_of=dt.date(2025, 6, 30))
    assert rows.count() == 20_000 and rows.select("product_name").distinct().count() > 4500
