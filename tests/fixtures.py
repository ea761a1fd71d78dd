"""Small hand-made inputs with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

FACT_SCHEMA = (
    "id long, transaction_id long, source_file string, customer_name string, product_name string, "
    "quantity int, price decimal(10,2), sale_date date, created_at timestamp"
)
FEED_SCHEMA = (
    "source_file string, line_no int, transaction_id string, customer_name string, product_name string, "
    "quantity string, price string, sale_date string, field_count int"
)
FILES_SCHEMA = "file_name string, landed_at timestamp, header_line string, producer string"
CATALOG_SCHEMA = (
    "product_code string, product_name string, category string, list_price decimal(10,2), "
    "launched_on date, retired_on date"
)
HEADER = "Transaction_ID,Customer_Name,Product_Name,Quantity,Price,Date"
LOADED_AT = dt.datetime(2025, 1, 5, 12, 0, 0)

# Nine made-up sales covering name variants, NULLs, a leap day and a missing quantity.
GOLDEN_SALES = [
    (1, "Ann Lee", "Laptop", 2, "1000.00", dt.date(2024, 1, 15)),
    (2, "  ann lee ", "laptop", 1, "500.50", dt.date(2025, 1, 3)),
    (3, "ANN LEE", "TV", 3, "100.00", dt.date(2024, 2, 29)),
    (4, "Ann Lee", "TV", 1, "50.00", dt.date(2024, 2, 10)),
    (5, "mary-jo kim", "Tablet", 5, "70.00", dt.date(2024, 3, 1)),
    (6, None, "Headphones", 1, "60.00", dt.date(2024, 3, 2)),
    (7, "Sam Roy MD", None, 2, "200.00", dt.date(2024, 12, 31)),
    (8, "Ann  Lee", "Smartphone", 1, "1500.00", None),
    (9, "", "Laptop", None, "99.99", dt.date(2024, 4, 1)),
]
CATALOG_NAMES = ["Laptop", "Tablet", "Headphones", "TV", "Smartphone"]


def golden_fact(spark: SparkSession) -> DataFrame:
    rows = [
        (i, t, "sales_data.csv", c, p, q, Decimal(pr), d, LOADED_AT)
        for i, (t, c, p, q, pr, d) in enumerate(GOLDEN_SALES, start=1)
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def catalog(spark: SparkSession, names=CATALOG_NAMES) -> DataFrame:
    rows = [
        (f"P{i}", n, "Electronics", Decimal("100.00"), dt.date(2020, 1, 1), None) for i, n in enumerate(names)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def feed(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    """Feed lines from (source_file, line_no, text) with the text split on commas."""
    rows = []
    for source, line_no, fields in lines:
        padded = list(fields) + [None] * (6 - len(fields))
        rows.append((source, line_no, *padded[:6], len(fields)))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def files(spark: SparkSession, specs: list[tuple]) -> DataFrame:
    """Delivered files from (file_name, header_line) in landing order."""
    rows = [(name, LOADED_AT + dt.timedelta(hours=i), header, "store-1") for i, (name, header) in enumerate(specs)]
    return spark.createDataFrame(rows, FILES_SCHEMA)
