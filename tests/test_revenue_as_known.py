"""Revenue of a sale month as it was known over time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.fixtures import FACT_SCHEMA
from tillroll.operators import revenue as rv


def test_late_sales_raise_known_revenue(spark):
    def sale(i, price, sold, load_month):
        loaded = dt.datetime(2024, load_month, 3, tzinfo=dt.timezone.utc)
        return (i, i, "a.csv", "Ann", "TV", 1, price and Decimal(price), sold, loaded)

    january, march = dt.date(2024, 1, 9), dt.date(2024, 3, 1)
    tx = spark.createDataFrame(
        [sale(1, "30", january, 1), sale(2, "10", january, 3), sale(3, None, march, 3), sale(4, "5", None, 5)], FACT_SCHEMA
    )
    rows = sorted(tuple(r) for r in rv.revenue_as_known(tx).collect())
    assert rows == [
        ("2024-01", "2024-01", 1, 30, 0.75),
        ("2024-01", "2024-02", 1, 30, 0.75),
        ("2024-01", "2024-03", 2, 40, 1.0),
        ("2024-03", "2024-03", 1, 0, None),
    ]
    assert rv.revenue_as_known(tx.limit(0)).count() == 0
