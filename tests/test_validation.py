"""Boundaries of the six business rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.fixtures import FACT_SCHEMA, LOADED_AT, catalog
from tillroll.operators import quality as qc

OK = dict(t=1, c="Ann", p="TV", q=1, pr=Decimal("50.00"), d=dt.date(2024, 2, 29))


def _rule(spark, **changes):
    v = {**OK, **changes}
    row = (1, v["t"], "f.csv", v["c"], v["p"], v["q"], v["pr"], v["d"], LOADED_AT)
    return qc.validate_transactions(spark.createDataFrame([row], FACT_SCHEMA), catalog(spark)).collect()[0].failed_rule


def test_boundaries(spark):
    assert _rule(spark) is None
    assert [_rule(spark, t=v) for v in (0, -1, None)] == ["transaction_id"] * 3
    assert _rule(spark, c="  a  ") is None
    assert [_rule(spark, c=v) for v in ("", "   ", "\t", " ", None)] == ["customer_name"] * 5
    assert [_rule(spark, p=v) for v in ("Tv", "Toaster", " TV", None)] == ["product_name"] * 4
    assert [_rule(spark, q=v) for v in (1, 5)] == [None, None]
    assert [_rule(spark, q=v) for v in (0, 6, None)] == ["quantity"] * 3
    assert [_rule(spark, pr=Decimal(v)) for v in ("50.00", "1500.00")] == [None, None]
    assert [_rule(spark, pr=v) for v in (Decimal("49.99"), Decimal("1500.01"), None)] == ["price"] * 3
    assert _rule(spark, d=None) == "sale_date"
    assert _rule(spark, t=0, c="", q=9) == "transaction_id"


def test_dense_renumbering(spark):
    rows = [
        (i, 100 - i, f"f{i % 3}.csv", "Ann", "TV", 1, Decimal("60.00"), dt.date(2024, 1, 1), LOADED_AT)
        for i in range(1, 61)
    ]
    tx = spark.createDataFrame(rows, FACT_SCHEMA).repartition(7)
    got = qc.valid_transactions(tx, catalog(spark)).collect()
    expected = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    assert [r.id for r in sorted(got, key=lambda r: r.seq)] == [r[0] for r in expected]
    assert sorted(r.seq for r in got) == list(range(1, 61))
