"""Upserting a stored customer master: ids, creation and change times."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import FACT_SCHEMA, LOADED_AT
from tillroll.operators import masterdata as md

PRIOR_SCHEMA = (
    "customer_id long, customer_key string, original_name string, standardized_name string, "
    "created_at timestamp, updated_at timestamp, record_count int"
)
T0, T1, RUN = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)


def _key(spark, name):
    return spark.range(1).select(F.md5(F.upper(F.lit(name.strip(" "))))).collect()[0][0]


def test_merge_rules(spark):
    # Made-up spellings: one unchanged, one with a stale count, one with an old-rule name,
    # one only in the prior master, one stored twice, and one new.
    sales = ["Ann Lee", "Ann Lee", "Bo Kim", "bo  ray", "Cy Dunn", "Di Fox"]
    fact = spark.createDataFrame(
        [(i, i, "f.csv", n, "TV", 1, Decimal("60.00"), dt.date(2024, 1, 1), LOADED_AT) for i, n in enumerate(sales, 1)],
        FACT_SCHEMA,
    )
    prior = spark.createDataFrame(
        [
            (1, _key(spark, "Ann Lee"), "Ann Lee", "Ann Lee", T0, T1, 2),
            (2, _key(spark, "Bo Kim"), "Bo Kim", "Bo Kim", T0, T1, 7),
            (3, _key(spark, "bo  ray"), "bo  ray", "Bo Ray", T0, T1, 1),
            (4, _key(spark, "Old Only"), "Old Only", "Old Only", T0, T1, 3),
            (5, _key(spark, "Cy Dunn"), "Cy Dunn", "Cy Dunn", T0, T1, 1),
            (9, _key(spark, "Cy Dunn"), "Cy Dunn", None, T1, T1, 1),
        ],
        PRIOR_SCHEMA,
    )
    rows = {r.original_name: r for r in md.merge_customer_master(prior, fact, RUN).collect()}
    assert set(rows) == {"Ann Lee", "Bo Kim", "bo  ray", "Old Only", "Cy Dunn", "Di Fox"}
    ann, bo, ray, old, cy, di = (rows[n] for n in ("Ann Lee", "Bo Kim", "bo  ray", "Old Only", "Cy Dunn", "Di Fox"))
    assert (ann.customer_id, ann.created_at, ann.updated_at, ann.record_count) == (1, T0, T1, 2)
    assert (bo.customer_id, bo.updated_at, bo.record_count) == (2, RUN, 1)
    assert (ray.standardized_name, ray.updated_at) == ("Bo  Ray", RUN)
    assert (old.customer_id, old.updated_at, old.record_count) == (4, T1, 3)
    assert (cy.customer_id, cy.created_at, cy.updated_at) == (5, T0, T1)
    assert (di.customer_id, di.created_at, di.updated_at, di.record_count) == (10, RUN, RUN, 1)
