"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from tests.compare import multiset
from tillroll.operators import ingest, masterdata as md, quality as qc, revenue as rv
from tillroll.operators.matching import customer_match_clusters
from tillroll.plans.inputs import Inputs

JOBS = {
    "masters": lambda i: md.master_customers(i.transactions),
    "reports": lambda i: rv.revenue_reports(rv.with_revenue(rv.enrich_transactions(i.transactions))),
    "valid": lambda i: qc.valid_transactions(i.transactions, i.catalog),
    "load": lambda i: ingest.loaded_rows(ingest.assess_feed(i.feed_rows, i.feed_files)),
    "clusters": lambda i: customer_match_clusters(md.master_customers(i.transactions)),
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_same_rows_for_any_partition_count(spark, sf0001, job):
    inputs = Inputs(spark, sf0001)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(multiset(JOBS[job](inputs).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
