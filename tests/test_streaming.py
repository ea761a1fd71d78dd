"""The streaming feed load gives the batch load's results, however the stream is cut."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import multiset
from tests.fixtures import feed, files
from tillroll.operators import ingest
from tillroll.plans import streaming
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import BatchTables
from tillroll.streaming.feed import FeedBatchWriter, FeedOutputs


def _same(a, b):
    assert multiset(a.select(*b.columns).collect()) == multiset(b.collect())


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_lines_are_stored_as_they_come_and_summed_together(spark, monkeypatch):
    plans, write = {}, BatchTables.write

    def noting(self, df, name, batch_id):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        write(self, df, name, batch_id)

    monkeypatch.setattr(BatchTables, "write", noting)
    writer = FeedBatchWriter(FeedOutputs(spark, _folder()))
    for k, name in enumerate(["a", "b", "a"]):
        writer(feed(spark, [(name, 2 + k, ["1", "Ann", "TV", "1", "50", "2024-01-05"])]), k)
        assert "InMemoryTableScan" not in plans["lines"], "typed lines are not cached"
        assert ("Join" in plans["lines"]) == (k == 2), "only lines of files that have come before are compared"
        assert "InMemoryTableScan" in plans["files"] and "InMemoryTableScan" in plans["products"]


def test_jobs_read_the_feed_table(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    loaded = ingest.loaded_rows(ingest.assess_feed(inputs.feed_rows, inputs.feed_files))
    _same(streaming.streaming_feed_load(spark, sf0001, run="nightly"), loaded)
    _same(streaming.streaming_feed_load(spark, sf0001, run="nightly"), loaded)
    _same(streaming.streaming_deduplicate_lines(spark, sf0001), ingest.distinct_lines(inputs.feed_rows))


def test_monthly_watermark_matches_brute_force(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    assessed = ingest.assess_feed(inputs.feed_rows, inputs.feed_files)
    lines = assessed.where(F.col("loaded") & F.col("t_sale_date").isNotNull()).select(
        "landed_at", F.col("t_sale_date").alias("d"), (F.col("t_price") * F.col("t_quantity")).alias("rev")
    ).collect()
    expected: dict = {}
    for r in lines:
        earlier = [x.d for x in lines if x.landed_at < r.landed_at]
        late = bool(earlier) and r.d < max(earlier) - dt.timedelta(days=30)
        rev, n, n_late = expected.get((r.d.year, r.d.month), (None, 0, 0))
        if not late and r.rev is not None:
            rev = (rev or 0) + r.rev
        expected[r.d.year, r.d.month] = (rev, n + (not late), n_late + late)
    got = streaming.streaming_monthly_revenue(spark, sf0001).collect()
    assert {(r.year, r.month): (r.revenue, r.lines, r.late_lines) for r in got} == expected
