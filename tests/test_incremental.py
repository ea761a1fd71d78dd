"""Incremental loading and key-based merging of the fact table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, multiset
from tests.fixtures import HEADER, LOADED_AT, feed, files, golden_fact
from tillroll.operators import ingest
from tillroll.plans import pipeline
from tillroll.plans import reference_sql as ref
from tillroll.plans.inputs import Inputs
from tillroll.sources.facts import FactTable
from tillroll.sources.files import Folder
from tillroll.sources.tables import TableStore

RUN = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _facts(spark, start=None):
    """A fact table of its own that starts with the DataFrame or stored table ``start``."""
    facts = FactTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    if isinstance(start, str):
        return facts.start_with(f"{start}/store_transactions.parquet")
    facts.replace_all(golden_fact(spark) if start is None else start, facts.state())
    return facts


def test_stopped_and_restarted_load_equals_one_run(spark, sf0001):
    i = Inputs(spark, sf0001)
    facts = _facts(spark, sf0001)

    def run(max_commits):
        return pipeline.incremental_feed_load(
            facts, i.feed_rows, i.feed_files, None, RUN, files_per_commit=1, max_commits=max_commits
        )

    first = run(1)
    assert first.counts["commits"] == 1
    rest = run(None)
    again = run(None)
    assert again.counts["commits"] == 0
    cols = ingest.FACT_COLUMNS
    expected = duck_rows(sf0001, ref.INCREMENTAL_FEED_LOAD)
    assert multiset(rest.table.select(*cols).collect()) == multiset(expected)
    assert multiset(again.table.select(*cols).collect()) == multiset(expected)
    ids = rest.table.select("id")
    assert ids.distinct().count() == ids.count()
    kept = rest.table.join(i.transactions.select("id", F.col("source_file").alias("old_file")), "id")
    assert kept.where(F.col("source_file") != F.col("old_file")).count() == 0


def _load(spark, facts, lines, listed, since=None, **options):
    return pipeline.incremental_feed_load(facts, feed(spark, lines), files(spark, listed), since, RUN, **options)


# Made-up deliveries: one replaces the stored file, one fails, one has no line that loads.
LINES = [
    ("sales_data.csv", 2, ["1", "Ann", "TV", "1", "50", "2024-01-05"]),
    ("bad.csv", 2, ["1", "Ann", "TV", "1", "50", "2024-01-05"]),
    ("bad.csv", 3, ["1", "Bo", "TV", "1", "50", "2024-01-05"]),
    ("rejected.csv", 2, ["x", "Ann", "TV", "1", "50", "2024-01-05"]),
    ("new.csv", 2, ["1", "Ann", "TV", "2", "50", "2024-01-05"]),
    ("wrong.csv", 2, ["1", "Ann", "TV", "2", "50", "2024-01-05"]),
]
LISTED = [(n, HEADER) for n in ("bad.csv", "sales_data.csv", "rejected.csv", "new.csv")] + [("wrong.csv", "a;b")]


@pytest.mark.parametrize("failing", ["write", "publish_text"])
@pytest.mark.parametrize("commit", [1, 2])
def test_restart_after_a_stop_anywhere(spark, monkeypatch, failing, commit):
    """A load stopped in a commit, before or after its rows are written, ends as if it had run through."""
    facts = _facts(spark)
    step, seen = getattr(Folder, failing), []

    def stopping(self, *args):
        if any(isinstance(a, str) and a.startswith(("parts/", "states/")) for a in args):
            seen.append(args)
            if len(seen) == commit:
                raise RuntimeError("stopped")
        return step(self, *args)

    monkeypatch.setattr(Folder, failing, stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        _load(spark, facts, LINES, LISTED, files_per_commit=2)
    result = _load(spark, facts, LINES, LISTED, files_per_commit=2)
    rows = result.table.collect()
    assert sorted((r.source_file, r.transaction_id, r.quantity) for r in rows) == [("new.csv", 1, 2), ("sales_data.csv", 1, 1)]
    assert len({r.id for r in rows}) == 2 and min(r.id for r in rows) > 9
    outcomes = {r.file_name: r.status for r in pipeline.file_reports(facts).collect()}
    assert outcomes == {"bad.csv": "failed", "sales_data.csv": "loaded", "rejected.csv": "loaded", "new.csv": "loaded", "wrong.csv": "failed"}
    assert pipeline.file_reports(facts).count() == 5


def test_only_files_landed_after_the_given_time_load(spark):
    since = LOADED_AT + dt.timedelta(hours=1)  # sales_data.csv landed at that time
    rows = _load(spark, _facts(spark), LINES, LISTED, since).table
    assert rows.where("source_file = 'sales_data.csv'").count() == 9
    assert rows.where("source_file = 'new.csv'").count() == 1
    assert _load(spark, _facts(spark), LINES, LISTED, dt.datetime(2030, 1, 1)).table.count() == 9


def test_refresh_shows_what_reports_gained_and_lost(spark):
    rows, listed = feed(spark, LINES), files(spark, LISTED)
    store, facts = _store(spark), _facts(spark)
    changes = pipeline.refresh_warehouse(store, facts, rows, listed, None, RUN).table.collect()
    lines = {(r.report, r.label, r.month): tuple(r)[3:] for r in changes}
    assert lines["product", "Tv", None] == (350, 150, -200)
    assert lines["month", None, 12] == (400, None, -400)
    totals = {k: sum(r.revenue_change for r in changes if r.report == k) for k in ("product", "month", "customer")}
    assert len(set(totals.values())) == 1
    assert store.read("master_products").count() == 1 and store.read("dashboard_top_products").count() == 1
    for refreshed in (facts, _facts(spark, facts.read())):  # going on, and taking all files once more
        again = pipeline.refresh_warehouse(_store(spark), refreshed, rows, listed, None, RUN).table
        assert {r.revenue_change for r in again.collect()} == {0}


def test_upsert_actions_and_rerun(spark, sf0001):
    i = Inputs(spark, sf0001)
    new_rows = ingest.loaded_rows(ingest.assess_feed(i.feed_rows, i.feed_files))
    facts = _facts(spark, sf0001)
    merged = pipeline.upsert_fact_by_key(facts, new_rows, RUN).table
    keys = merged.select("transaction_id", "source_file")
    assert keys.distinct().count() == merged.count()
    assert merged.select("id").distinct().count() == merged.count()
    assert merged.where(F.col("merge_action") == "keep").count() == i.transactions.join(
        new_rows, ["transaction_id", "source_file"], "left_anti"
    ).count()
    again = pipeline.upsert_fact_by_key(facts, new_rows, RUN).table
    assert again.count() == merged.count()
    assert {r[0] for r in again.select("merge_action").distinct().collect()} <= {"same", "keep"}


def test_upsert_keeps_every_key_under_default_partitioning(spark, sf001):
    i = Inputs(spark, sf001)
    new_rows = ingest.loaded_rows(ingest.assess_feed(i.feed_rows, i.feed_files))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        merged = pipeline.upsert_fact_by_key(_facts(spark, sf001), new_rows, RUN).table
        key = ["transaction_id", "source_file"]
        expected = i.transactions.select(*key).unionByName(new_rows.select(*key)).distinct().count()
        inserts = new_rows.select(*key).join(i.transactions.select(*key), key, "left_anti").count()
        assert merged.count() == expected
        assert merged.where(F.col("merge_action") == "insert").count() == inserts
        assert merged.select("id").distinct().count() == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
