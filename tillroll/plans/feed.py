"""Feed jobs: typing, loading, quarantine, file reports and incremental merges."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import deliveries, ingest
from tillroll.plans import pipeline
from tillroll.plans.inputs import Inputs, store


def _now() -> datetime:
    return datetime.now(timezone.utc)


def coerce_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed line, typed, with its reject reason."""
    return ingest.coerce_feed_rows(Inputs(spark, data_dir).feed_rows)


def duplicate_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction keys held by more than one accepted feed line."""
    return ingest.duplicate_transaction_keys(Inputs(spark, data_dir).feed_rows)


def load_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into the fact table; return the loaded rows."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts("load_sales_feed", started=False)
    result = pipeline.load_sales_feed(store(spark), facts, inputs.feed_rows, inputs.feed_files, _now())
    return result.table.select(*ingest.FACT_COLUMNS)


def _publish(spark: SparkSession, data_dir: str, table: str, make: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Publish as ``table`` what ``make`` gives for the assessed feed and its files.

    The typed lines are stored only meanwhile.
    """
    inputs = Inputs(spark, data_dir)
    tables = store(spark)
    with tables.scratch() as keep:
        return tables.write(make(ingest.assess_feed(inputs.feed_rows, inputs.feed_files, keep), inputs.feed_files), table)


def quarantine_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every feed line kept out of the fact table, with its reason."""
    return _publish(spark, data_dir, "feed_quarantine", lambda feed, _: ingest.quarantined_lines(feed))


def feed_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-file load report next to the loaded table."""
    return _publish(spark, data_dir, "feed_file_report", ingest.file_load_report)


def store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish loaded lines, units and revenue per store and calendar month of sale."""
    return _publish(spark, data_dir, "store_monthly_sales", lambda feed, _: ingest.store_monthly_sales(feed))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish loaded lines by delay between sale and landing."""
    return _publish(spark, data_dir, "late_arrivals", lambda feed, _: ingest.late_arrival_report(feed))


def rejected_lines_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quarantined lines per store and reason."""
    return _publish(spark, data_dir, "rejected_lines_by_reason", lambda feed, _: ingest.rejected_lines_by_reason(feed))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per store: delivery recency, regularity and last loaded sale day."""
    return _publish(spark, data_dir, "feed_freshness", ingest.feed_freshness)


def load_verified_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files that hold what was announced; return every file's outcome."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts("load_verified_deliveries", started=False)
    return pipeline.load_verified_deliveries(
        store(spark), facts, inputs.feed_rows, inputs.feed_files, inputs.manifests, _now()
    ).table


def feed_file_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files that were delivered again, and whether their content changed."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.feed_rows.unionByName(inputs.resent_rows)
    return deliveries.content_changes(inputs.transactions, lines, inputs.feed_files)


def incremental_feed_load(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    run: str | None = None,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Add the files landed after ``since`` to the fact table; return its rows.

    The session's shared fact table goes on behind the last file it has taken. Without one, give a
    ``run`` name to be able to go on after a stop; without a name the load starts anew.
    """
    inputs = Inputs(spark, data_dir)
    result = pipeline.incremental_feed_load(
        inputs.facts("incremental_feed_load", run),
        inputs.feed_rows,
        inputs.feed_files,
        since,
        _now(),
        files_per_commit,
        max_commits,
    )
    return result.table.select(*ingest.FACT_COLUMNS)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, since: datetime | None = None, run: str | None = None
) -> DataFrame:
    """Load newly landed files, rebuild masters and reports, and return what each report line gained or lost."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts("refresh_warehouse", run)
    return pipeline.refresh_warehouse(store(spark), facts, inputs.feed_rows, inputs.feed_files, since, _now()).table


def upsert_fact_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loaded feed into the fact table by transaction key."""
    inputs = Inputs(spark, data_dir)
    with store(spark).scratch() as keep:
        new_rows = ingest.loaded_rows(ingest.assess_feed(inputs.feed_rows, inputs.feed_files, keep))
        result = pipeline.upsert_fact_by_key(inputs.facts("upsert_fact_by_key"), new_rows, _now())
    return result.table.drop("created_at")


def withdraw_bad_deliveries(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Load new files, then take out those that aren't what was announced; return the corrected sales.

    ``restored`` marks rows that such a file had replaced and that came back.
    """
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts("withdraw_bad_deliveries", run)
    state = facts.state()
    if "withdrawal" not in state.kept:
        state = facts.keep_state(state, withdrawal=state.number)
    before = facts.state(state.kept["withdrawal"])
    with store(spark).scratch() as keep:
        lines = keep(ingest.marked_lines(inputs.feed_rows))
        pipeline.incremental_feed_load(facts, inputs.feed_rows, inputs.feed_files, None, _now(), marked=lines)
        assessed = ingest.judge_lines(lines, inputs.feed_files, keep)
        outcomes = deliveries.delivery_outcomes(assessed, inputs.feed_files, inputs.manifests)
        result = pipeline.withdraw_deliveries(store(spark), facts, outcomes, before)
    facts.keep_state(facts.state(), withdrawal=None)
    return result.table.select(*ingest.FACT_COLUMNS, "restored")


def recover_quarantined_lines(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Repair quarantined lines and add them to the loaded sales; return the lines that came back.

    Loads the feed first, unless the fact table has been loaded already.
    """
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts("recover_quarantined_lines", run, started=False)
    if not facts.state().number:
        pipeline.load_sales_feed(store(spark), facts, inputs.feed_rows, inputs.feed_files, _now())
    lines = pipeline.recover_quarantined_lines(store(spark), facts, inputs.feed_files, _now()).table
    return lines.select("source_file", "line_no", "reason", *ingest.RAW_FIELDS)


def backfill_warehouse(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Load missed files month by month; return the dashboard figures that each month's run published."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts("backfill_warehouse", run)
    return pipeline.backfill_warehouse(store(spark), facts, inputs.feed_rows, inputs.feed_files, _now()).table
