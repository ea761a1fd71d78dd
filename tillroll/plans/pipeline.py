"""The composed jobs of the daily run: load the feed, rebuild master data, publish revenue.

Sales go to a :class:`~tillroll.sources.facts.FactTable`, the one table that loads change and
reports read. Everything derived from it is written through a
:class:`~tillroll.sources.tables.TableStore`, so each table is replaced whole and only once its new
version has fully committed. A failing step raises before the steps after it run. Jobs return
counts as plain dictionaries and their main table as a DataFrame that reads stored files.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.names import key_text
from tillroll.operators import deliveries as dv, ingest, masterdata as md, quality as qc, reports as rp, revenue as rv
from tillroll.operators.ids import with_new_ids
from tillroll.sources.facts import FactTable, State
from tillroll.sources.tables import BatchTables, TableStore


@dataclass
class JobResult:
    """A job's main output and its reported counts."""

    table: DataFrame
    counts: dict[str, int] = field(default_factory=dict)


def load_sales_feed(
    store: TableStore, facts: FactTable, feed_rows: DataFrame, feed_files: DataFrame, run_time: datetime
) -> JobResult:
    """Replace the fact table with the accepted lines of the delivered files.

    The typed lines are stored once while the job runs. The per-file report
    (``feed_file_report``), the quarantine (``feed_quarantine``) and the sales are all cut from them.
    The fact table changes last, each row with a unique ``id`` and stamped with ``run_time``.
    """
    with store.scratch() as keep:
        assessed = ingest.assess_feed(feed_rows, feed_files, keep)
        report = store.write(ingest.file_load_report(assessed, feed_files), "feed_file_report")
        store.write(ingest.quarantined_lines(assessed), "feed_quarantine")
        state = facts.state()
        rows = ingest.with_audit_columns(ingest.loaded_rows(assessed), run_time)
        state = facts.replace_all(with_new_ids(rows, state.next_id), state)
    facts.remove_unused()
    totals = report.agg(
        F.coalesce(F.sum("lines_read"), F.lit(0)).alias("lines_read"),
        F.coalesce(F.sum("lines_loaded"), F.lit(0)).alias("lines_loaded"),
        F.coalesce(F.sum("lines_rejected"), F.lit(0)).alias("lines_rejected"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("files_failed"),
    ).collect()[0]
    return JobResult(facts.read(state), {k: int(totals[k]) for k in totals.asDict()})


def load_verified_deliveries(
    store: TableStore,
    facts: FactTable,
    feed_rows: DataFrame,
    feed_files: DataFrame,
    manifests: DataFrame,
    run_time: datetime,
) -> JobResult:
    """Replace the fact table with the files that hold what their stores announced.

    Files without an announcement load too; those that are truncated, have surplus lines or were
    altered don't. The report (``delivery_report``) has every announced or arrived file with its
    outcome and what it loaded. The fact table changes only once all its rows are written.
    """
    with store.scratch() as keep:
        assessed = ingest.assess_feed(feed_rows, feed_files, keep)
        outcomes = keep(dv.delivery_outcomes(assessed, feed_files, manifests))
        trusted = outcomes.where(F.col("outcome").isin(dv.TRUSTED)).select(F.col("file_name").alias("source_file"))
        rows = ingest.with_audit_columns(ingest.loaded_rows(assessed).join(F.broadcast(trusted), "source_file", "left_semi"), run_time)
        state = facts.state()
        state = facts.replace_all(with_new_ids(rows, state.next_id), state)
        report = store.write(dv.with_loaded_totals(outcomes, facts.read(state)), "delivery_report")
    facts.remove_unused()
    counts = {r["outcome"]: int(r["count"]) for r in report.groupBy("outcome").count().collect()}
    return JobResult(report, counts)


def build_master_data(store: TableStore, tx: DataFrame) -> JobResult:
    """Rebuild both masters and the quality summary, with guards before and after.

    Fails (publishing nothing) on an empty fact table, and fails after writing when either
    master came out empty. Returns both masters stacked with an ``entity`` column.

    The sales are read once, to count them by name; the three tables are cut from these counts.
    """
    with store.scratch() as keep:
        by_name = keep(md.name_counts(tx))
        qc.require_rows(by_name, "transactions")
        customers, products, quality = store.write_all({
            "master_customers": md.master_customers(tx, by_name),
            "master_products": md.master_products(tx, by_name),
            "data_quality_summary": md.data_quality_summary(tx, by_name),
        })
    counts = qc.check_masters(customers, products, quality).collect()[0].asDict()
    stacked = customers.select(
        F.lit("customers").alias("entity"), "original_name", "standardized_name",
        F.col("customer_key").alias("entity_key"), "record_count",
    ).unionByName(
        products.select(
            F.lit("products").alias("entity"), "original_name", "standardized_name",
            F.col("product_key").alias("entity_key"), "record_count",
        )
    )
    return JobResult(stacked, {k: int(v) for k, v in counts.items()})


def build_revenue_reports(store: TableStore, tx: DataFrame) -> JobResult:
    """Publish revenue per product, per month of year and per customer.

    All three come from one grouping-sets aggregation, stored once as
    ``revenue_reports``; the three published tables are cut from that small table.
    """
    enriched = rv.with_revenue(rv.enrich_transactions(tx))
    stacked = store.write(rv.revenue_reports(enriched), "revenue_reports")
    product = stacked.where(F.col("report") == "product").select(F.col("label").alias("product_name"), "total_revenue")
    month = stacked.where(F.col("report") == "month").select("month", F.col("total_revenue").alias("monthly_revenue"))
    customer = stacked.where(F.col("report") == "customer").select(
        F.col("label").alias("customer_name"), "total_revenue"
    )
    store.write_all({"revenue_per_product": product, "monthly_revenue": month, "customer_revenue": customer})
    tables = {"product": "revenue_per_product", "month": "monthly_revenue", "customer": "customer_revenue"}
    per_report = stacked.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {tables[r["report"]]: int(r["n"]) for r in per_report}
    return JobResult(stacked, {name: counts.get(name, 0) for name in tables.values()})


def run_daily_sales_job(
    store: TableStore, facts: FactTable, feed_rows: DataFrame, feed_files: DataFrame, run_time: datetime
) -> JobResult:
    """Load the feed, rebuild master data, publish the revenue reports, in that order.

    Each step reads what the previous one committed; an exception stops the chain. A
    restart runs from the first step again and replaces every table, so nothing doubles.
    """
    load = load_sales_feed(store, facts, feed_rows, feed_files, run_time)
    masters = build_master_data(store, load.table)
    reports = build_revenue_reports(store, load.table)
    return JobResult(reports.table, {**load.counts, **masters.counts, **reports.counts})


_REPORTS = {
    "backfill_runs": "run_month string, files_loaded bigint, fact_rows bigint, best_product string, "
    "best_product_revenue decimal(31,2), months_tracked int, total_revenue decimal(31,2)",
    "file_reports": "file_name string, landed_at timestamp, status string, failure string, lines_read bigint, "
    "lines_replayed bigint, lines_loaded bigint, lines_rejected bigint",
}


def file_reports(facts: FactTable, state: State | None = None) -> DataFrame:
    """The outcome of every file that incremental loads have taken up to ``state``, by default the newest.

    ``batch_id`` is the state that the load led to.
    """
    return BatchTables(facts.spark, facts.folder.root, _REPORTS).read("file_reports", below=(state or facts.state()).number + 1)


def _lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.join(F.broadcast(files.select(F.col("file_name").alias("source_file"))), "source_file", "left_semi")


def incremental_feed_load(
    facts: FactTable,
    feed_rows: DataFrame,
    feed_files: DataFrame,
    since: datetime | None,
    run_time: datetime,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
    marked: DataFrame | None = None,
) -> JobResult:
    """Add newly landed files to the fact table, without rewriting its rows.

    A file that loads replaces every earlier row of its name; one that fails or has no
    accepted line changes nothing. Files are taken in (landed_at, file_name) order in
    commits of ``files_per_commit`` files (all at once by default). ``max_commits`` ends a call early.

    Each commit publishes the new sales together with the last file taken, so a file's rows and
    the news that it is done appear at once. A call goes on behind the last file that the table
    has taken, also after a stop at any point. A ``since`` other than that of the last call starts
    anew with the files landed after it. :func:`file_reports` has the outcome of every file.

    The typed lines are stored while the call runs. A job that has stored them itself gives them as
    ``marked``, the result of :func:`tillroll.operators.ingest.marked_lines` for ``feed_rows``.
    """
    reports = BatchTables(facts.spark, facts.folder.root, _REPORTS)
    state = facts.state()
    begin = None if since is None else since.isoformat()
    taken = state.progress.get("taken")
    if taken and begin not in (None, taken["since"]):
        taken = None
    files = feed_files.withColumn("_landed", F.unix_micros("landed_at"))
    if since is not None:
        files = files.where(F.col("landed_at") > F.lit(since).cast("timestamp"))
    place = F.struct("_landed", "file_name")
    applied = failed = 0
    with TableStore(facts.spark, facts.folder.root).scratch() as keep:
        while max_commits is None or applied < max_commits:
            pending = files
            if taken:
                last_taken = F.struct(F.lit(taken["landed"]).cast("bigint").alias("_landed"), F.lit(taken["file"]).alias("file_name"))
                pending = files.where(place > last_taken)
            if marked is None and not pending.isEmpty():
                marked = keep(ingest.marked_lines(_lines_of(pending, feed_rows)))
            if files_per_commit:
                pending = pending.orderBy("_landed", "file_name").limit(files_per_commit)
            last = pending.agg(F.max(place)).collect()[0][0]
            if last is None:
                break
            taken = {"since": begin, "landed": last[0], "file": last[1]}
            pending = pending.drop("_landed")
            assessed = ingest.judge_lines(_lines_of(pending, marked), pending, keep)
            number = state.number + 1
            reports.write(ingest.file_load_report(assessed, pending), "file_reports", number)
            rows = ingest.with_audit_columns(ingest.loaded_rows(assessed), run_time)
            state = facts.put_files(with_new_ids(rows, state.next_id), state, taken=taken)
            failed += reports.read("file_reports").where((F.col("batch_id") == number) & (F.col("status") == "failed")).count()
            applied += 1
    facts.remove_unused()
    return JobResult(facts.read(state), {"commits": applied, "files_failed": failed})


def publish_dashboard(store: TableStore) -> None:
    """Publish the dashboard's two tables, made of the published revenue tables."""
    store.write_all({
        "dashboard_top_products": rp.top_products(store.read("revenue_per_product")),
        "dashboard_monthly_series": rp.monthly_series(store.read("monthly_revenue")),
    })


def refresh_warehouse(
    store: TableStore,
    facts: FactTable,
    feed_rows: DataFrame,
    feed_files: DataFrame,
    since: datetime | None,
    run_time: datetime,
) -> JobResult:
    """Load new files, rebuild masters and revenue reports from the fact table, and compare the reports.

    Returns one row per report line before or after: its revenue on both sides (NULL where
    the line is missing or sums nothing) and the change. The dashboard's figures follow from
    the published revenue tables. A failing step stops the later ones. The table remembers the state
    that a refresh began with, so that one that goes on after a stop still compares with it.
    """
    state = facts.state()
    if "refresh" not in state.kept:
        state = facts.keep_state(state, refresh=state.number)
    before = facts.read(facts.state(state.kept["refresh"]))
    load = incremental_feed_load(facts, feed_rows, feed_files, since, run_time)
    masters = build_master_data(store, load.table)
    after = build_revenue_reports(store, load.table)
    publish_dashboard(store)
    old = rv.revenue_reports(rv.with_revenue(rv.enrich_transactions(before)))
    line = ["report", "label", "month"]
    nothing = F.lit(None).cast("decimal(31,2)")
    both = old.select(*line, F.col("total_revenue").alias("revenue_before"), nothing.alias("revenue_after")).unionByName(
        after.table.select(*line, nothing.alias("revenue_before"), F.col("total_revenue").alias("revenue_after"))
    )
    changes = both.groupBy(*line).agg(
        *[F.max(c).alias(c) for c in ("revenue_before", "revenue_after")]
    )
    gain = F.coalesce(F.col("revenue_after"), F.lit(0)) - F.coalesce(F.col("revenue_before"), F.lit(0))
    changes = store.write(changes.withColumn("revenue_change", gain.cast("decimal(31,2)")), "report_changes")
    facts.keep_state(facts.state(), refresh=None)
    return JobResult(changes, {**load.counts, **masters.counts, **after.counts})


def upsert_fact_by_key(facts: FactTable, new_rows: DataFrame, run_time: datetime) -> JobResult:
    """Merge new rows into the fact table by (transaction_id, source_file).

    merge_action: 'insert' (new key), 'keep' (key only stored), 'update' (a value
    differs, NULL equal to NULL) or 'same'. Stored ids stay; inserted rows get ids that were
    never used. Inserted and updated rows are stamped with ``run_time``.

    Only the source files of ``new_rows`` are joined and written; the rows of all others stay
    where they lie. The change appears at once.
    """
    key = ["transaction_id", "source_file"]
    values = ["customer_name", "product_name", "quantity", "price", "sale_date"]
    state = facts.state()
    touched = facts.read(state, pseudonyms=True).join(new_rows.select("source_file").distinct(), "source_file", "left_semi")
    new = new_rows.select(*key, *values).withColumn("_new", F.lit(True)).alias("n")
    j = touched.alias("o").join(new, key, "full_outer")
    in_new = F.col("_new").isNotNull()
    in_old = F.col("o.id").isNotNull()
    differs = None
    for v in values:
        d = ~F.col(f"o.{v}").eqNullSafe(F.col(f"n.{v}"))
        differs = d if differs is None else differs | d
    action = F.when(~in_old, "insert").when(~in_new, "keep").when(differs, "update").otherwise("same")
    ts = F.lit(run_time).cast("timestamp")
    merged = j.select(
        F.coalesce(F.col("o.id"), F.monotonically_increasing_id() + F.lit(state.next_id)).alias("id"), *key,
        *[F.when(in_new, F.col(f"n.{v}")).otherwise(F.col(f"o.{v}")).alias(v) for v in values],
        action.alias("merge_action"),
        F.when(action.isin("insert", "update"), ts).otherwise(F.col("o.created_at")).alias("created_at"),
        F.when(F.col("n.customer_name").isNull(), F.col("o.pseudonym")).alias("pseudonym"),
    )
    after = facts.put_files(merged, state)
    written = [p for p in after.parts if p not in state.parts]
    others = facts.read(replace(after, parts=[p for p in after.parts if p in state.parts])).withColumn("merge_action", F.lit("keep"))
    if not written:
        return JobResult(others, {})
    return JobResult(others.unionByName(facts.spark.read.schema(merged.drop("pseudonym").schema).parquet(*written)), {})


def withdraw_deliveries(
    store: TableStore, facts: FactTable, outcomes: DataFrame, before: State
) -> JobResult:
    """Take loaded files that proved truncated, surplus or altered back out of the fact table.

    ``outcomes`` is the result of :func:`tillroll.operators.deliveries.delivery_outcomes`. The rows that the
    files had replaced count again as they were in the state ``before`` the load, with their ids and load
    times. No sale is written for it. The withdrawn files are listed with their outcome in
    ``withdrawn_deliveries``, and masters and revenue tables are rebuilt. Withdrawing the same files
    again changes nothing.

    Returns the corrected fact table; ``restored`` marks the rows that came back.
    """
    loaded = file_reports(facts).where("status = 'loaded' and lines_loaded > 0").select("file_name").distinct()
    bad = outcomes.where(~F.col("outcome").isin("not_arrived", "failed", *dv.TRUSTED)).join(loaded, "file_name", "left_semi")
    bad = store.write(bad.select(F.col("file_name").alias("source_file"), "outcome"), "withdrawn_deliveries")
    state = facts.take_back(bad, facts.state(), before)
    fact = facts.read(state)
    masters = build_master_data(store, fact)
    reports = build_revenue_reports(store, fact)
    names = bad.select("source_file", F.lit(True).alias("restored"))
    marked = fact.join(F.broadcast(names), "source_file", "left").withColumn("restored", F.coalesce("restored", F.lit(False)))
    return JobResult(marked, {"files_withdrawn": bad.count(), **masters.counts, **reports.counts})


def recover_quarantined_lines(
    store: TableStore, facts: FactTable, feed_files: DataFrame, run_time: datetime
) -> JobResult:
    """Bring sales back from the quarantine that :func:`load_sales_feed` has left.

    Each line of ``feed_quarantine`` is read with common formatting faults repaired
    (:func:`tillroll.operators.ingest.repaired_lines`) and judged by itself. It is added to the fact table
    if neither a stored sale nor another such line of its file has its transaction id, and leaves the
    quarantine. ``recovered_lines`` has the lines of this call.

    The fact table remembers which quarantine it has taken lines from. A call after a stop between the
    two changes only cleans the quarantine, and one with nothing left to repair adds nothing.
    """
    key = ["transaction_id", "source_file"]
    quarantine, path = store.read("feed_quarantine"), store.table_path("feed_quarantine")
    state = facts.state()
    taken = state.progress.get("recovered", {})
    if taken.get("quarantine") == path:
        recovered = facts.spark.read.parquet(taken["lines"])
    else:
        with store.scratch() as keep:
            lines = keep(ingest.repaired_lines(quarantine, feed_files))
            repeated = lines.groupBy(*key).count().where("count > 1")
            held = repeated.select(*key).unionByName(facts.read(state).select(*key))
            recovered = store.write(lines.join(held, key, "left_anti").select(*lines.columns), "recovered_lines")
        rows = ingest.with_audit_columns(recovered.select(*ingest.FACT_COLUMNS), run_time)
        taken = {"quarantine": path, "lines": store.table_path("recovered_lines")}
        facts.add_rows(with_new_ids(rows, state.next_id), state, recovered=taken)
    left = store.write(quarantine.join(recovered, ["source_file", "line_no"], "left_anti"), "feed_quarantine")
    return JobResult(recovered, {"lines_recovered": recovered.count(), "lines_left": left.count()})


def anonymize_inactive_customers(store: TableStore, facts: FactTable, days: int) -> JobResult:
    """Remove the names of customers whose last sale is over ``days`` days older than the newest sale.

    Spellings that share an entity key are one customer. All its sales, undated ones too, lose the name
    and get a pseudonym, so they can still be counted per customer. Pseudonyms are hashes with a random
    key that is not stored; those of earlier calls stay. Customers without any dated sale keep their name.

    The fact table changes at once. Then the customer master, the quality summary and the revenue reports
    are rebuilt, and replaced versions with the names are removed without the usual delay. Versions that
    other processes wrote or readers hold, and a table that the fact table started with, are only counted
    (``versions_left``): ``remove_unused(at_once=True)`` lists the former.
    """
    state = facts.state()
    sales = facts.read(state, pseudonyms=True)
    newest = sales.agg(F.max("sale_date")).first()[0]
    customers = sales.where("customer_name IS NOT NULL").groupBy(key_text(F.col("customer_name")).alias("_customer"))
    idle = F.date_diff(F.lit(newest).cast("date"), F.max("sale_date"))
    with store.scratch() as keep:
        inactive = keep(customers.agg(idle.alias("_idle")).where(F.col("_idle") > days).select("_customer"))
        count = inactive.count()
        if count:
            pseudonym = F.sha2(F.concat(F.lit(secrets.token_hex(32)), "_customer"), 256)
            names = inactive.select("_customer", pseudonym.alias("_pseudonym"))
            marked = sales.withColumn("_customer", key_text(F.col("customer_name"))).join(names, "_customer", "left")
            cleaned = marked.withColumns({
                "customer_name": F.when(F.col("_pseudonym").isNull(), F.col("customer_name")),
                "pseudonym": F.coalesce("_pseudonym", "pseudonym"),
            })
            state = facts.replace_all(cleaned.select(*sales.columns), state)
    fact = facts.read(state, pseudonyms=True)
    store.write(md.master_customers(fact), "master_customers")
    store.write(md.data_quality_summary(fact), "data_quality_summary")
    build_revenue_reports(store, fact)
    left = facts.remove_unused(at_once=True)
    for name in ("master_customers", "revenue_reports", "customer_revenue"):
        left += store.remove_unused(name, at_once=True)
    return JobResult(fact, {"customers_anonymized": count, "versions_left": len(left)})


def landing_month(landed_at: Column) -> Column:
    """The UTC calendar month of a landing time as ``yyyy-MM``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def backfill_warehouse(
    store: TableStore, facts: FactTable, feed_rows: DataFrame, feed_files: DataFrame, run_time: datetime
) -> JobResult:
    """Catch up month by month: load each month's files, rebuild what depends on them, keep the figures.

    There is one run for every calendar month in which files landed, in order. Each loads its files as
    :func:`incremental_feed_load` does, rebuilds masters, revenue tables and dashboard tables from the fact
    table, and stores the dashboard's figures as a row of its own. A failing run stops the later ones. A
    call after a stop skips the runs whose row is stored and goes on with the others.

    The feed is typed once for all months. While a month's tables are rebuilt, the next month's files load
    already; the fact table keeps the state that the rebuilding month reads, also over a stop.
    """
    runs = BatchTables(facts.spark, facts.folder.root, _REPORTS)
    files = feed_files.withColumn("_month", landing_month(F.col("landed_at")))
    done = {r[0] for r in runs.read("backfill_runs").select("run_month").collect()}
    months = [m for m in sorted(r[0] for r in files.select("_month").distinct().collect()) if m not in done]
    publish = inheritable_thread_target(facts.spark)(_publish_month)
    rebuilding = None
    with TableStore(facts.spark, facts.folder.root).scratch() as keep, ThreadPoolExecutor(1) as pool:
        if months:
            lines = keep(ingest.marked_lines(_lines_of(files.where(F.col("_month").isin(months)), feed_rows)))
        for month in months:
            landed = files.where(F.col("_month") == month).drop("_month")
            state = facts.state()
            if _kept_as(month) not in state.kept:
                incremental_feed_load(facts, feed_rows, landed, None, run_time, marked=lines)
                if rebuilding:
                    rebuilding.result()
                state = facts.state()
                state = facts.keep_state(state, **_unkept(state) | {_kept_as(month): state.number})
            rebuilding = pool.submit(publish, store, facts, facts.state(state.kept[_kept_as(month)]), month, landed)
        if rebuilding:
            rebuilding.result()
    if _unkept(facts.state()):
        facts.keep_state(facts.state(), **_unkept(facts.state()))
    return JobResult(runs.read("backfill_runs").drop("batch_id"))


def _kept_as(month: str) -> str:
    return f"backfill {month}"


def _unkept(state: State) -> dict[str, None]:
    return {name: None for name in state.kept if name.startswith(_kept_as(""))}


def _publish_month(store: TableStore, facts: FactTable, state: State, month: str, landed: DataFrame) -> None:
    """Rebuild all tables from the sales of ``state`` and store the month's figures."""
    fact = facts.read(state)
    qc.require_rows(fact, "transactions")
    with ThreadPoolExecutor(1) as pool:
        masters = pool.submit(inheritable_thread_target(facts.spark)(build_master_data), store, fact)
        build_revenue_reports(store, fact)
        publish_dashboard(store)
        masters.result()
    top = store.read("dashboard_top_products")
    reports = file_reports(facts, state).where("status = 'loaded' and lines_loaded > 0")
    number = F.count(F.lit(1))
    row = rp.kpi_summary(top, store.read("monthly_revenue")).select(
        F.lit(month).alias("run_month"),
        reports.join(landed, "file_name", "left_semi").agg(number).scalar().alias("files_loaded"),
        fact.agg(number).scalar().alias("fact_rows"),
        top.where("rank = 1").agg(F.max("product_name")).scalar().alias("best_product"),
        "best_product_revenue", "months_tracked", "total_revenue",
    )
    BatchTables(facts.spark, facts.folder.root, _REPORTS).write(row, "backfill_runs", int(month.replace("-", "")))
