"""Typing and judging delivered sales lines.

Delivered files arrive as lines of text fields (``sale_feed_rows``: source_file, line_no,
the six raw fields and field_count) plus one row per file (``feed_files``: file_name,
landed_at, header_line, producer). A replayed line repeats the same (source_file,
line_no) with the same content and counts once.

Each distinct line is typed (:func:`coerce_feed_rows`); a line that cannot be typed is
rejected with the first failing field. Files load all or nothing: a file fails when its
header is not the standard one, when two accepted lines share a transaction id, or when
an accepted line carries a name over 255 characters. :func:`assess_feed` gives every
distinct line its outcome; the loaded rows, the quarantine and the per-file report are
projections of it, so one materialised assessment serves all three.

File-level facts (header, repeated ids, long names) have a row per file and are always broadcast to
the lines, so the lines stay where they are and a large file never becomes one task. Copies of a line and
lines with the same id meet in one shuffle, the only one that moves the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    is_blank_field,
    parse_bigint,
    parse_grouped_money,
    parse_iso_date,
    parse_money,
    parse_truncated_int,
    parse_written_date,
)
from tillroll.sources.csv import SALES_HEADER_LINE

RAW_FIELDS = ["transaction_id", "customer_name", "product_name", "quantity", "price", "sale_date"]
LINE_COLUMNS = ["source_file", "line_no", *RAW_FIELDS, "field_count"]
FACT_COLUMNS = ["transaction_id", "source_file", "customer_name", "product_name", "quantity", "price", "sale_date"]
NAME_LIMIT = 255


def distinct_lines(feed_rows: DataFrame, with_copies: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """One row per (source_file, line_no); with ``with_copies`` also ``copies``, its row count.

    ``also`` names further columns to keep, which depend on the line alone.

    Replayed copies of a line are identical in every field, so grouping on all fields
    keeps one row per line. It runs as a hash aggregation with partial aggregation before
    the shuffle, cheaper than the sort-based ``dropDuplicates``, and counts the copies in
    the same pass.
    """
    if with_copies:
        return feed_rows.groupBy(*LINE_COLUMNS, *also).agg(F.count(F.lit(1)).alias("copies"))
    return feed_rows.select(*LINE_COLUMNS, *also).distinct()


def type_fields(
    lines: DataFrame,
    to_price: Callable[[Column], Column] = parse_money,
    to_day: Callable[[Column], Column] = parse_iso_date,
) -> DataFrame:
    """Add typed fields ``t_*`` and ``reject_reason`` to lines holding the raw text fields.

    reject_reason is the first of 'malformed' (not six fields), 'transaction_id',
    'quantity', 'price', 'sale_date', else NULL. An empty price or date is NULL without
    rejecting; an empty or missing id or quantity rejects. Prices and dates are read by
    ``to_price`` and ``to_day``.
    """

    def name(raw: str):
        return F.when(F.col(raw) != "", F.col(raw))

    typed = lines.select(
        "*",
        parse_bigint(F.col("transaction_id")).alias("t_transaction_id"),
        name("customer_name").alias("t_customer_name"),
        name("product_name").alias("t_product_name"),
        parse_truncated_int(F.col("quantity")).alias("t_quantity"),
        to_price(F.col("price")).alias("t_price"),
        to_day(F.col("sale_date")).alias("t_sale_date"),
    )

    def bad_optional(raw: str) -> F.Column:
        return F.col(raw).isNotNull() & ~is_blank_field(F.col(raw)) & F.col(f"t_{raw}").isNull()

    # The reason refers to the typed columns, so that Spark parses each field once.
    reason = (
        F.when(F.col("field_count") != 6, "malformed")
        .when(F.col("t_transaction_id").isNull(), "transaction_id")
        .when(F.col("t_quantity").isNull(), "quantity")
        .when(bad_optional("price"), "price")
        .when(bad_optional("sale_date"), "sale_date")
    )
    return typed.withColumn("reject_reason", reason)


def coerce_feed_rows(feed_rows: DataFrame) -> DataFrame:
    """Each distinct feed line with typed fields and the first field that cannot be typed."""
    typed = type_fields(distinct_lines(feed_rows))
    return typed.select(
        "source_file",
        "line_no",
        *[F.col(f"t_{c}").alias(c) for c in RAW_FIELDS[:3]],
        F.col("t_quantity").alias("quantity"),
        F.col("t_price").alias("price"),
        F.col("t_sale_date").alias("sale_date"),
        "reject_reason",
    ).select("source_file", "line_no", "transaction_id", "customer_name", "product_name",
             "quantity", "price", "sale_date", "reject_reason")


def split_rejects(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) lines of :func:`coerce_feed_rows` output, by reject_reason."""
    accepted = typed.where(F.col("reject_reason").isNull())
    rejected = typed.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def with_audit_columns(fact: DataFrame, run_time, default_source: str = "sales_data.csv") -> DataFrame:
    """Default a missing ``source_file`` and stamp ``created_at`` with the run time."""
    return fact.withColumns(
        {
            "source_file": F.coalesce(F.col("source_file"), F.lit(default_source)),
            "created_at": F.lit(run_time).cast("timestamp"),
        }
    )


def duplicate_transaction_keys(feed_rows: DataFrame) -> DataFrame:
    """(transaction_id, source_file) keys held by two or more distinct accepted lines."""
    accepted = coerce_feed_rows(feed_rows).where(F.col("reject_reason").isNull())
    return (
        accepted.groupBy("transaction_id", "source_file")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("line_count") >= 2)
    )


def typed_lines(feed_rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Distinct feed lines with typed fields, reject_reason and the ``_too_long`` flag."""
    lines = type_fields(distinct_lines(feed_rows, True, also))
    accepted = F.col("reject_reason").isNull()
    too_long = accepted & (
        (F.length("t_customer_name") > NAME_LIMIT) | (F.length("t_product_name") > NAME_LIMIT)
    )
    return lines.withColumn("_too_long", F.coalesce(too_long, F.lit(False)))


def _id_place(lines: DataFrame) -> DataFrame:
    """Add ``_place``, equal for lines of a file with the same transaction id; lines without one are spread."""
    return lines.withColumn("_place", F.coalesce(parse_bigint(F.col("transaction_id")), F.col("line_no").cast("bigint")))


def mark_repeated_ids(lines: DataFrame) -> DataFrame:
    """Add ``_dup`` to typed lines: whether another accepted line of the file has the same transaction id."""
    lines = lines if "_place" in lines.columns else _id_place(lines)
    accepted = F.col("reject_reason").isNull()
    with_id = F.count_if(accepted).over(Window.partitionBy("source_file", "_place"))
    return lines.withColumn("_dup", accepted & (with_id > 1)).drop("_place")


def marked_lines(feed_rows: DataFrame) -> DataFrame:
    """:func:`typed_lines` with :func:`mark_repeated_ids`, in one shuffle.

    Copies of a line also have the same id, so they meet where lines with that id do.
    """
    rows = _id_place(feed_rows).repartition("source_file", "_place")
    return mark_repeated_ids(typed_lines(rows, ["_place"]))


def assess_feed(
    feed_rows: DataFrame,
    feed_files: DataFrame,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every distinct feed line with its typed fields and load outcome.

    Columns: the raw line (source_file, line_no, six raw fields, field_count), typed
    fields ``t_*``, reject_reason, ``reason`` (NULL when the line loads, else the first of
    unknown_file, bad_header, the line's reject_reason, too_long, duplicate_id,
    file_failed), ``loaded``, and the file's ``landed_at``, ``producer``, ``file_failure``.

    ``keep`` may store the lines and what makes files fail and read them back, for example
    with :meth:`tillroll.sources.tables.TableStore.scratch`. Then every use of the result only joins
    the lines with small tables.
    """
    lines = marked_lines(feed_rows)
    return judge_lines(keep(lines) if keep else lines, feed_files, keep)


def judge_lines(
    lines: DataFrame, feed_files: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The outcome of every line of :func:`marked_lines`, with the columns of :func:`assess_feed`.

    The lines are joined with two tables of a row per file at most: the files with repeated ids or
    long names, and ``feed_files``. Both are broadcast, as a shuffle would move all lines.
    """
    faults = (
        lines.where(F.col("_dup") | F.col("_too_long"))
        .groupBy("source_file")
        .agg(F.max(F.col("_dup").cast("int")).alias("_file_dup"), F.max(F.col("_too_long").cast("int")).alias("_file_long"))
    )
    faults = keep(faults) if keep else faults
    files = feed_files.select(
        F.col("file_name").alias("source_file"),
        (F.col("header_line") == F.lit(SALES_HEADER_LINE)).alias("_header_ok"),
        "landed_at",
        "producer",
    )
    judged = lines.join(F.broadcast(faults), "source_file", "left").join(F.broadcast(files), "source_file", "left")
    known = F.col("_header_ok").isNotNull()
    file_failure = (
        F.when(~F.col("_header_ok"), "bad_header")
        .when(F.col("_file_dup") == 1, "duplicate_id")
        .when(F.col("_file_long") == 1, "too_long")
    )
    reason = (
        F.when(~known, "unknown_file")
        .when(~F.col("_header_ok"), "bad_header")
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("_too_long"), "too_long")
        .when(F.col("_dup"), "duplicate_id")
        .when(file_failure.isNotNull(), "file_failed")
    )
    return judged.select(
        "source_file", "line_no", *RAW_FIELDS, "field_count",
        *[f"t_{c}" for c in RAW_FIELDS],
        "reject_reason",
        reason.alias("reason"),
        reason.isNull().alias("loaded"),
        "landed_at", "producer",
        file_failure.alias("file_failure"),
        "copies",
    )


def loaded_rows(assessed: DataFrame) -> DataFrame:
    """The fact rows of an assessment: accepted lines of files that do not fail."""
    return assessed.where(F.col("loaded")).select(
        F.col("t_transaction_id").alias("transaction_id"),
        "source_file",
        *[F.col(f"t_{c}").alias(c) for c in RAW_FIELDS[1:]],
    ).select(*FACT_COLUMNS)


def quarantined_lines(assessed: DataFrame) -> DataFrame:
    """Lines kept out of the fact table, with the reason and the raw fields unchanged."""
    return assessed.where(~F.col("loaded")).select(
        "source_file", "line_no", "reason", *RAW_FIELDS, "field_count"
    )


def repaired_lines(quarantine: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Lines of a quarantine that can be typed once common formatting faults are allowed.

    Allowed are headers in other case or with ``;`` between names, prices with grouped thousands,
    and dates as :func:`~tillroll.functions.parsing.parse_written_date` reads them. Each line is judged by
    itself: what else was wrong with its file doesn't matter. Several of the lines may share an id.
    """
    header = F.lower(F.translate("header_line", ";", ","))
    known = feed_files.where(header == SALES_HEADER_LINE.lower()).select(F.col("file_name").alias("source_file"))
    lines = type_fields(quarantine.join(F.broadcast(known), "source_file", "left_semi"), parse_grouped_money, parse_written_date)
    short = [F.coalesce(F.length(f"t_{c}"), F.lit(0)) <= NAME_LIMIT for c in ("customer_name", "product_name")]
    return lines.where(F.col("reject_reason").isNull() & short[0] & short[1]).select(
        "source_file", "line_no", "reason", *[F.col(f"t_{c}").alias(c) for c in RAW_FIELDS]
    )


def file_load_report(assessed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per delivered file: lines read, replayed, loaded, rejected, status, failure."""
    # Counting by the file's failure too lets Spark hash the lines instead of sorting them.
    counted = assessed.groupBy("source_file", "file_failure").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if("loaded").alias("lines_loaded"), F.sum("copies").alias("_rows")
    )
    per_file = counted.groupBy("source_file").agg(
        *[F.sum(c).alias(c) for c in ("lines_read", "lines_loaded", "_rows")], F.max("file_failure").alias("_failure")
    )
    return file_report_from_counts(feed_files, per_file)


def file_report_from_counts(feed_files: DataFrame, counts: DataFrame) -> DataFrame:
    """Shape per-file counts (source_file, lines_read, lines_loaded, _failure, _rows) as the report.

    Files without lines are 'empty'; files whose rules fail are 'failed' with the first
    failing rule; the others 'loaded'.
    """
    j = feed_files.join(counts.withColumnRenamed("source_file", "file_name"), "file_name", "left")
    read = F.coalesce(F.col("lines_read"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("lines_loaded"), F.lit(0)).cast("bigint")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    header_bad = F.col("header_line") != F.lit(SALES_HEADER_LINE)
    failure = F.when(read == 0, F.lit(None)).when(header_bad, "bad_header").otherwise(F.col("_failure"))
    status = F.when(read == 0, "empty").when(failure.isNotNull(), "failed").otherwise("loaded")
    return j.select(
        "file_name", "landed_at",
        status.alias("status"), failure.cast("string").alias("failure"),
        read.alias("lines_read"), (rows - read).alias("lines_replayed"),
        loaded.alias("lines_loaded"), (read - loaded).alias("lines_rejected"),
    )


def late_arrival_report(assessed: DataFrame) -> DataFrame:
    """Loaded lines by delay between sale day and the file's landing day (UTC)."""
    rows = assessed.where(F.col("loaded"))
    # The UTC calendar day of the landing instant, whatever the session time zone.
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    delay = F.datediff(landed_day, F.col("t_sale_date"))
    bucket = (
        F.when(F.col("t_sale_date").isNull(), "no_date")
        .when(delay < 0, "future")
        .when(delay <= 3, "0-3")
        .when(delay <= 30, "4-30")
        .when(delay <= 365, "31-365")
        .otherwise("over_365")
    )
    revenue = F.col("t_price") * F.col("t_quantity")
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(revenue).cast("decimal(31,2)").alias("revenue"),
        F.max(delay).cast("int").alias("max_delay"),
    )


def store_monthly_sales(assessed: DataFrame) -> DataFrame:
    """Loaded lines, units and revenue per store (producer) and calendar month of sale.

    Shows each store's contribution over time and makes gaps in a store's deliveries
    visible; undated lines fall in a NULL month.
    """
    revenue = F.col("t_price") * F.col("t_quantity")
    return (
        assessed.where(F.col("loaded"))
        .groupBy(
            "producer",
            F.year("t_sale_date").alias("year"),
            F.month("t_sale_date").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("t_quantity").cast("bigint").alias("units"),
            F.sum(revenue).cast("decimal(31,2)").alias("revenue"),
        )
    )


def rejected_lines_by_reason(assessed: DataFrame) -> DataFrame:
    """Quarantined lines per (producer, reason), with the number of files they come from."""
    return (
        assessed.where(~F.col("loaded"))
        .groupBy("producer", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("source_file").alias("file_count"))
    )


def feed_freshness(assessed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per producer: files, first and last landing, largest gap in hours, last loaded sale day.

    The gap uses ``lag`` within each producer's files; a producer sends one file per
    delivery, so its partition holds files, not lines.
    """
    w = Window.partitionBy("producer").orderBy("landed_at", "file_name")
    gaps = feed_files.select(
        "producer", "landed_at",
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.lag("landed_at").over(w))).alias("_gap"),
    )
    per_producer = gaps.groupBy("producer").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        (F.max("_gap") / F.lit(3_600_000_000.0)).alias("max_gap_hours"),
    )
    last_sale = (
        assessed.where(F.col("loaded") & F.col("producer").isNotNull())
        .groupBy("producer")
        .agg(F.max("t_sale_date").alias("last_sale_date"))
    )
    return per_producer.join(last_sale, "producer", "left")
