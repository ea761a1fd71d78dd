"""Loading the sales feed continuously with Structured Streaming.

:func:`start_feed_stream` runs one streaming query over arriving feed lines, in any order
and cut into micro-batches anywhere, even inside a file. Each micro-batch adds to
:class:`FeedOutputs`:

* the lines not seen before, typed (a replayed line only adds to its file's row count);
* per file: lines, accepted lines, received rows and the file rules it broke;
* sums per file of revenue by product and of sales by customer spelling.

A file loads all or nothing, and may break a rule only in its last lines or be listed only
after they arrived. So files are judged when the outputs are read: everything is kept by
source file, and the views take the files that are listed and have broken no rule so far.

A batch's outputs are partitions of their own, replaced when it runs again after a crash,
and earlier state is read only from the batches below it. Together with the checkpointed
source offsets each line therefore counts exactly once.

:func:`start_line_dedup_stream` only drops replayed lines, with Spark's own state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import REVENUE_SUM
from tillroll.functions.names import entity_key, standardize_name
from tillroll.operators import ingest, reports
from tillroll.sources.csv import SALES_HEADER_LINE
from tillroll.sources.tables import BatchTables

FEED_LINE_SCHEMA = (
    "source_file string, line_no int, transaction_id string, customer_name string, product_name string, "
    "quantity string, price string, sale_date string, field_count int"
)

_SCHEMAS = {
    "lines": f"{FEED_LINE_SCHEMA}, copies bigint, t_transaction_id bigint, t_customer_name string, "
    "t_product_name string, t_quantity int, t_price decimal(10,2), t_sale_date date, reject_reason string, "
    "_too_long boolean",
    "files": "source_file string, rows bigint, lines bigint, accepted bigint, duplicate_id boolean, too_long boolean",
    "products": "source_file string, product_name string, total_revenue decimal(31,2)",
    "customers": "source_file string, original_name string, record_count bigint",
}


class FeedOutputs:
    """What a feed stream has stored under one root folder, judged against the listed files."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = BatchTables(spark, root, _SCHEMAS)

    def _file_totals(self) -> DataFrame:
        return self.tables.read("files").groupBy("source_file").agg(
            *[F.sum(c).alias(c) for c in ("rows", "lines", "accepted")],
            F.when(F.max("duplicate_id"), "duplicate_id").when(F.max("too_long"), "too_long").alias("_failure"),
        )

    def good_files(self, feed_files: DataFrame) -> DataFrame:
        """Listed files (source_file, landed_at) that have broken no file rule so far."""
        listed = feed_files.where(F.col("header_line") == SALES_HEADER_LINE).select(
            F.col("file_name").alias("source_file"), "landed_at"
        )
        failed = self._file_totals().where(F.col("_failure").isNotNull())
        return listed.join(failed, "source_file", "left_anti")

    def _of_good_files(self, name: str, feed_files: DataFrame) -> DataFrame:
        return self.tables.read(name).join(self.good_files(feed_files), "source_file", "left_semi")

    def loaded_rows(self, feed_files: DataFrame) -> DataFrame:
        """The fact rows: accepted lines of the files that load."""
        lines = self._of_good_files("lines", feed_files)
        return ingest.loaded_rows(lines.withColumn("loaded", F.col("reject_reason").isNull()))

    def quarantine(self, feed_files: DataFrame) -> DataFrame:
        """Lines kept out of the fact table, with the reason."""
        return ingest.quarantined_lines(ingest.judge_lines(ingest.mark_repeated_ids(self.tables.read("lines")), feed_files))

    def file_report(self, feed_files: DataFrame) -> DataFrame:
        """Every listed file's outcome after what has streamed in so far."""
        good = self.good_files(feed_files).select("source_file", F.lit(True).alias("_good"))
        counts = self._file_totals().join(good, "source_file", "left").select(
            "source_file",
            F.col("lines").alias("lines_read"),
            F.when(F.col("_good"), F.col("accepted")).alias("lines_loaded"),
            "_failure",
            F.col("rows").alias("_rows"),
        )
        return ingest.file_report_from_counts(feed_files, counts)

    def top_products(self, feed_files: DataFrame, k: int = 5) -> DataFrame:
        """The k products of most revenue, ranked."""
        revenue = self._of_good_files("products", feed_files).groupBy("product_name").agg(
            F.sum("total_revenue").cast(REVENUE_SUM).alias("total_revenue")
        )
        return reports.top_products(revenue, k)

    def customer_master(self, feed_files: DataFrame) -> DataFrame:
        """One row per customer spelling with its standardized name, key and sales."""
        counts = self._of_good_files("customers", feed_files).groupBy("original_name").agg(
            F.sum("record_count").alias("record_count")
        )
        name = F.col("original_name")
        return counts.select(
            name, standardize_name(name).alias("standardized_name"), entity_key(name).alias("customer_key"), "record_count"
        )


class FeedBatchWriter:
    """The ``foreachBatch`` function of the feed stream."""

    def __init__(self, outputs: FeedOutputs):
        self.tables = outputs.tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batches = self._earlier_batches(batch, batch_id)
        earlier = self.tables.read("lines", below=batch_id).where(F.col("batch_id").isin(batches))
        is_same = F.col("n.source_file").eqNullSafe(F.col("e.source_file")) & F.col("n.line_no").eqNullSafe(
            F.col("e.line_no")
        )
        new = ingest.typed_lines(batch).alias("n").join(earlier.select("source_file", "line_no").alias("e"), is_same, "left_anti")
        self.tables.write(new, "lines", batch_id)
        self._write_sums(batch if batches else None, earlier, batch_id)

    def _earlier_batches(self, batch: DataFrame, batch_id: int) -> list[int]:
        """The batches before this one that hold lines of its files."""
        files = self.tables.read("files", below=batch_id)
        if files.isEmpty():
            return []
        holding = files.join(batch.select("source_file").distinct(), "source_file", "left_semi")
        return [r[0] for r in holding.select("batch_id").distinct().collect()]

    def _write_sums(self, batch: DataFrame | None, earlier: DataFrame, batch_id: int) -> None:
        """Store the sums of the new lines. ``batch`` is only needed if some of its rows may repeat ``earlier`` lines."""
        new = self.tables.read("lines").where(F.col("batch_id") == batch_id)
        accepted = F.col("reject_reason").isNull()
        sales = new.where(accepted)
        product = standardize_name(F.col("t_product_name")).alias("product_name")
        revenue = F.sum(F.when(accepted, F.col("t_price") * F.col("t_quantity"))).cast(REVENUE_SUM)
        # Files and products are summed in one pass over the lines.
        per_product = new.groupBy("source_file", product).agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(accepted).alias("accepted"),
            F.max("_too_long").alias("too_long"),
            revenue.alias("total_revenue"),
        ).persist()
        try:
            received = per_product if batch is None else batch.withColumn("copies", F.lit(1))
            self._write_files(received, per_product, sales.unionByName(earlier.where(accepted)), batch_id)
            sold = per_product.where("accepted > 0").select("source_file", "product_name", "total_revenue")
            self.tables.write(sold, "products", batch_id)
        finally:
            per_product.unpersist()
        named = sales.where(F.col("t_customer_name").isNotNull())
        spellings = named.groupBy("source_file", F.col("t_customer_name").alias("original_name"))
        self.tables.write(spellings.agg(F.count(F.lit(1)).alias("record_count")), "customers", batch_id)

    def _write_files(self, received: DataFrame, per_product: DataFrame, sales: DataFrame, batch_id: int) -> None:
        repeated = (
            sales.groupBy("source_file", "t_transaction_id")
            .count()
            .where("count > 1")
            .select("source_file", F.lit(True).alias("duplicate_id"))
            .distinct()
        )
        rows = received.groupBy("source_file").agg(F.sum("copies").alias("rows"))
        read = per_product.groupBy("source_file").agg(
            F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted"), F.max("too_long").alias("too_long")
        )
        files = rows.join(read, "source_file", "left").join(repeated, "source_file", "left")
        files = files.fillna(0, ["lines", "accepted"]).fillna(False, ["duplicate_id", "too_long"])
        self.tables.write(files, "files", batch_id)


def start_batches(
    lines: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Hand the streaming ``lines`` to ``take`` in batches, all that are there or in intervals of ``processing_time``."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_feed_stream(
    lines: DataFrame, output_root: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start loading the streaming feed ``lines`` into :class:`FeedOutputs` under ``output_root``.

    ``checkpoint`` is the query's checkpoint folder on shared storage; starting again with the
    same folders resumes after the last committed batch. The stream ends with the lines that
    are there, or goes on in intervals of ``processing_time``.
    """
    return start_batches(lines, FeedBatchWriter(FeedOutputs(lines.sparkSession, output_root)), checkpoint, processing_time)


def start_line_dedup_stream(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Drop replayed feed lines, keeping the first copy of each (source_file, line_no).

    The seen keys live in Spark's checkpointed state store, so a restart neither loses
    nor repeats a line; the file sink records committed files in its own log, so readers
    of ``output`` only ever see whole batches.
    """
    deduped = lines.dropDuplicates(["source_file", "line_no"])
    stream = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return stream.trigger(availableNow=True).start(output)
