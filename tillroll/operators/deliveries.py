"""Comparing deliveries with what stores announced and with what is already stored.

Both comparisons are aggregations and joins on the source file or on whole rows. They don't
depend on the order of lines, so a file is never gathered in one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import REVENUE_SUM
from tillroll.operators import ingest

COMPARED = ["transaction_id", "customer_name", "product_name", "quantity", "price", "sale_date"]
TRUSTED = ["verified", "no_manifest"]


def line_checksum() -> Column:
    """Unsigned CRC-32 of a line's six raw text fields joined by ``|``, NULL as empty."""
    fields = [F.coalesce(F.col(c), F.lit("")) for c in ingest.RAW_FIELDS]
    return F.crc32(F.concat_ws("|", *fields).cast("binary"))


def delivery_outcomes(assessed: DataFrame, feed_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """What became of every announced or arrived file: file_name, outcome, lines_announced, lines_received.

    ``assessed`` is the result of :func:`tillroll.operators.ingest.assess_feed`. The outcome is the
    first that holds of

    * ``not_arrived``: announced, but not among ``feed_files``;
    * ``no_manifest``: arrived, but not announced;
    * ``truncated`` or ``surplus``: fewer or more lines than announced;
    * ``altered``: another sum of line checksums than announced (a NULL sum isn't compared);
    * ``failed``: the file breaks a rule of the loader;
    * ``verified``.

    A line's checksum is that of :func:`line_checksum`. The sum does not depend on the order of lines.
    """
    counted = assessed.groupBy("source_file", "file_failure").agg(F.count(F.lit(1)).alias("_lines"), F.sum(line_checksum()).alias("_sum"))
    received = counted.groupBy("source_file").agg(
        F.sum("_lines").alias("_lines"), F.sum("_sum").alias("_sum"), F.max("file_failure").alias("_failure")
    )
    files = feed_files.select("file_name", F.lit(True).alias("_arrived"))
    announced = manifests.select("file_name", "line_count", "content_sum", F.lit(True).alias("_announced"))
    every = files.join(announced, "file_name", "full_outer").join(
        received.withColumnRenamed("source_file", "file_name"), "file_name", "left"
    )
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    outcome = (
        F.when(F.col("_arrived").isNull(), "not_arrived")
        .when(F.col("_announced").isNull(), "no_manifest")
        .when(lines < F.col("line_count"), "truncated")
        .when(lines > F.col("line_count"), "surplus")
        .when(F.coalesce(F.col("_sum"), F.lit(0)) != F.col("content_sum"), "altered")
        .when(F.col("_failure").isNotNull(), "failed")
        .otherwise("verified")
    )
    return every.select(
        "file_name", outcome.alias("outcome"), F.col("line_count").cast("int").alias("lines_announced"), lines.alias("lines_received")
    )


def with_loaded_totals(outcomes: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add to each file's outcome the rows that it loaded and their revenue (NULL where nothing is summed)."""
    totals = loaded.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines_loaded"), F.sum(F.col("price") * F.col("quantity")).cast(REVENUE_SUM).alias("revenue_loaded")
    )
    joined = outcomes.join(totals, "file_name", "left")
    return joined.withColumn("lines_loaded", F.coalesce("lines_loaded", F.lit(0)).cast("bigint"))


def content_changes(stored: DataFrame, deliveries: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Which stored files came again with other content.

    ``deliveries`` are feed lines; equal rows count once, and lines that cannot be typed are left
    out. One row per source file of ``stored`` that is among the deliveries or ``feed_files``:
    stored_rows, delivered_rows, unchanged_rows and content_changed.

    Rows are equal if all typed values are; names are compared exactly, a NULL name equals an empty
    one. Each stored row pairs with one delivered row at most: of a row that is stored m times and
    delivered n times, the smaller number is unchanged. So both sides are counted by their values in
    one aggregation, and no rows are joined.
    """
    names = {c: F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("customer_name", "product_name")}
    values = ["source_file", *[names.get(c, F.col(c)) for c in COMPARED]]
    typed = ingest.coerce_feed_rows(deliveries).where(F.col("reject_reason").isNull())
    both = stored.select(*values, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        typed.select(*values, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    per_row = both.groupBy("source_file", *COMPARED).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    per_file = per_row.groupBy("source_file").agg(
        F.sum("_old").cast("bigint").alias("stored_rows"),
        F.sum("_new").cast("bigint").alias("delivered_rows"),
        F.sum(F.least("_old", "_new")).cast("bigint").alias("unchanged_rows"),
    )
    came_again = deliveries.select("source_file").unionByName(feed_files.select(F.col("file_name").alias("source_file"))).distinct()
    changed = (F.col("unchanged_rows") < F.col("stored_rows")) | (F.col("unchanged_rows") < F.col("delivered_rows"))
    return per_file.where("stored_rows > 0").join(came_again, "source_file", "left_semi").withColumn("content_changed", changed)
