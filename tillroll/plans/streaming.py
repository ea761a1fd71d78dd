"""Streaming jobs over a data folder's feed, each run to the end of the lines that are there.

The feed table is read as a stream, its lines in whatever order and batches Spark's file source
takes them. A job given the ``run`` name of an earlier one goes on where that stopped, and reads
only what has arrived since; without a name it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import checkpoint_root, path_join, run_id, warehouse_root
from tillroll.plans.inputs import Inputs
from tillroll.streaming.feed import FEED_LINE_SCHEMA, FeedOutputs, start_feed_stream, start_line_dedup_stream
from tillroll.streaming.revenue import MonthlyRevenue, start_revenue_stream


def _folders(spark: SparkSession, job: str, run: str | None) -> tuple[str, str]:
    """Output and checkpoint folder of a run, both on shared storage."""
    name = f"{job}-{run or run_id()}"
    return path_join(warehouse_root(spark), "streams", name), path_join(checkpoint_root(spark), "streams", name)


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern, as Spark streams a table that is one file only through a pattern.
    return spark.readStream.schema(FEED_LINE_SCHEMA).parquet(path_join(data_dir, "sale_feed_rows.parque[t]"))


def _feed_outputs(spark: SparkSession, data_dir: str, run: str | None) -> FeedOutputs:
    output, checkpoint = _folders(spark, "feed", run)
    start_feed_stream(_line_stream(spark, data_dir), output, checkpoint).awaitTermination()
    return FeedOutputs(spark, output)


def streaming_feed_load(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Load the feed as a stream; return the rows of the files that load."""
    return _feed_outputs(spark, data_dir, run).loaded_rows(Inputs(spark, data_dir).feed_files)


def streaming_monthly_revenue(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Monthly revenue of the streamed feed, with late sales counted apart."""
    output, checkpoint = _folders(spark, "revenue", run)
    revenue = MonthlyRevenue(spark, output, lambda: Inputs(spark, data_dir).feed_files)
    start_revenue_stream(_line_stream(spark, data_dir), revenue, checkpoint).awaitTermination()
    return revenue.read()


def streaming_customer_master(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The customer master of the streamed feed."""
    return _feed_outputs(spark, data_dir, run).customer_master(Inputs(spark, data_dir).feed_files)


def streaming_top_products(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The top five products of the streamed feed."""
    return _feed_outputs(spark, data_dir, run).top_products(Inputs(spark, data_dir).feed_files)


def streaming_file_quality(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every listed file's load outcome in the streamed feed."""
    return _feed_outputs(spark, data_dir, run).file_report(Inputs(spark, data_dir).feed_files)


def streaming_deduplicate_lines(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Feed lines with replayed copies dropped by a stateful stream."""
    output, checkpoint = _folders(spark, "dedup", run)
    start_line_dedup_stream(_line_stream(spark, data_dir), output, checkpoint).awaitTermination()
    return spark.read.parquet(output)
