"""Master-data jobs over the stored fact table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import masterdata as md
from tillroll.operators.matching import customer_match_clusters as _clusters
from tillroll.plans import pipeline
from tillroll.plans.inputs import Inputs, store


def master_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the customer master (table ``master_customers``)."""
    tx = Inputs(spark, data_dir).transactions
    return store(spark).write(md.master_customers(tx), "master_customers")


def master_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the product master (table ``master_products``)."""
    tx = Inputs(spark, data_dir).transactions
    return store(spark).write(md.master_products(tx), "master_products")


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the name-quality summary (table ``data_quality_summary``)."""
    tx = Inputs(spark, data_dir).transactions
    return store(spark).write(md.data_quality_summary(tx), "data_quality_summary")


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per customer key."""
    tx = Inputs(spark, data_dir).transactions
    return md.golden_records(md.master_customers(tx), "customer_key")


def golden_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per product key."""
    tx = Inputs(spark, data_dir).transactions
    return md.golden_records(md.master_products(tx), "product_key")


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per raw customer and product spelling, NULL included."""
    return md.name_counts(Inputs(spark, data_dir).transactions)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys written in more than one way."""
    tx = Inputs(spark, data_dir).transactions
    return md.spelling_variants(md.master_customers(tx), "customer_key")


def master_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of the stored customer master against the current rules."""
    return md.master_key_audit(Inputs(spark, data_dir).prior_customers)


def customer_match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spellings clustered by near-identical loose forms."""
    tx = Inputs(spark, data_dir).transactions
    return _clusters(md.master_customers(tx))


def merge_customer_master(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Upsert the stored customer master from the fact table and publish the result.

    ``run_time`` defaults to the latest load time in the fact table, so a rerun over the
    same input gives the same rows.
    """
    inputs = Inputs(spark, data_dir)
    tx = inputs.transactions
    if run_time is None:
        latest = tx.agg(F.max("created_at")).collect()[0][0]
        run_time = latest or datetime(1970, 1, 1, tzinfo=timezone.utc)
    merged = md.merge_customer_master(inputs.prior_customers, tx, run_time)
    return store(spark).write(merged, "customer_master")


def anonymize_inactive_customers(spark: SparkSession, data_dir: str, days: int = 180, run: str | None = None) -> DataFrame:
    """Take inactive customers' names out of the sales; return every sale's name or pseudonym."""
    facts = Inputs(spark, data_dir).facts("anonymize_inactive_customers", run)
    return pipeline.anonymize_inactive_customers(store(spark), facts, days).table.select("id", "customer_name", "pseudonym")


def customer_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish which name each customer carried from when to when (table ``customer_master_history``)."""
    tx = Inputs(spark, data_dir).transactions
    return store(spark).write(md.customer_master_history(tx), "customer_master_history")
