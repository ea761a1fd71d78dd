"""Business-rule checks, guards and reconciliation over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import masterdata as md
from tillroll.operators import quality as qc
from tillroll.operators import revenue as rv
from tillroll.plans.inputs import Inputs


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first business rule each stored sale fails."""
    inputs = Inputs(spark, data_dir)
    return qc.validate_transactions(inputs.transactions, inputs.catalog)


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales passing every rule, densely renumbered."""
    inputs = Inputs(spark, data_dir)
    return qc.valid_transactions(inputs.transactions, inputs.catalog, renumber=True)


def validation_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales failing each rule per calendar month."""
    inputs = Inputs(spark, data_dir)
    return qc.validation_failure_summary(inputs.transactions, inputs.catalog)


def require_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored sales; fail when there are none."""
    return qc.require_transactions(Inputs(spark, data_dir).transactions)


def check_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both masters and the summary; fail when a master is empty."""
    tx = Inputs(spark, data_dir).transactions
    return qc.check_masters(md.master_customers(tx), md.master_products(tx), md.data_quality_summary(tx))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text values longer than their declared length."""
    return qc.domain_violations(Inputs(spark, data_dir).transactions)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fact table and every table derived from it."""
    return qc.row_counts(Inputs(spark, data_dir).transactions)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact revenue against the three revenue reports."""
    tx = Inputs(spark, data_dir).transactions
    reports = rv.revenue_reports(rv.with_revenue(rv.enrich_transactions(tx)))
    return qc.revenue_reconciliation(tx, reports)
