"""Dashboard jobs: top products, monthly series, headline figures and the chart payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as rp
from tillroll.operators import revenue as rv
from tillroll.plans.inputs import Inputs


def _reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tx = Inputs(spark, data_dir).transactions
    products = rv.revenue_per_product(rv.with_revenue(rv.enrich_transactions(tx)))
    return rp.top_products(products), rv.monthly_revenue(tx)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products, ranked with their tier."""
    return _reports(spark, data_dir)[0]


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table with labels and money text."""
    return rp.monthly_series(rv.monthly_revenue(Inputs(spark, data_dir).transactions))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline figures."""
    return rp.kpi_summary(*_reports(spark, data_dir))


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart JSON document with the headline figures."""
    return rp.dashboard_payload(*_reports(spark, data_dir))
