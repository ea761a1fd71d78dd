"""Revenue jobs over the stored fact table (and the catalogue where products are matched)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import revenue as rv
from tillroll.plans.inputs import Inputs, store


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.with_revenue(rv.enrich_transactions(Inputs(spark, data_dir).transactions))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with standardized names and keys."""
    return rv.enrich_transactions(Inputs(spark, data_dir).transactions).select("id", *rv.ENRICHED_COLUMNS)


def revenue_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per standardized product (table ``revenue_per_product``)."""
    out = store(spark).write(rv.revenue_per_product(_enriched(spark, data_dir)), "revenue_per_product")
    return out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_name"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per month of year (table ``monthly_revenue``)."""
    out = store(spark).write(rv.monthly_revenue(Inputs(spark, data_dir).transactions), "monthly_revenue")
    return out.orderBy(F.asc_nulls_first("month"))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per standardized customer (table ``customer_revenue``)."""
    out = store(spark).write(rv.customer_revenue(_enriched(spark, data_dir)), "customer_revenue")
    return out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_name"))


def monthly_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, years apart."""
    return rv.monthly_revenue_by_year(Inputs(spark, data_dir).transactions)


def product_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue pivoted to one row per product and one column per month of year."""
    return rv.product_month_revenue(_enriched(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sales per catalogue category."""
    inputs = Inputs(spark, data_dir)
    return rv.revenue_by_category(inputs.transactions, inputs.catalog)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by category and product with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return rv.revenue_rollup(inputs.transactions, inputs.catalog)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per sale day."""
    return rv.daily_revenue(Inputs(spark, data_dir).transactions)


def trailing_30_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day revenue for every day of the sales period."""
    return rv.trailing_30_day_revenue(Inputs(spark, data_dir).transactions)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month revenue with the previous month's and the growth."""
    return rv.month_over_month_growth(rv.monthly_revenue_by_year(Inputs(spark, data_dir).transactions))


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three biggest customers of every product."""
    return rv.top_customers_per_product(_enriched(spark, data_dir))


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history summary per customer key."""
    return rv.customer_purchase_summary(_enriched(spark, data_dir))


def revenue_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each loaded file contributed to the fact table."""
    return rv.revenue_by_source_file(Inputs(spark, data_dir).transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month buying again in later months."""
    return rv.cohort_retention(rv.enrich_transactions(Inputs(spark, data_dir).transactions))


def price_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling prices against catalogue list prices."""
    inputs = Inputs(spark, data_dir)
    return rv.price_vs_list(inputs.transactions, inputs.catalog)


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sale month's revenue grew as late sales were loaded."""
    return rv.revenue_as_known(Inputs(spark, data_dir).transactions)
