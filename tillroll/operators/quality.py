"""Business rules, table checks and reconciliation.

The six business rules, applied in order; NULL fails its rule:

1. ``transaction_id`` above 0;
2. ``customer_name`` holds a character that is not Unicode white space;
3. ``product_name`` equals a catalogue product name exactly;
4. ``quantity`` from 1 to 5;
5. ``price`` from 50.00 to 1500.00;
6. ``sale_date`` present.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import REVENUE_SUM
from tillroll.functions.names import has_visible_char, standardize_name
from tillroll.operators.ids import with_dense_ids
from tillroll.operators.revenue import with_revenue

# Bounds of the quantity and price rules.
QUANTITY_RANGE = (1, 5)
PRICE_RANGE = (Decimal("50.00"), Decimal("1500.00"))

RULE_ORDER = ["transaction_id", "customer_name", "product_name", "quantity", "price", "sale_date"]

# Declared maximum lengths, in characters, of the fact table's text columns.
COLUMN_LENGTHS = {"customer_name": 255, "product_name": 255, "source_file": 100}


class CheckFailed(ValueError):
    """A guard found the data unfit for the next step."""


def with_failed_rule(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``failed_rule``: the first business rule the sale fails, NULL when it passes all.

    The catalogue's names are broadcast after a size check: the catalogue lists the
    products on sale and does not grow with the sales.
    """
    names = catalog.select(F.col("product_name").alias("_listed")).distinct()
    joined = tx.join(names, tx["product_name"] == names["_listed"], "left")
    ok = {
        "transaction_id": F.col("transaction_id") > 0,
        "customer_name": has_visible_char(F.col("customer_name")),
        "product_name": F.col("_listed").isNotNull(),
        "quantity": F.col("quantity").between(*QUANTITY_RANGE),
        "price": F.col("price").between(*PRICE_RANGE),
        "sale_date": F.col("sale_date").isNotNull(),
    }
    rule = None
    for name in RULE_ORDER:
        fails = ~F.coalesce(ok[name], F.lit(False))
        rule = F.when(fails, F.lit(name)) if rule is None else rule.when(fails, F.lit(name))
    return joined.withColumn("failed_rule", rule).drop("_listed")


def validate_transactions(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """id and the first failed rule of every sale."""
    return with_failed_rule(tx, catalog).select("id", "failed_rule")


def valid_transactions(tx: DataFrame, catalog: DataFrame, renumber: bool = True) -> DataFrame:
    """Sales passing every rule; with ``renumber``, ``seq`` numbers them densely.

    The order is (source_file, transaction_id), then id to make it total.
    """
    fact_cols = [
        "id", "transaction_id", "source_file", "customer_name", "product_name", "quantity", "price", "sale_date",
    ]
    valid = with_failed_rule(tx, catalog).where(F.col("failed_rule").isNull()).select(*fact_cols)
    if not renumber:
        return valid
    return with_dense_ids(valid, ["source_file", "transaction_id", "id"], name="seq")


def validation_failure_summary(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows failing each rule (NULL: passing) per calendar month of sale."""
    return (
        with_failed_rule(tx, catalog)
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "failed_rule")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def require_rows(df: DataFrame, what: str = "transactions") -> int:
    """Count ``df`` and raise :class:`CheckFailed` when it is empty."""
    n = df.count()
    if n == 0:
        raise CheckFailed(f"no {what}: the table is empty")
    return n


def require_transactions(tx: DataFrame) -> DataFrame:
    """One row with the sale count; raises when there are no sales."""
    n = require_rows(tx)
    return tx.sparkSession.createDataFrame([(n,)], "transaction_count long")


def check_masters(customers: DataFrame, products: DataFrame, quality: DataFrame) -> DataFrame:
    """Row counts of both masters and the summary; raises when either master is empty."""
    counts = (
        customers.select(F.lit("customers").alias("t"))
        .unionByName(products.select(F.lit("products").alias("t")))
        .unionByName(quality.select(F.lit("quality").alias("t")))
        .agg(
            F.count(F.when(F.col("t") == "customers", 1)).alias("customers"),
            F.count(F.when(F.col("t") == "products", 1)).alias("products"),
            F.count(F.when(F.col("t") == "quality", 1)).alias("quality_records"),
        )
    ).collect()[0]
    if counts["customers"] == 0 or counts["products"] == 0:
        raise CheckFailed(f"empty master: {counts['customers']} customers, {counts['products']} products")
    return customers.sparkSession.createDataFrame(
        [(counts["customers"], counts["products"], counts["quality_records"])],
        "customers long, products long, quality_records long",
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring on more than one row, with their row count.

    Rows with a NULL in any key column never conflict, as in a unique index.
    """
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame with its row count, from one union and one aggregation."""
    tagged = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("table_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def domain_violations(tx: DataFrame) -> DataFrame:
    """(id, column_name, length) for each text value longer than its declared length.

    Lengths are in Unicode code points; NULL breaks nothing.
    """
    checks = [
        F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
        for c, limit in COLUMN_LENGTHS.items()
    ]
    return tx.select("id", F.explode(F.array_compact(F.array(*checks))).alias("v")).select(
        "id", "v.column_name", F.col("v.length").cast("int").alias("length")
    )


def row_counts(tx: DataFrame) -> DataFrame:
    """Rows of the fact table and of each table derived from it, from one scan.

    Each derived table has one row per distinct value of a grouping column (plus one for
    the NULL group where it has one), so all counts come out of a single aggregation.
    """
    std_product = standardize_name(F.col("product_name"))
    std_customer = standardize_name(F.col("customer_name"))
    month = F.month("sale_date")

    def groups(c):
        return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))

    agg = tx.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_name").alias("master_customers"),
        F.count_distinct("product_name").alias("master_products"),
        groups(std_product).alias("revenue_per_product"),
        groups(month).alias("monthly_revenue"),
        groups(std_customer).alias("customer_revenue"),
    )
    names = [
        "transactions", "master_customers", "master_products", "data_quality_summary",
        "revenue_per_product", "monthly_revenue", "customer_revenue",
    ]
    values = {n: F.coalesce(F.col(n), F.lit(0)) for n in names if n != "data_quality_summary"}
    values["data_quality_summary"] = F.lit(2)  # always one row per entity type
    stacked = F.array(
        *[F.struct(F.lit(n).alias("table_name"), values[n].cast("bigint").alias("row_count")) for n in names]
    )
    return agg.select(F.inline(stacked))


def revenue_reconciliation(tx: DataFrame, reports: DataFrame) -> DataFrame:
    """Fact revenue against the product, month and customer reports' totals, one row.

    ``reports`` is the stacked output of :func:`tillroll.operators.revenue.revenue_reports`.
    """
    zero = F.lit(0).cast(REVENUE_SUM)
    fact = with_revenue(tx).select(F.lit("fact").alias("report"), F.col("revenue").alias("amount"))
    parts = fact.unionByName(reports.select("report", F.col("total_revenue").alias("amount")))

    def total(name):
        return F.coalesce(F.sum(F.when(F.col("report") == name, F.col("amount"))), zero).cast(REVENUE_SUM)

    sums = parts.agg(
        total("fact").alias("fact_total"),
        total("product").alias("product_total"),
        total("month").alias("month_total"),
        total("customer").alias("customer_total"),
    )
    balanced = (
        (F.col("fact_total") == F.col("product_total"))
        & (F.col("fact_total") == F.col("month_total"))
        & (F.col("fact_total") == F.col("customer_total"))
    )
    return sums.withColumn("balanced", balanced)
