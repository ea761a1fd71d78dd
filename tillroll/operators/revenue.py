"""Enrichment and revenue aggregates.

A sale's revenue is price times quantity, exact in decimal; NULL price or quantity gives
NULL, sums skip NULLs and are NULL when every revenue of a group is NULL.

Standardized names and keys are pure functions of the raw spelling, so a master built
from the same fact table gives each sale exactly what the name rules give its own raw
name. :func:`enrich_transactions` therefore computes them row by row and needs no join
against a master that grows with the fact table. Pass stored masters to join them
instead (a left join on the raw spelling, which AQE plans and splits when a spelling is
hot).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import REVENUE_SUM, line_revenue
from tillroll.functions.names import entity_key, key_text, standardize_name

ENRICHED_COLUMNS = [
    "standardized_customer_name",
    "customer_key",
    "standardized_product_name",
    "product_key",
]


def with_revenue(tx: DataFrame) -> DataFrame:
    """Add ``revenue``, the sale's price times quantity."""
    return tx.withColumn("revenue", line_revenue(F.col("price"), F.col("quantity")))


def enrich_transactions(
    tx: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Add standardized customer and product names and keys to every sale.

    Without masters the name rules are applied to each sale's own names. With masters
    (``original_name, standardized_name, <entity>_key``), each is left-joined on the exact
    raw name; a NULL name matches nothing. Row count is kept either way.
    """
    out = tx
    for entity, master in (("customer", customers), ("product", products)):
        raw = f"{entity}_name"
        if master is None:
            out = out.withColumn(f"standardized_{entity}_name", standardize_name(F.col(raw))).withColumn(
                f"{entity}_key", entity_key(F.col(raw))
            )
        else:
            lookup = master.select(
                F.col("original_name").alias(raw),
                F.col("standardized_name").alias(f"standardized_{entity}_name"),
                F.col(f"{entity}_key"),
            )
            out = out.join(lookup, raw, "left")
    return out


def _revenue_sum(name: str = "total_revenue"):
    return F.sum("revenue").cast(REVENUE_SUM).alias(name)


def revenue_per_product(enriched: DataFrame) -> DataFrame:
    """Revenue per standardized product name (NULL collects unnamed sales), highest first."""
    return (
        enriched.groupBy(F.col("standardized_product_name").alias("product_name"))
        .agg(_revenue_sum())
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_name"))
    )


def customer_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per standardized customer name (NULL collects unnamed sales), highest first."""
    return (
        enriched.groupBy(F.col("standardized_customer_name").alias("customer_name"))
        .agg(_revenue_sum())
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_name"))
    )


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per month of year 1–12, years summed together; NULL month for undated sales."""
    return (
        with_revenue(tx)
        .groupBy(F.month("sale_date").alias("month"))
        .agg(_revenue_sum("monthly_revenue"))
        .orderBy(F.asc_nulls_first("month"))
    )


def monthly_revenue_by_year(tx: DataFrame) -> DataFrame:
    """Revenue per calendar (year, month); both NULL for undated sales."""
    return (
        with_revenue(tx)
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(_revenue_sum("monthly_revenue"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def revenue_reports(enriched: DataFrame) -> DataFrame:
    """The product, customer and month reports stacked, in one scan and one shuffle.

    Grouping sets over (product), (customer) and (month) let Spark expand each sale into
    three grouping rows and aggregate them together, with partial aggregation before the
    shuffle. Columns: report, label, month, total_revenue.
    """
    base = enriched.select(
        F.col("standardized_product_name").alias("_product"),
        F.col("standardized_customer_name").alias("_customer"),
        F.month("sale_date").alias("_month"),
        "revenue",
    )
    grouped = base.groupingSets(
        [["_product"], ["_customer"], ["_month"]], "_product", "_customer", "_month"
    ).agg(_revenue_sum(), F.grouping_id().alias("_gid"))
    # grouping_id bits are (product, customer, month), a set bit meaning "not grouped".
    report = (
        F.when(F.col("_gid") == 3, "product").when(F.col("_gid") == 5, "customer").otherwise("month")
    )
    return grouped.select(
        report.alias("report"),
        F.coalesce("_product", "_customer").alias("label"),
        F.col("_month").alias("month"),
        "total_revenue",
    )


def product_month_revenue(enriched: DataFrame) -> DataFrame:
    """One row per standardized product with revenue per month of year (m01–m12) and total.

    A pivot written as twelve conditional sums, so it is one aggregation with partial
    aggregation and no extra pass to discover the pivot values.
    """
    month = F.month("sale_date")
    months = [
        F.sum(F.when(month == m, F.col("revenue"))).cast(REVENUE_SUM).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return enriched.groupBy(F.col("standardized_product_name").alias("product_name")).agg(
        *months, _revenue_sum("total")
    )


def match_catalog(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalogue product whose key equals the key of the sale's product_name.

    Equal keys mean equal upper-cased, space-stripped text, so the join compares that text
    and skips hashing every sale. The catalogue is a fixed list of products on sale; it is
    broadcast after a size check. Adds product_code, catalog_name, category, list_price; NULL when no match.
    """
    cat = catalog.select(
        key_text(F.col("product_name")).alias("_match"),
        "product_code",
        F.col("product_name").alias("catalog_name"),
        "category",
        "list_price",
    )
    return tx.withColumn("_match", key_text(F.col("product_name"))).join(
        cat, "_match", "left"
    ).drop("_match")


def revenue_by_category(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, units and sales per catalogue category (NULL for unmatched sales)."""
    return (
        with_revenue(match_catalog(tx, catalog))
        .groupBy("category")
        .agg(
            _revenue_sum(),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("sales"),
        )
    )


def revenue_rollup(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue by (category, product), per category and in total; the total is there for an empty table too."""
    sales = with_revenue(match_catalog(tx, catalog)).withColumn("product_name", F.col("catalog_name"))
    totals = [_revenue_sum(), F.count(F.lit(1)).alias("sales")]
    rolled = sales.groupingSets([["category", "product_name"], ["category"]], "category", "product_name").agg(
        *totals, F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "product").otherwise("category")
    nothing = F.lit(None).cast("string")
    return rolled.select(level.alias("level"), "category", "product_name", "total_revenue", "sales").unionByName(
        with_revenue(tx).agg(*totals).select(
            F.lit("all").alias("level"), nothing.alias("category"), nothing.alias("product_name"), "total_revenue", "sales"
        )
    )


def daily_revenue(tx: DataFrame) -> DataFrame:
    """Sales, units and revenue per sale day (NULL day for undated sales)."""
    return (
        with_revenue(tx)
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").cast("bigint").alias("units"),
            _revenue_sum("revenue"),
        )
    )


def trailing_30_day_revenue(tx: DataFrame) -> DataFrame:
    """Revenue of each calendar day and of the 30 days ending on it, for the whole period.

    Sales are first reduced to one row per day. Each day row is then spread to the 30 days
    whose window contains it and summed again, so no window function has to hold the
    series in one task. A calendar from the first to the last sale day adds days without
    sales.
    """
    daily = (
        with_revenue(tx)
        .where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
    )
    calendar = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    spread = daily.select(
        F.explode(F.sequence("sale_date", F.date_add("sale_date", 29))).alias("day"), "rev", "n"
    ).groupBy("day").agg(F.sum("rev").alias("t_rev"), F.sum("n").alias("t_n"))
    zero = F.lit(0).cast(REVENUE_SUM)
    return (
        calendar.join(daily.withColumnRenamed("sale_date", "day"), "day", "left")
        .join(spread, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("rev").cast(REVENUE_SUM), zero).alias("day_revenue"),
            F.coalesce(F.col("t_rev").cast(REVENUE_SUM), zero).alias("trailing_revenue"),
            F.coalesce(F.col("t_n"), F.lit(0)).cast("bigint").alias("trailing_sales"),
        )
    )


def month_over_month_growth(by_year: DataFrame) -> DataFrame:
    """Each dated calendar month's revenue beside the previous calendar month's, with growth."""
    dated = by_year.where(F.col("year").isNotNull()).select(
        "year", "month", F.col("monthly_revenue").alias("revenue"),
        (F.col("year") * 12 + F.col("month") - 1).alias("_idx"),
    )
    prev = dated.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue") != 0,
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0,
    )
    return dated.join(prev, "_idx", "left").select(
        "year", "month", "revenue", "prev_revenue", growth.alias("growth")
    )


def top_customers_per_product(enriched: DataFrame, k: int = 3) -> DataFrame:
    """For each standardized product, the k customers who spent most on it.

    The filter on ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so a product with millions of customers sends only k candidates
    per partition.
    """
    spend = (
        enriched.where(
            F.col("standardized_product_name").isNotNull() & F.col("standardized_customer_name").isNotNull()
        )
        .groupBy(
            F.col("standardized_product_name").alias("product_name"),
            F.col("standardized_customer_name").alias("customer_name"),
        )
        .agg(_revenue_sum("revenue"))
    )
    w = Window.partitionBy("product_name").orderBy(F.desc_nulls_last("revenue"), F.asc("customer_name"))
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("product_name", F.col("rank").cast("int"), "customer_name", "revenue")
    )


def customer_purchase_summary(enriched: DataFrame) -> DataFrame:
    """Per customer key: first and last sale, sales, units, spend, products, average sale."""
    return (
        enriched.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").cast("bigint").alias("units"),
            _revenue_sum("revenue"),
            F.count_distinct("standardized_product_name").alias("products"),
            (F.sum("revenue").cast("double") / F.count("revenue")).alias("avg_sale"),
        )
    )


def revenue_by_source_file(tx: DataFrame) -> DataFrame:
    """What each source file contributed: sales, revenue, sale-date and load-time ranges."""
    return (
        with_revenue(tx)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            _revenue_sum("revenue"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.min("created_at").alias("loaded_from"),
            F.max("created_at").alias("loaded_to"),
        )
    )


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again 0, 1, 2 … months later.

    Sales reduce to distinct (customer, month) pairs first, so the hot account adds one
    row per month, not one per sale.
    """
    active = (
        enriched.where(F.col("customer_key").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_key", (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("m"))
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("m").alias("c"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "customer_key")
        .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    cohort = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return counts.join(sizes, "c").select(
        cohort.alias("cohort"), F.col("months_since").cast("int"), "customers", "cohort_size"
    )


def price_vs_list(tx: DataFrame, catalog: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Selling price against list price per catalogue product, with the off-list share."""
    matched = match_catalog(tx.where(F.col("price").isNotNull()), catalog).where(
        F.col("product_code").isNotNull()
    )
    off = F.abs(F.col("price") - F.col("list_price")) > F.col("list_price") * F.lit(Decimal(str(tolerance)))
    return matched.groupBy("product_code", "list_price").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg(F.when(off, 1.0).otherwise(0.0)).alias("off_list_share"),
    ).select("product_code", "list_price", "sales", "avg_price", "off_list_share")


def revenue_as_known(tx: DataFrame) -> DataFrame:
    """Each sale month's sales and revenue as known at the end of every load month since its first.

    Months are 'yyyy-MM', load months in UTC. share_of_latest compares the revenue with that
    of the latest load month (NULL when that is 0). Undated sales are left out.
    """
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    loaded = (
        with_revenue(tx.where(F.col("sale_date").isNotNull()))
        .groupBy(F.trunc("sale_date", "month").alias("_sale"), F.trunc(load_day, "month").alias("_load"))
        .agg(F.count(F.lit(1)).alias("_sales"), F.sum("revenue").alias("_revenue"))
    )
    latest = loaded.agg(F.max("_load")).scalar()
    months = F.explode(F.sequence(F.min("_load"), latest, F.expr("interval 1 month"))).alias("_load")
    grid = loaded.groupBy("_sale").agg(months).join(loaded, ["_sale", "_load"], "left")
    # A sale month has one row per load month, so these windows stay small.
    month = Window.partitionBy("_sale")
    so_far = month.orderBy("_load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue = F.coalesce("_revenue", F.lit(0))
    total = F.sum(revenue).over(month).cast("double")
    known = F.sum(revenue).over(so_far)
    return grid.select(
        F.date_format("_sale", "yyyy-MM").alias("sale_month"),
        F.date_format("_load", "yyyy-MM").alias("load_month"),
        F.sum(F.coalesce("_sales", F.lit(0))).over(so_far).cast("bigint").alias("known_sales"),
        known.cast(REVENUE_SUM).alias("known_revenue"),
        F.when(total != 0, known.cast("double") / total).alias("share_of_latest"),
    )
