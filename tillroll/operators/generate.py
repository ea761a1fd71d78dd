"""Synthetic sales feeds that are the same on every cluster.

``rand(seed)`` depends on how rows are partitioned, so every draw here hashes
``seed:column:transaction_id`` with MD5 instead and reads its first 32 bits. The same
seed, day and size give the same rows however Spark splits the work.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY

# Invented given names and family names that generated customers are made of.
FIRST_NAMES = [
    "Ada", "Bram", "Cleo", "Dario", "Edda", "Femi", "Greta", "Hugo", "Ines", "Jonas",
    "Kaia", "Lars", "Mira", "Nils", "Odile", "Pavel", "Quinn", "Rosa", "Soren", "Tala",
    "Umar", "Vera", "Wren", "Xavi", "Yara", "Zeno",
]
LAST_NAMES = [
    "Abernathy", "Brightwater", "Castellano", "Dunmore", "Eskildsen", "Farrow", "Galloway",
    "Hartwell", "Ivanova", "Jankowski", "Kessler", "Lindqvist", "Marchetti", "Northcott",
    "Okafor", "Pemberton", "Quintero", "Rasmussen", "Sandoval", "Thornbury", "Underhill",
    "Valdivia", "Whitlock", "Yamashita", "Zellweger",
]


def draw(seed: int, column: str, key: Column, modulus: int | Column) -> Column:
    """A value in [0, modulus) from the first 32 bits of md5('seed:column:key')."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), key.cast("string")))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), modulus)


def generate_sales(spark: SparkSession, catalog: DataFrame, n: int, seed: int, as_of: date) -> DataFrame:
    """n valid sales: ids 1..n, invented customers, catalogue products, quantity 1–5,
    price 50.00–1500.00 and a sale date in the 365 days up to ``as_of``."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("transaction_id"))
    tid = F.col("transaction_id")
    first = F.array(*[F.lit(x) for x in FIRST_NAMES])
    last = F.array(*[F.lit(x) for x in LAST_NAMES])
    # The catalogue is a fixed list of products; numbering it in a window is bounded.
    products = catalog.select("product_name").distinct()
    numbered = products.select("product_name", (F.row_number().over(Window.orderBy("product_name")) - 1).alias("_i"))
    rows = ids.select(
        "transaction_id",
        F.concat(
            F.element_at(first, (draw(seed, "first", tid, len(FIRST_NAMES)) + 1).cast("int")),
            F.lit(" "),
            F.element_at(last, (draw(seed, "last", tid, len(LAST_NAMES)) + 1).cast("int")),
        ).alias("customer_name"),
        draw(seed, "product", tid, max(1, products.count())).alias("_i"),
        (draw(seed, "quantity", tid, 5) + 1).cast("int").alias("quantity"),
        ((draw(seed, "price", tid, 145_001) + 5_000) / 100).cast(MONEY).alias("price"),
        F.date_sub(F.lit(as_of), draw(seed, "date", tid, 366).cast("int")).alias("sale_date"),
    )
    return rows.join(numbered, "_i").select(
        "transaction_id", "customer_name", "product_name", "quantity", "price", "sale_date"
    )
