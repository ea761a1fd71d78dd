"""Money arithmetic and display.

Prices are ``decimal(10,2)``; a line's revenue is price times quantity, exact in decimal,
which Spark types as ``decimal(21,2)``; sums of it are ``decimal(31,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
REVENUE_SUM = DecimalType(31, 2)

# Short English month names for months 1 to 12, as the dashboard labels them.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def to_money(c: Column) -> Column:
    """Fix a price at two decimals before any arithmetic (NULL when out of range)."""
    return c.try_cast(MONEY)


def line_revenue(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact in decimal; NULL when either side is NULL."""
    return to_money(price) * quantity


def sale_month(c: Column) -> Column:
    """Month of year 1–12 of a sale date; NULL for an undated sale."""
    return F.month(c)


def month_label(month: Column) -> Column:
    """``Jan`` … ``Dec`` for months 1–12, NULL otherwise."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month))


def format_money(c: Column, places: int = 2) -> Column:
    """``$`` and the amount rounded half to even, without thousands separators.

    ``format_money(2500.50, 0)`` is ``$2500`` and ``format_money(1234.5, 2)`` is ``$1234.50``.
    NULL stays NULL.
    """
    return F.concat(F.lit("$"), F.bround(c, places).cast("string"))
