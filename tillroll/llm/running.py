"""Running totals within groups of any size, in DataFrame operations.

A window over a whole group would put that group into one task. Here the rows of a group
are dealt into pieces by a hash of their key; a window runs inside each piece, and the
totals of the pieces before it are added. The order within a group is by piece and then by
key, the same on every run and on every cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_ROWS = 10_000


def with_running_total(rows: DataFrame, group: str, keys: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` before this one.

    ``rows`` is read more than once, so pass a checkpointed or stored table. ``group`` has
    no NULLs. Rows with equal ``keys`` follow each other in any order.
    """
    pieces = rows.count() // PIECE_ROWS + 1
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(*keys), F.lit(pieces)))
    inside = Window.partitionBy(group, "_piece").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(group, "_piece").agg(F.sum(value).alias("_sum")).select(
        group, "_piece", F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_before")
    )
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, [group, "_piece"])
        .withColumn(name, (F.col("_inside") + F.col("_before")).cast("bigint"))
        .drop("_piece", "_inside", "_before")
    )
