"""Bringing the rows of a key together in groups of bounded size.

A join on a hot key would put all its rows into one task. Here the rows of a key are dealt into
chunks of limited weight, and every two chunks meet in a group of their own, so each pair of
rows still meets exactly once. Keys that fit into one chunk, nearly all, are one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_pairs(rows: DataFrame, keys: list[str], row_id: str, weight: str, capacity: int) -> DataFrame:
    """``rows`` (keys, ``home``, ...) repeated for each group they belong to, with ``chunk``, ``left`` and ``right``.

    Group the result by the keys, ``left`` and ``right``. If left and right differ, only rows of
    different ``chunk`` are to be compared. Keys where no two rows meet, or none is at ``home``, are left out.
    """
    totals = (
        rows.groupBy(*keys)
        .agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_rows"), F.count_if("home").alias("_homes"))
        .where("_rows > 1 and _homes > 0")
        .select(*keys, F.expr(f"_weight div {capacity} + 1").alias("_chunks"))
    )
    dealt = rows.join(totals, keys).withColumn("chunk", F.pmod(F.xxhash64(row_id), F.col("_chunks")).cast("int"))
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_chunks") - 1).cast("int"))))
        .withColumn("left", F.least("chunk", "_other"))
        .withColumn("right", F.greatest("chunk", "_other"))
        .drop("_chunks", "_other")
    )
