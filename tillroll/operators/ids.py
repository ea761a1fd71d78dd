"""Dense sequential ids at scale.

A global ``row_number()`` window runs in a single task, and ``monotonically_increasing_id``
leaves gaps. :func:`with_dense_ids` range-partitions the rows on a total order (Spark
samples the key, so a hot leading key value is still split on the later columns), sorts
each partition, tags every row with its partition and position, writes the tagged rows
once to the checkpoint folder, counts the rows of every partition, and adds the running
count of the partitions before it. Only one small row per partition travels to the
offsets step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "seq",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, …`` in ``order_by`` order.

    ``order_by`` must be a total order (add a unique column as the last tiebreaker);
    then the numbering is the same on every run and every partitioning. ``start`` may be
    a literal or a Column of a one-row-per-row constant such as an offset.
    ``partitions`` sets the number of ranges (default: the session's shuffle partitions).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
    tagged = ordered.withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_row_tag", _PARTITION_BITS)).withColumn(
        "_local", F.col("_row_tag") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    )
    # Both the partition sizes and the numbering must come from the very same partitions.
    # Range bounds are sampled anew whenever the exchange runs again, so the tagged rows
    # are written once to the shared checkpoint folder and both branches read them.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + F.col("_local") + start_col).cast("bigint")
    )
    return numbered.drop("_row_tag", "_part", "_local", "_before")


def max_id(df: DataFrame, column: str) -> Column:
    """The largest value of ``column`` in ``df`` (0 when empty) as a scalar subquery.

    Spark computes it once, before the query that uses it, and inlines it as a constant,
    so adding it to every row needs no join.
    """
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def with_new_ids(df: DataFrame, start: int, name: str = "id") -> DataFrame:
    """Add ``name``: unique numbers from ``start`` on, with gaps. Store the result before using it twice."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start))
