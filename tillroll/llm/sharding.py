"""Dealing rows into shards on a consistent-hash ring with bounded loads.

Every shard has ``points`` virtual nodes on a hash ring. A row's key hash falls into the
arc before one of them and the row belongs to that node's shard, unless the shard is full:
then it continues clockwise to the next shard with room. The capacities differ by one row at
most and add up to the number of rows, so the shards end up equal, while a row mostly stays
where it was when a shard is added.

The ring has a fixed number of arcs. One aggregation counts the rows of each arc; from
these few counts the plan is worked out which ranks of an arc go to which shard, and every
row then looks up its own rank. No shard, arc or group of equal keys is gathered into one task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import keeps_columns, replacing
from tillroll.llm.running import with_running_total

POINTS = 128


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(position, shard) of all virtual nodes in ring order, as signed 64-bit positions."""
    def place(shard: int, i: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:8], "big", signed=True)

    return sorted((place(s, i), s) for s in range(shards) for i in range(points))


def plan_loads(nodes: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(arc, first rank, end rank, shard, first slot) for the ``counts`` of rows per arc.

    In each round all rows still without a place ask the next shard clockwise; a shard
    takes them in ring order while it has room.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ways = {}
    for arc in counts:
        order = dict.fromkeys(nodes[(arc + k) % len(nodes)][1] for k in range(len(nodes)))
        ways[arc] = list(order)
    waiting = [(arc, 0, n) for arc, n in sorted(counts.items()) if n]
    plan = []
    for turn in range(shards):
        left = []
        for arc, start, end in waiting:
            shard = ways[arc][turn]
            taken = min(end - start, room[shard] - used[shard])
            if taken:
                plan.append((arc, start, start + taken, shard, used[shard]))
                used[shard] += taken
            if start + taken < end:
                left.append((arc, start + taken, end))
        waiting = left
    return plan


def _arc(position: Column, nodes: list[tuple[int, int]]) -> Column:
    """Index of the first virtual node at or after ``position``, clockwise."""
    places = F.lit([p for p, _ in nodes]).cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(nodes).bit_length()))]
    before = F.aggregate(  # a binary search: the number of nodes that lie before the position
        F.lit(steps), F.lit(0), lambda low, step: F.when(F.get(places, low + step - 1) < position, low + step).otherwise(low)
    )
    return F.pmod(before, F.lit(len(nodes)))


@keeps_columns
def shard_rows(rows: DataFrame, key_cols: list[str], shards: int = 8, points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    The row counts of two shards differ by one at most. The place of a row follows from
    its ``key_cols`` and the counts alone. The rows are checkpointed, so pass narrow ones; rows with equal keys, NULLs included, are
    neighbours on the ring and may be parted where a shard is full. Columns that already
    have the added names are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    nodes = ring(shards, points)
    placed = replacing(rows, "shard", "slot").withColumn("_position", F.xxhash64(*key_cols))
    placed = placed.withColumn("_arc", _arc(F.col("_position"), nodes)).withColumn("_one", F.lit(1)).checkpoint()
    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}  # one row per virtual node
    plan = spark.createDataFrame(
        plan_loads(nodes, counts, shards), "_arc int, _from bigint, _to bigint, shard int, _slot bigint"
    )
    ranked = with_running_total(placed, "_arc", ["_position", *key_cols], "_one", "_rank")
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (
        ranked.join(F.broadcast(plan.withColumnRenamed("_arc", "_of")), (F.col("_arc") == F.col("_of")) & inside)
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
        .drop("_position", "_arc", "_of", "_one", "_rank", "_from", "_to", "_slot")
    )
