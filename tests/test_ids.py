"""Dense ids stay gapless and ordered whatever the shuffle and AQE settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.ids import with_dense_ids


def test_dense_ids_under_many_small_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).where(F.col("k") % 3 != 0)
        n = df.count()
        numbered = with_dense_ids(df, ["k"], name="seq")
        rows = numbered.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert len(rows) == n
    assert sorted(r.seq for r in rows) == list(range(1, n + 1))
    assert [r.k for r in sorted(rows, key=lambda r: r.seq)] == sorted(r.k for r in rows)


def test_dense_ids_start_from_a_column(spark):
    df = spark.range(10).select(F.col("id").alias("k"))
    offset = spark.range(100, 105).agg(F.max("id")).scalar()
    got = sorted(r.seq for r in with_dense_ids(df, ["k"], start=offset + F.lit(1)).collect())
    assert got == list(range(105, 115))
