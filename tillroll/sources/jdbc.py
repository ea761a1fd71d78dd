"""Tables in a relational database over JDBC.

Reads split the table into ``num_partitions`` ranges of a numeric column so the scan runs
in parallel instead of in one task; writes replace the table. Credentials come from the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Scan ``table``; with a partition column the scan runs as parallel range queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` with ``df``, in batched inserts from every task."""
    df.write.mode("overwrite").option("batchsize", "10000").jdbc(url, table, properties=properties)
