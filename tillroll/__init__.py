"""tillroll: a Spark-native sales ingestion, master-data and revenue reporting library.

The library turns delivered sales files into a typed fact table, derives customer and
product master data from it, measures data quality and publishes revenue reports and
dashboard figures. Every step is a DataFrame function built from Spark's own operators,
so Catalyst and AQE plan it and it scales with the cluster.

Layout:

* ``tillroll.functions`` – Column functions (name rules, parsing, money formatting).
* ``tillroll.sources`` – readers and writers (Parquet tables, CSV feeds, JDBC).
* ``tillroll.operators`` – DataFrame operators (masters, revenue, quality, ingest, analytics).
* ``tillroll.plans`` – ready-to-run jobs taking ``(spark, data_dir)``.
* ``tillroll.streaming`` – Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
