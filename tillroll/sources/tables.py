"""Input tables and the versioned table store.

Input tables are Parquet datasets named ``<name>.parquet`` inside a data folder.

Published tables live in a :class:`TableStore`. Each write of a table goes to a fresh
version folder ``<root>/<table>/v-<run id>``; Spark's committer writes ``_SUCCESS`` into the
folder only after every task has committed, and readers take the newest version that has
it. A write that fails half way therefore never replaces the table readers see, and a
rerun simply adds a newer version. A replaced version stays for a while (see
:mod:`tillroll.config`) for those who still read it; then the process that wrote it removes it
with its next write, and :meth:`TableStore.remove_unused` lists what other processes have left.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import kept_seconds, path_join, run_id, warehouse_root
from tillroll.sources.files import Folder

VERSION_PREFIX = "v-"
COMMIT_MARKER = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


class TableStore:
    """A folder of versioned Parquet tables with all-or-nothing replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = Folder(spark, self.root)

    @classmethod
    def for_session(cls, spark: SparkSession, *subfolders: str) -> TableStore:
        """The store under the session's warehouse (see :mod:`tillroll.config`)."""
        return cls(spark, path_join(warehouse_root(spark), *subfolders))

    def _committed_versions(self, name: str) -> list[str]:
        versions = [n for n in self.folder.names(name) if n.startswith(VERSION_PREFIX)]
        return [n for n in versions if self.folder.exists(path_join(name, n, COMMIT_MARKER))]

    # -- public API ----------------------------------------------------------------
    def table_path(self, name: str) -> str:
        """Folder of the newest committed version of ``name``."""
        versions = self._committed_versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return path_join(self.root, name, versions[-1])

    def exists(self, name: str) -> bool:
        return bool(self._committed_versions(name))

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        return self.spark.read.parquet(self.table_path(name))

    def clear(self, name: str, schema) -> DataFrame:
        """Publish an empty version of ``name`` with ``schema`` (a DDL string or StructType)."""
        return self.write(self.spark.createDataFrame([], schema), name)

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Publish ``df`` as the new version of ``name`` and return it read back.

        Reading back gives callers a DataFrame whose lineage starts at the stored files,
        so later steps do not recompute the write's plan.
        """
        version_path = self.folder.write(df, path_join(name, VERSION_PREFIX + run_id()), partition_by or ())
        self.remove_unused(name)
        if partition_by:
            return self.spark.read.parquet(version_path)
        # The schema is known, so reading back needs no pass over the file footers.
        return self.spark.read.schema(df.schema).parquet(version_path)

    def write_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Publish tables that don't read each other, at the same time; return them read back, in order.

        Small tables leave most of a cluster idle when they are written one after another. If one
        fails, its error is raised once the others have ended; those are published all the same.
        """
        with ThreadPoolExecutor(max(len(tables), 1)) as pool:
            writes = [pool.submit(inheritable_thread_target(self.spark)(self.write), df, name) for name, df in tables.items()]
        return [w.result() for w in writes]

    def remove_unused(self, name: str, at_once: bool = False) -> list[str]:
        """Remove versions of ``name`` that were replaced long enough ago; return those left to others.

        With ``at_once`` all replaced versions go that no reader holds.
        """
        versions = self._committed_versions(name)
        latest = float("inf") if at_once else time.time() - kept_seconds(self.spark)
        old = [
            path_join(self.root, name, version)
            for version, successor in zip(versions, versions[1:], strict=False)
            if self.folder.modified(path_join(name, successor, COMMIT_MARKER)) <= latest
        ]
        return self.folder.remove(old)

    @contextmanager
    def scratch(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """A function that stores a DataFrame and reads it back, until the block ends.

        For tables that several steps of a job read. Store what is made of them within the block.
        """
        paths: list[str] = []

        def keep(df: DataFrame) -> DataFrame:
            paths.append(self.folder.write(df, path_join("scratch", run_id())))
            return self.spark.read.schema(df.schema).parquet(paths[-1])

        try:
            yield keep
        finally:
            self.folder.remove(paths)


class BatchTables:
    """Parquet tables that grow by numbered batches.

    Each batch is a ``batch_id`` partition. Writing a batch again replaces it alone, so a
    step that runs again after a failure leaves no rows of its first attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        """``schemas`` holds each table's columns as a DDL string."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def read(self, name: str, below: int | None = None) -> DataFrame:
        """All batches of ``name``, or those before ``below``; empty when none is written."""
        path = path_join(self.root, name)
        schema = f"{self.schemas[name]}, batch_id bigint"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        table = self.spark.read.schema(schema).parquet(path)
        return table if below is None else table.where(F.col("batch_id") < below)

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Replace batch ``batch_id`` of ``name`` with ``df``."""
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path_join(self.root, name))
        )
