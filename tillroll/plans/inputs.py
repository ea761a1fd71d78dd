"""The input tables a job reads from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import path_join, run_id, shared_facts, warehouse_root
from tillroll.sources.facts import FactTable
from tillroll.sources.tables import TableStore, read_input


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _t(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def transactions(self) -> DataFrame:
        """The stored sales: the session's shared fact table if it has one, else store_transactions."""
        return self.facts().read() if shared_facts(self.spark) else self._t("store_transactions")

    @property
    def feed_rows(self) -> DataFrame:
        """Delivered feed lines (sale_feed_rows)."""
        return self._t("sale_feed_rows")

    @property
    def feed_files(self) -> DataFrame:
        """Delivered files (feed_files)."""
        return self._t("feed_files")

    @property
    def resent_rows(self) -> DataFrame:
        """Lines of files that stores sent again on request (resent_feed_rows)."""
        return self._t("resent_feed_rows")

    @property
    def manifests(self) -> DataFrame:
        """What stores announced about their files (feed_manifests)."""
        return self._t("feed_manifests")

    @property
    def catalog(self) -> DataFrame:
        """Products on sale (product_catalog)."""
        return self._t("product_catalog")

    @property
    def prior_customers(self) -> DataFrame:
        """The customer master of an earlier run (customer_master_prior)."""
        return self._t("customer_master_prior")

    def facts(self, job: str = "job", run: str | None = None, started: bool = True) -> FactTable:
        """The fact table that a job changes.

        With ``spark.tillroll.facts`` set it is the one of that name, shared by all jobs and reports.
        Otherwise each ``run`` of a job has its own, so that runs don't meet. Unless ``started`` is
        False, a new table begins with store_transactions.
        """
        name = shared_facts(self.spark) or f"{job}-{run or run_id()}"
        table = FactTable(self.spark, path_join(warehouse_root(self.spark), "facts", name))
        return table.start_with(path_join(self.data_dir, "store_transactions.parquet")) if started else table


def store(spark: SparkSession) -> TableStore:
    """The session's table store."""
    return TableStore.for_session(spark)
