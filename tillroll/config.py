"""Where the library keeps what it writes.

Two locations matter on a cluster:

* the *warehouse*, a shared folder holding the tables the jobs publish. It is the
  session's ``spark.tillroll.warehouse`` setting when present, otherwise a ``tillroll``
  folder under ``spark.sql.warehouse.dir``;
* the *checkpoint folder*, taken from ``spark.checkpoint.dir``. Streaming checkpoints and
  lineage cuts go there. When the session names none, a ``_checkpoints`` folder inside the
  warehouse is used and registered with the SparkContext.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tillroll.warehouse"
FACTS_CONF = "spark.tillroll.facts"
KEEP_CONF = "spark.tillroll.keepReplacedMinutes"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the published tables for this session."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "tillroll")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder: ``spark.checkpoint.dir``, else one inside the warehouse."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else _join(warehouse_root(spark), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_id() -> str:
    """A sortable, unique name for one run: UTC time to the microsecond plus a random tag."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def path_join(root: str, *parts: str) -> str:
    """Join folder names onto a root path or URI with ``/``."""
    return _join(root, *parts)


def shared_facts(spark: SparkSession) -> str | None:
    """Name of the fact table that all jobs of this session share (``spark.tillroll.facts``), if any."""
    return spark.conf.get(FACTS_CONF, None)


def kept_seconds(spark: SparkSession) -> float:
    """How long replaced table versions stay for readers that still use them; an hour by default."""
    return 60 * float(spark.conf.get(KEEP_CONF, "60"))
